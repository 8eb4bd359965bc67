"""Nearest neighbours of count vectors, against plain distances between all pairs."""

import re

import numpy as np
import pyarrow as pa
from weft.plans import topics


def _table(ids, counts, **more):
    terms = [np.flatnonzero(c) for c in counts]
    cols = {**ids, "norm2": (counts**2).sum(axis=1), "idx": pa.array(terms, pa.list_(pa.int32()))}
    return pa.table({**cols, "val": pa.array([c[t] for c, t in zip(counts, terms)], pa.list_(pa.int32())), **more})


def test_agreement_shuffles_no_pairs_of_posts(spark, small):
    plan = topics.model_agreement(spark, small)._jdf.queryExecution().toString()
    assert not re.search(r"hashpartitioning\(doc_id#\w+, train_id#", plan)


def test_terms_are_counted_where_their_post_is(spark, small):
    posts = spark.read.parquet(f"{small}/posts.parquet")
    plan = topics.counts_of(topics.dealt_corpus(posts))._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == ["doc_id"]
