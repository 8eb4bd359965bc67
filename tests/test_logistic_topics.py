"""The logistic topic queries against Newton's method on the same posts."""

import numpy as np
import pytest

from tests.conftest import duck
from weft.plans import topics


def newton(X, y, C):
    """Minimises 0.5 |w|^2 + C * sum log(1 + exp(-y w.x)), for fewer rows than columns."""
    w = np.zeros(X.shape[1])
    for _ in range(200):
        s = 1 / (1 + np.exp(np.clip(y * (X @ w), -500, 500)))
        gradient = w - C * X.T @ (y * s)
        if np.abs(gradient).max() < 1e-12:
            break
        scale = np.maximum(C * s * (1 - s), 1e-300)
        step = gradient - X.T @ np.linalg.solve(np.diag(1 / scale) + X @ X.T, X @ gradient)
        size, loss = 1.0, 0.5 * w @ w + C * np.logaddexp(0, -y * (X @ w)).sum()
        while size > 1e-9:
            new = w - size * step
            if 0.5 * new @ new + C * np.logaddexp(0, -y * (X @ new)).sum() <= loss:
                break
            size /= 2
        w = new
    return w


class Posts:
    """Counts of all posts as a dense matrix with a constant 1 at the end."""

    def __init__(self, spark, folder):
        rows = topics.count_vectorize(spark, folder).collect()
        docs = duck("SELECT doc_id, label, split FROM posts ORDER BY doc_id", folder)
        place = {d: i for i, (d, _, _) in enumerate(docs)}
        X = np.zeros((len(docs), max(r.term_index for r in rows) + 2))
        for r in rows:
            X[place[r.doc_id], r.term_index] = r["count"]
        X[:, -1] = 1
        self.ids = np.array([d for d, _, _ in docs])
        self.labels = np.array([label for _, label, _ in docs])
        self.split = np.array([s for _, _, s in docs])
        self.X, self.train = X, self.split == "train"
        self.classes = sorted(set(self.labels[self.train]))

    def fit(self, C):
        X, labels = self.X[self.train], self.labels[self.train]
        return np.stack([newton(X, np.where(labels == c, 1.0, -1.0), C) for c in self.classes])


@pytest.fixture(scope="module")
def posts(spark, small):
    return Posts(spark, small)


def test_probabilities_and_norms(spark, small, posts):
    found = {(r.doc_id, r.C): r for r in topics.one_vs_rest_logistic(spark, small).collect()}
    norms = {(r.C, r["class"]): r.norm for r in topics.weight_norms(spark, small).collect()}
    dev = posts.split == "dev"
    assert len(found) == dev.sum() * len(topics.CS)
    for C in topics.CS:
        W = posts.fit(C)
        scores = 1 / (1 + np.exp(-posts.X[dev] @ W.T))
        for doc_id, p in zip(posts.ids[dev], scores / scores.sum(axis=1, keepdims=True)):
            assert np.allclose(found[doc_id, C].probability, p, atol=1e-5)
        for c, w in zip(posts.classes, W):
            assert np.isclose(norms[C, c], (w[:-1] ** 2).sum(), rtol=1e-4)


def test_best_bigrams_fall_in_weight(spark, small, posts):
    rows = topics.top_class_features(spark, small).collect()
    assert len(rows) == 5 * len(posts.classes)
    for i, c in enumerate(posts.classes):
        own = [r.weights[i] for r in sorted(rows, key=lambda r: r.rank) if r["class"] == c]
        assert own == sorted(own, reverse=True) and own[0] > 0


def test_confident_errors_are_errors(spark, small):
    rows = topics.confident_errors(spark, small).collect()
    assert len(rows) == 3
    assert all(r.ratio >= 1 and (r.ratio > 1) == (r.prediction != r.label) for r in rows)


def test_best_bigrams_with_and_without_shared_columns(spark, small):
    posts = topics.corpus(spark, small)
    counts = topics._long_counts(posts, topics.tx.adjacent_pairs(topics.tx.vectorizer_tokens("clean_text")))
    plain, merged = topics.Design(posts, counts), topics.Design(posts, counts, merged=True)
    assert merged.dim < plain.dim / 2  # most pairs of words stand in one post only
    W = plain.fit((topics.BIGRAM_C,))
    place = {r.term: r.term_index for r in plain.vocab.collect()}
    for r in topics.top_class_features(spark, small).collect():
        assert np.allclose(r.weights, W[:, place[r.bigram]], atol=1e-7)
        i = plain.classes.index(r["class"])
        assert np.isclose(r.weights[i], np.sort(W[i, :-1])[-r.rank], atol=1e-7)


def test_l1_weights_meet_the_optimality_conditions(spark, small, posts):
    d = topics._counts_design(spark, small)
    C, X = 0.5, posts.X[posts.train]
    for w, c in zip(d.fit((C,), l1=1.0, penalised_bias=False, grad_tol=1e-8), posts.classes):
        y = np.where(posts.labels[posts.train] == c, 1.0, -1.0)
        g = -C * X.T @ (y / (1 + np.exp(y * (X @ w))))
        terms = w[:-1] != 0
        assert 0 < terms.sum() < len(terms) / 2
        assert np.allclose(g[:-1][terms], -np.sign(w[:-1][terms]), atol=1e-4) and abs(g[-1]) < 1e-4
        assert (np.abs(g[:-1][~terms]) <= 1 + 1e-4).all()


def test_posts_are_cleaned_once_for_tfidf(spark, small, monkeypatch):
    plans, tfidf = [], topics.tf.tfidf
    monkeypatch.setattr(topics.tf, "tfidf", lambda counts, *more: plans.append(counts._jdf.queryExecution().optimizedPlan().toString()) or tfidf(counts, *more))
    assert topics.confident_errors(spark, small).count() == 3
    assert len(plans) == 1 and "Generate" not in plans[0]
