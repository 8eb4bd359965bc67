"""Tree ensembles, stacking and feature encoding on MLlib.

A stacked model fits its base models on the training rows, turns their hard
predictions into a small feature vector and fits a logistic meta model on it.
Every learned step (indexers, encoders, weights, base and meta models) sees
training rows only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assembler(columns: Sequence[str], out: str = "features") -> VectorAssembler:
    """Columns into one vector; a missing value becomes NaN instead of failing the row."""
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="keep")


def with_weights(df: DataFrame, weights: DataFrame, label: str = "label", out: str = "weight") -> DataFrame:
    """Attach the per-label weight (a two-row table, broadcast) to every row."""
    w = weights.select(F.col("label").alias(label), F.col("weight").alias(out))
    return df.join(F.broadcast(w), label)


def confusion(pred: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """Rows per (label, prediction), both as doubles."""
    return pred.groupBy(*by, F.col(label).cast("double").alias("label"), F.col(prediction).cast("double").alias("prediction")).agg(
        F.count(F.lit(1)).alias("count")
    )


@dataclass
class StackedModel:
    """Fitted base models and the meta model over their hard predictions."""

    base: list[tuple[str, Model]]
    meta: Model
    features: str = "features"

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for name, m in self.base:
            m = m.copy()
            m.setPredictionCol(name)
            for p in ("probabilityCol", "rawPredictionCol"):
                if m.hasParam(p):
                    m.set(m.getParam(p), f"{name}_{p}")
            out = m.transform(out)
            out = out.drop(*[c for c in out.columns if c.startswith(f"{name}_") and c.endswith("Col")])
        meta_in = VectorAssembler(inputCols=[n for n, _ in self.base], outputCol="__meta").transform(out)
        return self.meta.transform(meta_in).drop("__meta")


def fit_stacked(train: DataFrame, base: Sequence[tuple[str, object]], meta: LogisticRegression, label: str = "label") -> StackedModel:
    """Fit each base estimator on ``train``, then ``meta`` on their training predictions."""
    fitted = [(name, est.fit(train)) for name, est in base]
    partial = StackedModel(fitted, None)
    out = train
    for name, m in fitted:
        m = m.copy()
        m.setPredictionCol(name)
        for p in ("probabilityCol", "rawPredictionCol"):
            if m.hasParam(p):
                m.set(m.getParam(p), f"{name}_{p}")
        out = m.transform(out)
    meta_in = VectorAssembler(inputCols=[n for n, _ in fitted], outputCol="__meta").transform(out)
    partial.meta = meta.setFeaturesCol("__meta").setLabelCol(label).fit(meta_in)
    return partial

