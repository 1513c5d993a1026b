"""K-means segmentation on skewed, non-negative features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.sqltext import quote_all

# Training stops when no centroid moves further than this, in standard deviations.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 100
_CONSTANT_FEATURE_THRESHOLD = 1e-12


def assign_segments(
    df: DataFrame, feature_cols: Sequence[str], num_segments: int, seed: int = 0
) -> DataFrame:
    """Add a `segment` column with values from 0 to `num_segments` - 1.

    Features are log1p-transformed and standardised so that a few outliers cannot dominate the clustering.
    `df` is scanned several times, so it should be materialized.
    """
    log_exprs = [f"log1p({name})" for name in quote_all(feature_cols)]
    row_count, *moments = df.selectExpr(
        "count(1)", *[f"array(avg({x}), stddev_pop({x}))" for x in log_exprs]
    ).first()
    if not row_count:
        return df.selectExpr("*", "0 AS segment")
    features = [
        f"({x} - {mean}D) / {stddev}D" if stddev > _CONSTANT_FEATURE_THRESHOLD else "0D"
        for x, (mean, stddev) in zip(log_exprs, moments, strict=True)
    ]
    features_df = df.withColumn(
        "__features", array_to_vector(F.expr(f"array({', '.join(features)})"))
    )
    k_means = KMeans(
        k=num_segments, seed=seed, tol=_CONVERGENCE_TOLERANCE, maxIter=_MAX_ITERATIONS
    )
    model = (
        k_means.setFeaturesCol("__features")
        .setPredictionCol("segment")
        .fit(features_df)
    )
    return model.transform(features_df).drop("__features")
