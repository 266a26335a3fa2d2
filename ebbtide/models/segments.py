"""Cluster users into segments by activity, amount and burstiness."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, lit, log, stddev_pop

from ebbtide.functions.amounts import log_magnitude
from ebbtide.operators.rolling import window_totals
from ebbtide.storage.scratch import materialize
from ebbtide.window import TtlWindow

_FEATURE_COLUMNS = ("log_count", "log_amount", "burst_share")
_SEEDS = (1, 2, 3)

# Features with a lower standard deviation are treated as constant, since scaling would only amplify rounding error.
_MIN_STDDEV = 1e-9


def segment_users(df: DataFrame, burst_ttl_ms: int, num_segments: int = 4) -> DataFrame:
    """Aggregate finite rows to one row per user, with three features and a ``segment_id`` assigned by k-means.

    ``log_count`` is the log of the user's row count, ``log_amount`` their mean of ``ln(1 + |amount|)``, and
    ``burst_share`` the fraction of their rows whose window contains another row. Each is scaled to unit variance
    for clustering.
    """
    users_df = materialize(
        window_totals(df, TtlWindow(burst_ttl_ms), values=())
        .groupBy("user_id")
        .agg(
            log(count("*")).alias("log_count"),
            avg(log_magnitude("amount")).alias("log_amount"),
            expr("count_if(live_count > 1) / count(*) AS burst_share"),
        )
    )
    [(user_count, *stddevs)] = users_df.agg(
        count("*"), *map(stddev_pop, _FEATURE_COLUMNS)
    ).collect()
    scaled_cols = [
        col(name) / stddev
        for name, stddev in zip(_FEATURE_COLUMNS, stddevs)
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not scaled_cols:
        return users_df.withColumn("segment_id", lit(0))

    features_df = users_df.withColumn("features", array_to_vector(array(*scaled_cols)))
    models = []
    # Retry with another seed only if a fit leaves more than half of the variance unexplained.
    for seed in _SEEDS:
        models.append(
            KMeans(
                k=num_segments,
                seed=seed,
                maxIter=50,
                tol=0.01,
                predictionCol="segment_id",
            ).fit(features_df)
        )
        if models[-1].summary.trainingCost <= user_count * len(scaled_cols) / 2:
            break
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
