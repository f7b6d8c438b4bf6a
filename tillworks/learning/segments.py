"""Behavioural customer segmentation using k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.concurrency import run_concurrently
from tillworks.storage.scratch import materialize

# k-means only finds a local optimum, so fit with several seeds and keep the model with the lowest training cost.
_SEEDS = (1, 2, 3)


def segment(df: DataFrame, feature_cols: Sequence[str], segments: int) -> DataFrame:
    """Add a zero-based `segment` column. Features are long-tailed, so they are log-transformed and standardized."""
    df = materialize(df)
    if df.isEmpty():
        return df.withColumn("segment", F.lit(0))

    log_cols = {f"_log_{name}": F.log1p(name) for name in feature_cols}
    log_df = VectorAssembler(inputCols=list(log_cols), outputCol="logs").transform(
        df.withColumns(log_cols)
    )
    scaled_df = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(log_df)
        .transform(log_df)
    )

    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=segments, maxIter=30, tol=0.01, solver="row", predictionCol="segment"
    )
    models = run_concurrently(
        df.sparkSession, lambda seed: kmeans.fit(scaled_df, {kmeans.seed: seed}), _SEEDS
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*df.columns, "segment")
