"""A mergeable quantile sketch for non-negative values, stored as a DataFrame of counts per logarithmic bucket.

Quantiles have a bounded relative error (Masson, Rim and Lee, "DDSketch", 2019). Sketches merge by adding counts,
so the result is independent of merge order and deterministic across reruns and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
BUCKET_GROWTH = (1 + RELATIVE_ERROR) ** 2
ZERO_BUCKET = -(1 << 30)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count `n` for each group and `bucket` of `value_col`, ignoring null values."""
    bucket = F.when(
        F.col(value_col) > 0, F.round(F.log(BUCKET_GROWTH, value_col)).cast("int")
    ).otherwise(ZERO_BUCKET)
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.expr("count(*) AS n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple batches into one sketch per group of `keys`."""
    return sketches.groupBy(*keys, "bucket").agg(F.expr("sum(n) AS n"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's value count `n` and one column per named quantile in `probabilities`."""
    window = Window.partitionBy(*keys)
    cdf = merge(sketches, keys).select(
        *keys,
        "n",
        F.pow(F.lit(BUCKET_GROWTH), "bucket").alias("value"),
        (F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)).alias(
            "reached"
        ),
    )
    return cdf.groupBy(*keys).agg(
        F.expr("sum(n) AS n"),
        *(
            F.min(F.when(F.col("reached") >= prob, F.col("value"))).alias(name)
            for name, prob in probabilities.items()
        ),
    )
