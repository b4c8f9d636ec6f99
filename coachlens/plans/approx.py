"""Approximate dashboard figures: sketches instead of exact distinct counts
and sorts, each a combinable aggregate with a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_customers_by_coach(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per coach (relative SD ``rsd``)."""
    return clean.groupBy("coach").agg(
        F.approx_count_distinct("customer_c", rsd).cast("long").alias("approx_customers"))


def approx_pull_age_quantiles(last_pulls: DataFrame, quantiles=QUANTILES,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of days since each participant's last pull.

    The rank error is at most 1/``accuracy`` of the number of values.
    """
    qs = [float(q) for q in quantiles]
    stats = last_pulls.agg(
        F.percentile_approx("days_since_last_pull", qs, accuracy).alias("__days"),
        F.count("days_since_last_pull").alias("participants"))
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("__days").alias("days"))
    return stats.select(F.explode(zipped).alias("__z"), "participants").select(
        F.col("__z.q").alias("q"), F.col("__z.days").alias("days"), "participants")
