"""Approximate profiles: distinct counts from mergeable HLL sketches, quantiles from
Spark's percentile sketch, heavy hitters and stratified samples.

Sketches are aggregated map-side and merged after the shuffle, so their cost per group is
fixed whatever the group's size. HLL sketches in their list and set modes count exactly
up to a few hundred distinct values, so small groups come out exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import utc_date

# log2 of HLL buckets: 2^14 buckets give about 0.8% relative standard error.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: relative rank error at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct(c: Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values (exact for small counts)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_distinct_people_per_day(records: DataFrame) -> DataFrame:
    """Per UTC fetch day: exact records and estimated distinct persons (uuids)."""
    return records.groupBy(utc_date(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        approx_distinct(F.col("login.uuid")).alias("approx_persons"),
    )


def approx_distinct_usernames_by_nat(records: DataFrame) -> DataFrame:
    """Per nationality: exact records and estimated distinct usernames (case-sensitive)."""
    return records.groupBy("nat").agg(
        F.count(F.lit(1)).alias("records"),
        approx_distinct(F.col("login.username")).alias("approx_usernames"),
    )


def approx_age_quantiles(records: DataFrame) -> DataFrame:
    """Per nationality: exact count and approximate quartiles of age at fetch."""
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    return (
        records.select("nat", F.col("dob.age").alias("age"))
        .where(F.col("age").isNotNull())
        .groupBy("nat")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "nat",
            "n",
            F.col("q")[0].cast("int").alias("q25"),
            F.col("q")[1].cast("int").alias("q50"),
            F.col("q")[2].cast("int").alias("q75"),
        )
    )


def heavy_hitter_cities(records: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Cities holding at least ``min_share`` of the rows with a city, with their counts.

    Counts come from a map-side combined aggregate, so they are exact and the threshold
    is applied to exact figures; the total is a single scalar computed first.
    """
    cities = records.select(F.col("location.city").alias("city")).where(F.col("city").isNotNull())
    total = cities.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return (
        cities.groupBy("city")
        .agg(F.count(F.lit(1)).alias("est_records"))
        .where(F.col("est_records") >= F.lit(min_share * total))
    )


def stratified_sample(
    records: DataFrame,
    stratum: str,
    fraction: float,
    seed: int = 17,
    fractions: dict[str, float] | None = None,
) -> DataFrame:
    """Keep each row independently with its stratum's probability (default ``fraction``).

    Sampling is a per-row coin flip seeded per partition, so it needs no shuffle, no
    collected list of strata and gives the same rows when a lost task is recomputed.
    """
    p: Column = F.lit(fraction)
    if fractions:
        lookup = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(v))])
        p = F.coalesce(lookup[F.col(stratum)], F.lit(fraction))
    return records.where(F.rand(seed) < p)
