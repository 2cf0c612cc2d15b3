"""Previous and next row within a key, in a given order, without grouping a key into one task.

A window ``partitionBy(key).orderBy(order)`` sends every row of a key to one task, so one
hot key holding a large share of the data becomes one huge task. Here the rows are
range-partitioned on ``(key, order...)`` first: Spark samples the sort keys and cuts a hot
key's rows into several ranges. Windows then run per range and key, and the rows at a range's
edge take their neighbour from the adjacent range's last (or first) row. Those edge rows form
a table of one row per range, so broadcasting them is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbour_in_order(
    df: DataFrame,
    key: str,
    order: list[str],
    cols: list[str],
    direction: str = "previous",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``<direction>_<col>`` for each col and ``has_<direction>``: the values of the row
    before (``previous``) or after (``next``) each row among rows of the same key.

    Rows whose key is NULL are kept and have no neighbours. Rows tied on ``(key, order)``
    are taken in the order of ``cols``.
    """
    previous = direction == "previous"
    sort_cols = [key, *order]
    # Without an explicit count the range exchange follows the session's shuffle sizing and
    # adaptive execution may merge adjacent ranges, which keeps them contiguous and ordered.
    ranged = df.repartitionByRange(partitions, *sort_cols) if partitions else df.repartitionByRange(*sort_cols)
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)

    place = list(dict.fromkeys([*order, *cols]))
    pick, shift = (F.max, F.lead) if previous else (F.min, F.lag)
    edges = ranged.groupBy("_range").agg(pick(F.struct(key, *place)).alias("_edge"))
    # Each range's edge row is handed to the range after it (or before it).
    edges = edges.select(shift("_range").over(Window.orderBy("_range")).alias("_range"), "_edge").dropna(subset=["_range"])

    within = Window.partitionBy("_range", key).orderBy(*place)
    near = (F.lag if previous else F.lead)(F.struct(*cols)).over(within)
    found = ranged.withColumn("_near", near).join(F.broadcast(edges), "_range", "left")
    across = F.when(F.col(f"_edge.{key}") == F.col(key), F.struct(*[F.col(f"_edge.{c}").alias(c) for c in cols]))
    found = found.withColumn("_near", F.when(F.col(key).isNotNull(), F.coalesce("_near", across)))
    return found.select(
        *df.columns,
        *[F.col(f"_near.{c}").alias(f"{direction}_{c}") for c in cols],
        F.col("_near").isNotNull().alias(f"has_{direction}"),
    )
