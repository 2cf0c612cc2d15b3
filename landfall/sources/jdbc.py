"""Publishing to an external relational database through its JDBC driver.

``append`` writes a DataFrame into an existing table from the executors, in parallel, with
at most ``max_connections`` open connections and batched inserts; it never creates,
de-duplicates or updates rows.

``publish_all_or_nothing`` puts several tables in place together: executors write each
DataFrame to its own staging table, the staged row counts are checked against the
expected counts, and one database transaction on the driver copies every staging table
into its target (``INSERT ... SELECT``) and commits, or rolls back all of them.

The database's JDBC driver must be on the Spark classpath. The transaction uses the JVM's
``java.sql.DriverManager`` through the classic (non-Connect) session.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("landfall.jdbc")


def append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    max_connections: int = 8,
) -> None:
    """Append every row of ``df`` to ``table``; NULLs stay NULL, duplicates stay."""
    if df.rdd.getNumPartitions() > max_connections:
        df = df.coalesce(max_connections)
    (
        df.write.mode("append")
        .option("batchsize", batch_size)
        .option("numPartitions", max_connections)
        .jdbc(url, table, properties=properties or {})
    )


def read(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table back."""
    return spark.read.jdbc(url, table, properties=properties or {})


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def publish_all_or_nothing(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    expected_rows: dict[str, int],
    url: str,
    properties: dict[str, str] | None = None,
    staging_suffix: str = "_staging",
) -> None:
    """Copy every DataFrame into its target table in one transaction, or change nothing.

    Staging tables are replaced on each call, so a retried publish starts clean. Column
    names are quoted, since Spark's JDBC writer quotes them too.
    """
    props = properties or {}
    for name, df in tables.items():
        df.write.mode("overwrite").jdbc(url, name + staging_suffix, properties=props)
        staged = read(spark, url, name + staging_suffix, props).count()
        if staged != expected_rows[name]:
            raise RuntimeError(f"staging of {name} holds {staged} rows, expected {expected_rows[name]}")

    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for name, df in tables.items():
            cols = ", ".join(_quote(c) for c in df.columns)
            stmt.executeUpdate(
                f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {name + staging_suffix}"
            )
        conn.commit()
        log.info("published %s", {n: expected_rows[n] for n in tables})
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
