"""Tables that are replaced as a whole, one or several together, while others read them.

Each version is a folder of its own. Spark writes its ``_SUCCESS`` file last, so a version
counts from the moment it is complete, and a replacement that stops half-way changes nothing.
Earlier versions stay for readers that began with them, until the store's own clean-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """Number of each version and whether it is complete."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(root)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return {}
    names = [status.getPath().getName() for status in store.listStatus(folder)]
    return {int(n[1:]): bool(store.exists(hadoop.Path(f"{root}/{n}/_SUCCESS"))) for n in names if n[:1] == "v" and n[1:].isdigit()}


def replace(table: DataFrame, root: str) -> None:
    """Make ``table`` the new content of the table at ``root``, which it may read itself."""
    root = root.rstrip("/")
    latest = max(_versions(table.sparkSession, root), default=0)
    table.write.parquet(f"{root}/v{latest + 1}")


def replace_together(tables: dict[str, DataFrame], root: str) -> None:
    """Make ``tables`` the new content of the tables of these names at ``root``, all or none."""
    root = root.rstrip("/")
    spark = next(iter(tables.values())).sparkSession
    version = f"{root}/v{max(_versions(spark, root), default=0) + 1}"
    for name, table in tables.items():
        table.write.parquet(f"{version}/{name}")
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{version}/_SUCCESS")
    done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(done).close()


def exists(spark: SparkSession, root: str) -> bool:
    """Is there a complete version yet?"""
    return any(_versions(spark, root.rstrip("/")).values())


def read(spark: SparkSession, root: str, name: str = "") -> DataFrame:
    """The last complete version, of the table ``name`` where several are replaced together."""
    root = root.rstrip("/")
    complete = [n for n, whole in _versions(spark, root).items() if whole]
    if not complete:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(f"{root}/v{max(complete)}/{name}".rstrip("/"))
