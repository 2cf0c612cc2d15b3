"""Single files in an object store or shared folder, listed, read and written on executors.

Names may hold spaces and colons, and a file that can't be written only fails itself.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import stored

# (path, content) -> None; raises when the file can't be written.
Put = Callable[[str, bytes], None]


def store_of(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a URI or absolute path."""
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri.removeprefix("file:")
    scheme, rest = uri.split("://", 1)
    if scheme == "file":
        return pafs.LocalFileSystem(), rest
    return pafs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}")


def put(path: str, content: bytes) -> None:
    """Write one file whole or not at all, replacing an earlier one."""
    store, path = store_of(path)
    folder, name = posixpath.split(path)
    store.create_dir(folder)
    partial = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(partial) as out:
        out.write(content)
    store.move(partial, path)


def write_each(rows: DataFrame, path: str, content: str, write: Put = put) -> DataFrame:
    """Write column ``content`` to the file named by column ``path``, one per row, where it is set.

    Returns the other columns and ``error``: NULL, or what kept this row's file from being
    written. The files are written once, when this is called.
    """
    others = [c for c in rows.columns if c not in (path, content)]

    # A row-wise function gets few rows at a time; an Arrow batch could hold thousands of files.
    @F.udf("string", useArrow=False)
    def error(at: str | None, text: str | None) -> str | None:
        if at is not None:
            try:
                write(at, (text or "").encode())
            except Exception as exc:
                return type(exc).__name__
        return None

    return stored(rows.select(*others, error.asNondeterministic()(path, content).alias("error")), "written-objects")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, size) of all files below ``root``, hidden ones left out. Folders of one depth are
    listed at the same time by different tasks; the driver sees no file names."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder in batch["path"]:
                store, at = store_of(folder)
                found = store.get_file_info(pafs.FileSelector(at, allow_not_found=True))
                found = [(f.path, f.size or 0, f.type == pafs.FileType.Directory) for f in found if not f.base_name.startswith((".", "_"))]
                prefix = folder.removesuffix(at)
                yield pd.DataFrame([(prefix + p, s, d) for p, s, d in found], columns=["path", "size", "folder"])

    level, files = spark.createDataFrame([(root,)], "path string"), None
    while True:
        spread = level.repartition(spark.sparkContext.defaultParallelism, "path")
        found = stored(spread.mapInPandas(run, "path string, size long, folder boolean"), "listed-files")
        here = found.where("not folder").drop("folder")
        files = here if files is None else files.unionByName(here)
        level = found.where("folder").select("path")
        if level.isEmpty():
            return files


def read_files(files: DataFrame) -> DataFrame:
    """(path, text) of each listed file, read whole as UTF-8."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, at = store_of(path)
                with store.open_input_stream(at, compression=None) as source:
                    yield pd.DataFrame({"path": [path], "text": [source.read().decode()]})

    parallel = files.sparkSession.sparkContext.defaultParallelism
    return files.select("path").repartition(parallel, F.xxhash64("path")).mapInPandas(run, "path string, text string")
