"""Reading and replacing stored tables, and reading delimited text.

Tables are Parquet directories by default; any format Spark can load
(``delta`` when its package is on the classpath) passes through ``fmt``.
File formats have no transaction log, so ``overwrite_table`` writes the new
rows beside the table and swaps the folders only when they are complete.
It refuses rows that are read from the table itself.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

#: Formats whose tables are plain folders of files.
FILE_FORMATS = {"parquet", "orc", "json", "csv", "text", "avro"}


class OverwriteOfSourceError(ValueError):
    """Raised when a table would be overwritten with rows read from itself."""


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current contents of a stored table, rows and column values as stored."""
    return spark.read.format(fmt).load(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    header: bool = True,
    schema=None,
) -> DataFrame:
    """Delimited text with a header; every column is read as text unless a schema is given."""
    reader = spark.read.option("header", str(header).lower()).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def _path_part(uri: str) -> str:
    """The path of a location without scheme or authority, normalised.

    ``hdfs:///t``, ``hdfs://nn:8020/t`` and ``/t`` all give ``/t``, so a
    location is recognised however it is spelled (a same-path location on
    another file system is refused too, which errs on the safe side).
    """
    parsed = urlparse(uri)
    path = parsed.path or uri
    if parsed.scheme in ("", "file"):
        path = os.path.abspath(path)
    return os.path.normpath(path)


def source_locations(df: DataFrame) -> Iterator[str]:
    """The folders and files that ``df`` is defined over, subqueries included.

    Taken from the plan as written, so a persisted DataFrame still names its files.
    """
    plan = df._jdf.queryExecution().analyzed()
    nested = plan.subqueriesAll()
    for part in [plan, *(nested.apply(i) for i in range(nested.size()))]:
        leaves = part.collectLeaves()
        for leaf in (leaves.apply(i) for i in range(leaves.size())):
            if leaf.getClass().getSimpleName() != "LogicalRelation":
                continue
            relation = leaf.relation()
            if relation.getClass().getSimpleName() == "HadoopFsRelation":
                roots = relation.location().rootPaths()
                yield from (roots.apply(i).toString() for i in range(roots.size()))


def reads_from(df: DataFrame, path: str) -> bool:
    """True when ``df`` is defined over ``path``, something in it, or a folder that holds it."""
    target = _path_part(path)
    return any(
        os.path.commonpath([target, source]) in (target, source)
        for source in map(_path_part, source_locations(df))
    )


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> str | None:
    """Replace the whole table at ``path`` with ``df``; a rerun leaves the same table.

    Refuses, before anything is written, when ``df`` reads from ``path``.  A write
    that fails leaves the stored table as it was.  The replaced files are kept in a
    hidden folder beside the table, whose location is returned (None if there was no
    table): running readers can finish, and whoever owns the table decides when to
    remove it.  Formats with a transaction log replace the table by their own means.
    """
    if reads_from(df, path):
        raise OverwriteOfSourceError(
            f"refusing to overwrite {path}: the rows to write are read from it"
        )
    if fmt not in FILE_FORMATS:
        df.write.format(fmt).mode("overwrite").save(path)
        return None
    spark = df.sparkSession
    location = spark._jvm.org.apache.hadoop.fs.Path
    target = location(path)
    files = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    run = uuid.uuid4().hex[:12]
    written, replaced = (location(target.getParent(), f"_{target.getName()}-{what}-{run}") for what in ("new", "replaced"))
    try:
        df.write.format(fmt).save(written.toString())
        existed = files.exists(target)
        if existed and not files.rename(target, replaced):
            raise OSError(f"could not set aside the table at {path}")
        if not files.rename(written, target):
            if existed:
                files.rename(replaced, target)
            raise OSError(f"could not move the new rows to {path}")
    except BaseException:
        files.delete(written, True)
        raise
    spark.catalog.refreshByPath(path)
    return replaced.toString() if existed else None


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append ``df`` to the table at ``path``, creating it when absent."""
    df.write.format(fmt).mode("append").save(path)
