"""Intermediate tables in the folder that every executor can reach."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from atmora.session import scratch_path

#: Drops a query's shuffle files when it ends, instead of when Spark's driver next frees memory.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Paths written within each ``frees_tables`` call that is under way.
_written: list[list[str]] = []


def frees_tables(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what ``build`` returns, then delete the tables that it stored on the way there."""

    @wraps(build)
    def run(*args, **options) -> DataFrame:
        _written.append([])
        try:
            result = build(*args, **options)
        finally:
            paths = _written.pop()
        # An outer call, if any, frees the result in its turn.
        result = stored(result, build.__name__)
        context = result.sparkSession.sparkContext
        for path in paths:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        return result

    return run


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it as read from there.

    Later steps then start from files: a lost executor costs a re-read, not
    the work that led up to the table, and each of several uses is a scan.
    The shuffles behind the table are dropped once it is written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    if _written:
        _written[-1].append(path)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
