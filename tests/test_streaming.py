"""Streaming refresh: any batch split, any arrival order and restarts give the batch result."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from atmora.operators.snapshot import latest_documents
from atmora.sources import tables
from atmora.streaming import refresh
from support import duckdb_rows, rows_match
from atmora.plans import reference_sql as R


def split_into_files(fetches, staging, incoming, parts, reverse=False):
    """Stage ``fetches`` as ``parts`` files in landed_at order (or its reverse).

    Returns (staged folder, published file name) pairs; ``publish`` links them
    into ``incoming`` one by one, as an upstream fetcher would append files.
    """
    order = F.col("landed_at").desc() if reverse else F.col("landed_at").asc()
    ranked = fetches.withColumn("_part", F.ntile(parts).over(Window.orderBy(order, "fetch_id")))
    paths = []
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{staging}/batch-{i}")
        paths.append((f"{staging}/batch-{i}", f"{incoming}/part-{i:03d}.parquet"))
    return paths


def publish(paths, upto):
    import glob
    import os

    for src, dst in paths[:upto]:
        if os.path.exists(dst):
            continue
        [f] = glob.glob(f"{src}/part-*.parquet")
        os.link(f, dst)


def test_snapshot_and_failures_streams(spark, small, tmp_path):
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    paths = split_into_files(tables.fetches(spark, small), str(tmp_path / "staging"), str(incoming), 4, reverse=True)
    root = str(tmp_path / "store")
    publish(paths, 1)
    refresh.snapshot(refresh.response_stream(spark, str(incoming), files_per_batch=1), root, f"{root}/cp-s")
    refresh.failures(refresh.response_stream(spark, str(incoming), files_per_batch=1), root, f"{root}/cp-f")
    publish(paths, 4)
    snap = refresh.snapshot(refresh.response_stream(spark, str(incoming), files_per_batch=1), root, f"{root}/cp-s")
    fails = refresh.failures(refresh.response_stream(spark, str(incoming), files_per_batch=1), root, f"{root}/cp-f")
    _, expected = duckdb_rows(R.STREAMING_LATEST_SNAPSHOT_SQL, small)
    assert rows_match([tuple(r) for r in snap.collect()], expected) == []
    _, expected = duckdb_rows(R.STREAMING_FETCH_FAILURES_SQL, small)
    assert rows_match([tuple(r) for r in fails.collect()], expected) == []


def test_streams_read_a_table_stored_as_a_folder(spark, small, tmp_path):
    """A large table is a folder of part files; the streams see every row of it."""
    import shutil

    from atmora.plans import jobs

    folder = tmp_path / "tables"
    folder.mkdir()
    shutil.copy(f"{small}/feeds.parquet", folder / "feeds.parquet")
    spark.read.parquet(f"{small}/fetches.parquet").repartition(3).write.parquet(str(folder / "fetches.parquet"))
    for job in (jobs.streaming_latest_snapshot, jobs.streaming_fetch_failures, jobs.incremental_refresh):
        rows = [set(map(str, job(spark, d).collect())) for d in (str(folder), small)]
        assert rows[0] and rows[0] == rows[1], job.__name__


def test_a_stop_during_a_merge_loses_no_earlier_winner(spark, small, tmp_path):
    fetches = tables.fetches(spark, small)
    first, second = fetches.where("fetch_id % 2 = 0"), fetches.where("fetch_id % 2 = 1")
    table = f"{tmp_path}/snapshot"
    handle = refresh.snapshot_handler(table)
    handle(first, 0)
    before = sorted(map(str, refresh.read_snapshot(spark, table).collect()))

    # The job stops while rows are written: some files are there, others aren't.
    stop = F.when(F.col("feed") == "weather_data", F.raise_error(F.lit("stopped"))).otherwise(F.col("body")).cast("string")
    with pytest.raises(Exception, match="stopped"):
        handle(second.withColumn("body", stop), 1)
    (tmp_path / "snapshot" / "version=2" / "run_date=2026-03-01").mkdir(parents=True, exist_ok=True)
    (tmp_path / "snapshot" / "version=2" / "run_date=2026-03-01" / "part-0.parquet").write_bytes(b"unfinished")
    assert sorted(map(str, refresh.read_snapshot(spark, table).collect())) == before

    for epoch in (1, 1):  # the restart runs the batch again, and a repeat changes nothing
        handle(second, epoch)
        expected = latest_documents(fetches).select(*refresh.SNAPSHOT_COLUMNS)
        assert sorted(map(str, refresh.read_snapshot(spark, table).collect())) == sorted(map(str, expected.collect()))
