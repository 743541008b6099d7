"""Writing and reading the stored layers.

Layout under a store root::

    landing/feed=<feed>/run_date=<date>/       raw status-200 responses (append-only)
    quarantine/run_date=<date>/                invalid latest documents and why
    bronze/<feed>/run_date=<date>/             one row per forecast hour and feed
    silver/run_date=<date>/                    both feeds joined per place and hour
    quality/run_date=<date>/                   verdict per place, where reports are gated
    silver_quarantine/run_date=<date>/         silver rows of places that failed
    gold/<report>/run_date=<date>/part-*.csv   the four reports, UTF-8 with header

Every derived layer is written with dynamic partition overwrite: rebuilding a
date replaces that date and leaves the others alone, so reruns and backfills
are idempotent.  Each layer is read back from storage before the next one is
built, which cuts the lineage: a lost executor recomputes from the last
written layer, not from the raw responses.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmora.columns import SILVER_COLUMNS, SILVER_SCHEMA
from atmora.feeds import FeedSpec
from atmora.operators import reports
from atmora.operators.align import merge_feeds
from atmora.operators.flatten import flatten_feed, parse_documents, quarantine
from atmora.operators.gate import judge
from atmora.sources.landing import _exists

REPORTS = (
    # (file name, builder, sort column)
    ("precipitation", reports.precipitation_effect, "has_precipitation"),
    ("wind", reports.wind_effect, "avg_wind_speed"),
    ("hourly_patterns", reports.hourly_patterns, "hour"),
    ("humidity_df", reports.temperature_effect, "avg_temperature"),
)


def _partition_files(spark: SparkSession, path: str, day) -> frozenset:
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{path}/run_date={day}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return frozenset()
    return frozenset(st.getPath().getName() for st in fs.listStatus(folder) if st.isFile())


def _clear_dates(df: DataFrame, path: str, fmt: str, days, options) -> None:
    """Empty the given date partitions with Spark's static partition overwrite."""
    spark = df.sparkSession
    name = f"atmora_layer_{uuid.uuid4().hex[:12]}"
    fields = [f for f in df.schema.fields if f.name != "run_date"]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    opts = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
    spark.sql(
        f"CREATE TABLE {name} ({columns}, run_date date) USING {fmt} "
        + (f"OPTIONS ({opts}) " if opts else "")
        + f"PARTITIONED BY (run_date) LOCATION '{path}'"
    )
    try:
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
        for day in days:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (run_date = DATE'{day}') SELECT {nulls} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_by_date(df: DataFrame, path: str, fmt: str = "parquet", dates=None, **options) -> None:
    """Write ``df`` by run date, replacing each date it has rows for.

    ``dates`` are the run dates being rebuilt.  A rebuilt date that ends up
    with no rows would keep its old files under dynamic overwrite; such
    dates (stored before, untouched by this write) are emptied afterwards
    with a static partition overwrite.
    """
    spark = df.sparkSession
    before = {d: _partition_files(spark, path, d) for d in dates or ()}
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date")
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)
    stale = [d for d, files in before.items() if files and _partition_files(spark, path, d) == files]
    if stale:
        _clear_dates(df, path, fmt, stale, options)


def read_written(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    """Read a layer back with the schema it was written with.

    An explicit schema keeps the read valid when a write produced no files
    (a date with no rows), where inference would fail.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.format(fmt).load(path)


def bronze_path(root: str, feed: str) -> str:
    return f"{root}/bronze/{feed}"


def build_bronze(
    docs: DataFrame, specs: Mapping[str, FeedSpec], root: str, dates=None
) -> dict[str, DataFrame]:
    """Validate latest documents, write quarantine and bronze, return bronze read back.

    ``docs`` are latest documents (one per run date, feed and place).  The
    parsed documents are checkpointed once (to the cluster's checkpoint
    folder) so that JSON parsing runs once for the quarantine and every feed.
    """
    spark = docs.sparkSession
    parsed = parse_documents(docs, specs)
    # Keep what quarantine and flattening read (reason, time and typed
    # arrays); the raw body and hourly text would double the checkpoint.
    parsed = parsed.drop("body", "fetches", "_hourly").checkpoint(eager=True)
    write_by_date(quarantine(parsed), f"{root}/quarantine", dates=dates)
    out = {}
    for name, spec in specs.items():
        rows = flatten_feed(parsed, spec, specs)
        path = bronze_path(root, name)
        write_by_date(rows, path, dates=dates)
        cols = ["run_date", "city_name", "location_id", "fetch_id", "time"] + [n for n, _ in spec.typed_indicators]
        out[name] = _written(read_written(spark, path, rows.schema), dates, parsed).select(*cols)
    return out


def build_silver(bronze: Mapping[str, DataFrame], feed_order: Sequence[str], root: str, dates=None) -> DataFrame:
    """Join the bronze feeds per run date, place and hour; write and read back silver."""
    frames = []
    for name in feed_order:
        frames.append(bronze[name].drop("location_id", "fetch_id"))
    silver = merge_feeds(frames)
    path = f"{root}/silver"
    write_by_date(silver, path, dates=dates)
    return _written(read_written(silver.sparkSession, path, silver.schema), dates, frames[0]).select(*silver.columns)


def write_silver(silver: DataFrame, root: str, dates=None, mode: str = "replace") -> DataFrame:
    """Write silver rows by run date and return the written dates read back.

    ``mode="replace"`` (the default) makes a rerun of a date idempotent.
    ``mode="append"`` adds the rows to what the date already holds, so k runs
    of one date hold k copies, as when every run adds its own file.
    """
    path = f"{root}/silver"
    if mode == "append":
        silver.write.mode("append").partitionBy("run_date").parquet(path)
    elif mode == "replace":
        write_by_date(silver, path, dates=dates)
    else:
        raise ValueError(f"unknown silver write mode: {mode}")
    return _written(read_written(silver.sparkSession, path, silver.schema), dates, silver).select(*silver.columns)


def write_reports(silver: DataFrame, root: str, dates=None) -> DataFrame:
    """Write the four CSV reports per run date; return rows written per date and report.

    All four reports come from one aggregation pass over silver, whose small
    result is checkpointed and then written report by report.  Each report
    is one file per date, sorted ascending with nulls first by the report's
    sort column; the run date is the folder, not a column in the file.
    """
    suite = reports.report_suite(silver, materialize=lambda df: df.checkpoint(eager=True))
    counts = []
    for name, _, _ in REPORTS:
        report = _write_report(suite[name], name, root, dates)
        counts.append(
            _written(report, dates, silver)
            .groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("run_date").cast("date").alias("run_date"), F.lit(name).alias("report"), "rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _write_report(report: DataFrame, name: str, root: str, dates=None) -> DataFrame:
    """Write one report as a sorted CSV file per run date; return the stored report, read back."""
    [sort_col] = [column for known, _, column in REPORTS if known == name]
    path = f"{root}/gold/{name}"
    ordered = report.repartition(F.col("run_date")).sortWithinPartitions(
        F.col("run_date"), F.col(sort_col).asc_nulls_first()
    )
    write_by_date(ordered, path, fmt="csv", dates=dates, header="true", encoding="UTF-8")
    return read_written(report.sparkSession, path, report.schema, fmt="csv", header="true")


def report_passed(silver: DataFrame, root: str, dates=None) -> DataFrame:
    """Judge each run date and place of silver, set failing ones aside and report on the rest.

    Writes the verdicts (``quality/``), the silver rows of failed places
    (``silver_quarantine/``) and the four reports from the others.  A rerun
    replaces all three for its ``dates``.  Returns the verdicts, see ``judge``.
    """
    verdicts = judge(silver)
    write_by_date(verdicts, f"{root}/quality", dates=dates)
    stored = read_written(silver.sparkSession, f"{root}/quality", verdicts.schema)
    verdicts = _written(stored, dates, silver).select(*verdicts.columns)
    keys = ["run_date", "city_name"]
    write_by_date(silver.join(verdicts.where("not passed"), keys, "left_semi"), f"{root}/silver_quarantine", dates=dates)
    write_reports(silver.join(verdicts.where("passed"), keys, "left_semi"), root, dates)
    return verdicts


def restate_reports(restated: Mapping[str, DataFrame], root: str, dates) -> DataFrame:
    """Replace published reports of ``dates`` by ``restated`` ones (report name -> rows); return what changed.

    Reports that are not named stay as they are.  The result has a row for each
    category whose count differs (see ``reports.changed_categories``).  It is
    stored before anything is replaced.
    """
    new = {name: report.checkpoint(eager=True) for name, report in restated.items()}
    changes = []
    for name, report in new.items():
        published = read_written(report.sparkSession, f"{root}/gold/{name}", report.schema, fmt="csv", header="true")
        changes.append(reports.changed_categories(name, _for_dates(published, dates), report))
    changed = reduce(DataFrame.unionByName, changes).checkpoint(eager=True)
    for name, report in new.items():
        _write_report(report, name, root, dates)
    return changed


def run_dates(*frames: DataFrame) -> list:
    """The run dates that any of the frames has rows for, one value per day of history."""
    days = frames[0].select("run_date")
    for frame in frames[1:]:
        days = days.union(frame.select("run_date"))
    return sorted(r["run_date"] for r in days.where("run_date is not null").distinct().collect())


def _written(layer: DataFrame, dates, source: DataFrame) -> DataFrame:
    """The rows of a stored layer for the rebuilt ``dates``, or for those of ``source`` when none are given.

    Known dates prune partitions and leave the plan that made the layer alone.
    """
    if dates is not None:
        return _for_dates(layer, dates)
    return layer.join(source.select("run_date").distinct(), "run_date", "left_semi")


def _for_dates(df: DataFrame, dates) -> DataFrame:
    return df if dates is None else df.where(F.col("run_date").isin(list(dates)))


def read_bronze(spark: SparkSession, root: str, spec: FeedSpec, dates=None) -> DataFrame:
    """Stored bronze rows of one feed, pruned to ``dates`` (partition filter) when given."""
    columns = ", ".join(f"`{n}` {t}" for n, t in spec.typed_indicators)
    schema = f"city_name string, location_id bigint, fetch_id bigint, time string, {columns}, run_date date"
    df = _for_dates(read_written(spark, bronze_path(root, spec.name), schema), dates)
    return df.select("run_date", "city_name", "location_id", "fetch_id", "time", *[n for n, _ in spec.typed_indicators])


def read_silver(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Stored silver rows, pruned to ``dates`` (partition filter) when given."""
    return _for_dates(read_written(spark, f"{root}/silver", SILVER_SCHEMA), dates).select("run_date", *SILVER_COLUMNS)


def read_report(spark: SparkSession, root: str, name: str, silver_schema=SILVER_SCHEMA) -> DataFrame:
    """A stored report with its typed columns and ``run_date``."""
    build = {n: b for n, b, _ in REPORTS}[name]
    schema = build(spark.createDataFrame([], silver_schema)).schema
    return read_written(spark, f"{root}/gold/{name}", schema, fmt="csv", header="true")


def exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)
