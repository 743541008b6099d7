"""Removing a site's boilerplate lines by how many of its pages carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmora.llm.quality import SPACES
from atmora.llm.storage import stored


def site_lines(docs: DataFrame, host: str, most_pages: float, least_pages: int) -> DataFrame:
    """Per host, the 64-bit hashes of lines that more than ``most_pages`` of its pages carry, and ``least_pages`` at least.

    A page counts once for a line.  Lines are counted before they are shuffled,
    so neither a large site nor a very common line meets in one task.  A page of
    n different lines carries n of them, so a host has at most (mean lines of a
    page) / ``most_pages`` such lines, however many pages it has.
    """
    found = F.filter(F.split("text", "\n"), lambda x: F.translate(x, SPACES, "") != "")
    hashes = F.array_distinct(F.transform(found, lambda x: F.xxhash64(x)))
    counts = docs.select(host, F.explode(hashes).alias("line")).groupBy(host, "line").agg(F.count("*").alias("pages"))
    totals = stored(docs.groupBy(F.col(host).alias("_host")).agg(F.count("*").alias("all_pages")), "site-pages")
    return (
        counts.where(F.col("pages") >= least_pages)
        .join(totals, F.col(host).eqNullSafe(F.col("_host")))
        .where(F.col("pages") > most_pages * F.col("all_pages"))
        .groupBy("_host")
        .agg(F.collect_list("line").alias("_site_lines"))
    )


def _copied_lines(pages: DataFrame) -> DataFrame:
    """Per host, those of its site lines that stand mostly on pages made up of site lines.

    ``pages`` has _host, _found (the site lines of a page) and _copy (whether
    they are most of it).
    """
    hashes = F.array_distinct(F.transform("_found", lambda x: F.xxhash64(x)))
    return (
        pages.select("_host", "_copy", F.explode(hashes).alias("line"))
        .groupBy("_host", "line")
        .agg(F.avg(F.col("_copy").cast("int")).alias("copies"))
        .where("copies > 0.5")
        .groupBy(F.col("_host").alias("_copied_host"))
        .agg(F.collect_list("line").alias("_copied_lines"))
    )


def drop_site_lines(
    docs: DataFrame, host: str = "source", most_pages: float = 0.1, least_pages: int = 5, most_text: float = 0.5
) -> DataFrame:
    """Drop each line that more than ``most_pages`` of its host's pages carry; add n_lines and n_dropped.

    Such lines frame a site's pages, but a text that many pages copy has them
    too.  A page that would lose more than ``most_text`` of its characters may
    be such a copy: it loses only lines that at least half of their pages have
    around a text of their own, like a menu, and keeps the others.  So near
    copies stay whole, and so do the pages of a site that has little besides
    its frame.

    Lines are compared whole, spaces included; blank lines always stay.  A page
    made of dropped lines alone is a copy of a page rather than a frame around
    content, and keeps its text.  So does a null text, with no lines.  Pages
    without a host form one site.  Repeated rows count as pages of their own;
    other columns stay as they are.  A column n_lines or n_dropped is an error.
    """
    sites = stored(site_lines(docs, host, most_pages, least_pages), "site-lines")

    def with_found(sites: DataFrame, how: str) -> DataFrame:
        step = docs.join(sites, F.col(host).eqNullSafe(F.col("_host")), how).withColumn("_lines", F.split("text", "\n"))
        step = step.withColumn("_found", F.filter("_lines", lambda x: F.array_contains("_site_lines", F.xxhash64(x))))
        return step.withColumn("_copy", F.length(F.array_join("_found", "")) > most_text * F.length("text"))

    copied = _copied_lines(with_found(sites, "inner").select("_host", "_found", "_copy"))
    sites = stored(sites.join(copied, F.col("_host").eqNullSafe(F.col("_copied_host")), "left").drop("_copied_host"), "site-frames")
    step = with_found(sites, "left")
    spared = F.when(F.col("_copy"), F.col("_copied_lines"))
    gone = F.when(spared.isNull(), F.col("_site_lines")).otherwise(F.array_except("_site_lines", spared))
    step = step.withColumn("_gone", gone)
    left = F.filter("_lines", lambda x: ~F.array_contains("_gone", F.xxhash64(x)))
    step = step.withColumn("_left", F.when(F.col("_gone").isNull(), F.col("_lines")).otherwise(left))
    content = F.exists("_left", lambda x: F.translate(x, SPACES, "") != "")
    step = step.withColumn("_left", F.when(content, F.col("_left")).otherwise(F.col("_lines")))
    lost = F.size("_lines") - F.size("_left")
    text = F.when(lost > 0, F.array_join("_left", "\n")).otherwise(F.col("text"))
    return step.select(
        *(text.alias("text") if c == "text" else F.col(c) for c in docs.columns),
        F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")).cast("long").alias("n_lines"),
        F.coalesce(lost, F.lit(0)).cast("long").alias("n_dropped"),
    )
