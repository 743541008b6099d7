"""Mixing documents of overlapping sources to a target size per source.

Documents that belong to the same sources are one pattern.  A flow routes each
pattern's words to the quotas of its sources; a pattern may be used several
times over, and every further use costs more than the one before.  The
cheapest flow says how many words of each pattern the mix takes, and a seeded
draw picks the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atmora.llm.storage import stored

#: Patterns whose plan goes to every executor; with more, Spark chooses the join.
BROADCAST_PATTERNS = 100_000


def shared_quotas(sizes: Mapping[str | None, int], weights: Mapping[str | None, int], most_repeats: int) -> dict[str | None, Fraction]:
    """Each source's part by weight of all words, at most ``most_repeats`` times its own; the others share the excess."""
    quotas: dict[str | None, Fraction] = {}
    left, open_sources = Fraction(sum(sizes.values())), set(sizes)
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        shares = {s: left * weights[s] / total for s in open_sources}
        full = {s for s in open_sources if shares[s] > most_repeats * sizes[s]}
        if not full:
            return quotas | shares
        for s in full:
            quotas[s] = Fraction(most_repeats * sizes[s])
            left -= quotas[s]
        open_sources -= full
    return quotas


class _Network:
    """Arcs with room left; each has its reverse beside it."""

    def __init__(self):
        self.ends: list[Hashable] = []
        self.room: list[int] = []
        self.arcs: defaultdict[Hashable, list[int]] = defaultdict(list)

    def connect(self, a: Hashable, b: Hashable, room: int) -> int:
        for start, end, free in ((a, b, room), (b, a, 0)):
            self.arcs[start].append(len(self.ends))
            self.ends.append(end)
            self.room.append(free)
        return len(self.ends) - 2

    def fill(self, start: Hashable, goal: Hashable) -> None:
        """Push as much as there is room for, along shortest ways first."""
        while True:
            depth, order = {start: 0}, [start]
            for node in order:
                for arc in self.arcs[node]:
                    if self.room[arc] and self.ends[arc] not in depth:
                        depth[self.ends[arc]] = depth[node] + 1
                        order.append(self.ends[arc])
            if goal not in depth:
                return
            tried, way = dict.fromkeys(order, 0), []
            while True:
                node = self.ends[way[-1]] if way else start
                if node == goal:
                    amount = min(self.room[arc] for arc in way)
                    for arc in way:
                        self.room[arc] -= amount
                        self.room[arc ^ 1] += amount
                    way = []
                elif tried[node] < len(self.arcs[node]):
                    arc = self.arcs[node][tried[node]]
                    if self.room[arc] and depth.get(self.ends[arc]) == depth[node] + 1:
                        way.append(arc)
                    else:
                        tried[node] += 1
                elif way:
                    tried[self.ends[way.pop() ^ 1]] += 1
                else:
                    break


def route(patterns: Sequence[tuple[Sequence[str], int]], quotas: Mapping[str, int], most_repeats: int) -> list[dict[str, int]]:
    """Words that each pattern (its sources and size) gives to each source, with the fewest repeats that come nearest to the quotas.

    The cost lies in how often a pattern is used, so the cheapest flow first
    takes all it can from single uses, then from second ones, and so on.
    """
    network = _Network()
    supply = [network.connect("start", i, 0) for i in range(len(patterns))]
    given = [{s: network.connect(i, ("source", s), most_repeats * size) for s in sources} for i, (sources, size) in enumerate(patterns)]
    for source, quota in quotas.items():
        network.connect(("source", source), "goal", quota)
    for _ in range(most_repeats):
        for arc, (_, size) in zip(supply, patterns):
            network.room[arc] += size
        network.fill("start", "goal")
    return [{s: network.room[arc ^ 1] for s, arc in arcs.items()} for arcs in given]


def mix(docs: DataFrame, quotas: Mapping[str | None, float], most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Add taken, the words of each document that the mix takes: its size times how often it is used.

    ``docs`` has doc_id, sources (an array of those that it belongs to) and
    size.  ``quotas`` gives the words wanted of each source, which may be None;
    sources without a quota give nothing.  Of a pattern that is not needed
    as a whole, or not once more, documents are drawn in an order that only
    ``seed``, doc_id and size decide, and the one that fits best what is left
    is used once or more beyond that.
    Reruns take the same documents, and repeated rows are taken alike.  A null
    or empty list of sources takes no part, a null size is 0.

    One row per combination of sources that occurs passes through Spark's
    driver, with its words in all; documents never do.
    """
    # A null source has a name that no other has.
    named = F.transform(F.array_distinct("sources"), lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("")))
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    pattern = F.coalesce(F.array_sort(named), F.array().cast("array<string>"))
    rows = docs.withColumn("_pattern", pattern).withColumn("_draw", draw)
    narrow = stored(rows.select("_pattern", "_draw", F.coalesce("size", F.lit(0)).cast("long").alias("_size")), "mixed-sizes")

    wanted = {"" if s is None else f"={s}": round(q) for s, q in quotas.items()}
    patterns = [(r["_pattern"], r["n"]) for r in narrow.groupBy("_pattern").agg(F.sum("_size").alias("n")).orderBy("_pattern").collect()]
    flows = route([([s for s in p if s in wanted], n) for p, n in patterns], wanted, most_repeats)
    plan = [(p, *divmod(sum(flow.values()), max(n, 1))) for (p, n), flow in zip(patterns, flows)]
    plan = docs.sparkSession.createDataFrame(plan, "_pattern array<string>, _uses long, _rest long")

    # The draw ends in one of 65,536 parts of a pattern; only that part is put in order.
    part = F.shiftright("_draw", 48)
    by_part = Window.partitionBy("_pattern").orderBy("_part")
    sums = narrow.groupBy("_pattern", part.alias("_part")).agg(F.sum("_size").alias("n")).join(plan, "_pattern")
    sums = sums.withColumn("_before", F.sum("n").over(by_part) - F.col("n"))
    last = sums.where("_before <= _rest and _rest < _before + n").select("_pattern", "_part", "_before", "_rest")
    upto = F.col("_before") + F.sum("_size").over(Window.partitionBy("_pattern").orderBy("_draw"))
    inside = narrow.withColumn("_part", part).join(last, ["_pattern", "_part"]).withColumn("_upto", upto)
    ends = inside.groupBy("_pattern").agg(
        F.min(F.when(F.col("_upto") > F.col("_rest"), F.col("_draw"))).alias("_end"),
        F.first("_rest").alias("_rest"),
        F.max(F.when(F.col("_upto") <= F.col("_rest"), F.col("_upto"))).alias("_upto"),
        F.first("_before").alias("_before"),
    )
    ends = ends.select("_pattern", "_end", (F.col("_rest") - F.coalesce("_upto", "_before")).alias("_left"))
    plan = stored(plan.join(ends, "_pattern", "left"), "mixture-plan")
    uses = F.col("_uses") + F.coalesce(F.col("_draw") < F.col("_end"), F.lit(False)).cast("long")

    # What is left goes to the document that fits it best, used as often as that takes.
    more = F.sequence(F.lit(1), F.lit(most_repeats) - uses)
    off = F.abs(F.col("_size") * F.col("_more") - F.col("_left"))
    open_rows = narrow.join(plan, "_pattern").where((F.col("_left") > 0) & (F.col("_size") > 0) & (uses < most_repeats))
    fitting = open_rows.withColumn("_more", F.explode(more)).where(off < F.col("_left"))
    fitting = fitting.groupBy("_pattern").agg(F.min(F.struct(off.alias("off"), "_more", "_draw")).alias("_fits"))
    plan = plan.join(fitting, "_pattern", "left")
    if len(patterns) <= BROADCAST_PATTERNS:
        # Otherwise a pattern with many documents could land in one task.
        plan = F.broadcast(plan)

    again = F.when(F.col("_draw") == F.col("_fits._draw"), F.col("_fits._more")).otherwise(0)
    taken = F.coalesce("size", F.lit(0)).cast("long") * (uses + again)
    return rows.join(plan, "_pattern").select(*docs.columns, taken.alias("taken"))
