"""Mix overlapping sources to target weights.

A document may belong to several sources. Documents are grouped by the set
of sources they belong to; a min-cost flow routes the words of each group to
the sources' quotas, where each repetition of a group costs more than the
one before, so fresh text is used before repeated text. Seeded sampling then
picks the documents that make up each group's share.

The flow runs on the driver over one row per group of sources. Everything
that has a row per document stays in Spark: running totals are taken over
hash buckets, never over a whole group.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.session import stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_ROWS = 1000


def word_count(text: Column) -> Column:
    """Number of words in the text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quotas(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code-point order (null last) take the weights in turn and
    share ``share`` times all words. No quota passes ``most`` times its
    source's size; what is cut off goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in names if s in open_ and weight[s] * unit > most * sizes[s]]
        if not full:
            return {s: out.get(s, weight[s] * unit) for s in names}
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
            open_.remove(s)
    return {s: out[s] for s in names}


def route(groups: dict[tuple, int], wanted: dict[str | None, float], repeats: int) -> dict[tuple[tuple, str | None], int]:
    """Words that each group of documents gives to each source, at the least total repetition.

    Successive shortest paths on start -> group -> source -> end. A group has
    one edge from the start per repetition; the k-th costs k.
    """
    start, end = ("start",), ("end",)
    edges: dict[tuple, list[list]] = {start: [], end: []}

    def connect(a: tuple, b: tuple, room: int, cost: int) -> None:
        there, back = [b, room, cost, None], [a, 0, -cost, None]
        there[3], back[3] = back, there
        edges.setdefault(a, []).append(there)
        edges.setdefault(b, []).append(back)

    for s, quota in wanted.items():
        connect(("source", s), end, round(quota), 0)
    for sources, size in groups.items():
        for k in range(repeats):
            connect(start, ("group", sources), size, k)
        for s in sources:
            connect(("group", sources), ("source", s), repeats * size, 0)

    height = dict.fromkeys(edges, 0)
    while True:
        cost, via, queue, order = {start: 0}, {}, [(0, 0, start)], 0
        while queue:
            c, _, node = heapq.heappop(queue)
            if c > cost[node]:
                continue
            for edge in edges[node]:
                to, room, price, _ = edge
                new = c + price + height[node] - height[to]
                if room > 0 and new < cost.get(to, float("inf")):
                    order += 1
                    cost[to], via[to] = new, edge
                    heapq.heappush(queue, (new, order, to))
        if end not in cost:
            break
        furthest = max(cost.values())
        for node in height:
            height[node] += cost.get(node, furthest)
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = via[node][3][0]
        moved = min(edge[1] for edge in path)
        for edge in path:
            edge[1] -= moved
            edge[3][1] += moved
    return {
        (node[1], edge[0][1]): edge[3][1]
        for node in edges if node[0] == "group"
        for edge in edges[node] if edge[0][0] == "source" and edge[3][1] > 0
    }


def _fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Take documents in seeded order while they fit into what their group still lacks."""
    for rows in frames:
        rows = rows.sort_values(["draw", "size", "row"])
        left, extra = int(rows["lacks"].iloc[0]), []
        for size in rows["size"]:
            extra.append(0 < size <= left)
            left -= size * extra[-1]
        yield rows.loc[extra, ["sources", "row", "size"]]


def _fill_up(placed: DataFrame, rests: dict[tuple, int]) -> tuple[dict[tuple, list[tuple]], DataFrame | None]:
    """Documents that fill each group's rest in seeded order, skipping those that do not fit any more.

    Whole buckets are taken up to the one in which the rest ends, which is
    filled by document. What it leaves open goes on to the buckets after it,
    until it is used up or no document fits. Returns the runs of whole
    buckets of each group, as (after, before, largest size), and the rows
    taken one by one.
    """
    spark, runs, picked = placed.sparkSession, {g: [] for g in rests}, None
    open_ = {g: (-1, rest) for g, rest in rests.items() if rest > 0}
    while open_:
        table = spark.createDataFrame([(list(g), *x) for g, x in open_.items()], "sources array<string>, after long, lacks long")
        fitting = placed.select("sources", "bucket", "row", "draw", "size").join(F.broadcast(table), "sources")
        fitting = fitting.filter("bucket > after AND size <= lacks")
        sums = fitting.groupBy("sources", "bucket", "lacks").agg(F.sum("size").alias("words"))
        total = F.expr("sum(words) OVER (PARTITION BY sources ORDER BY bucket)")
        ends = sums.withColumn("total", total).filter("total > lacks").groupBy("sources").agg(
            F.min(F.struct("bucket", (F.col("lacks") - F.col("total") + F.col("words")).alias("lacks"))).alias("end"))
        ends = {tuple(r.sources): (r.end.bucket, r.end.lacks) for r in ends.collect()}
        for g, (after, lacks) in open_.items():
            runs[g].append((after, ends[g][0] if g in ends else None, lacks))
        if not ends:
            break
        table = spark.createDataFrame([(list(g), *x) for g, x in ends.items()], "sources array<string>, bucket long, lacks long")
        edge = fitting.drop("lacks", "after").join(F.broadcast(table), ["sources", "bucket"])
        chosen = stored(edge.groupBy("sources", "bucket").applyInPandas(_fill, "sources array<string>, row string, size long"), "mix-edge")
        used = {tuple(r.sources): r.words for r in chosen.groupBy("sources").agg(F.sum("size").alias("words")).collect()}
        picked = chosen if picked is None else picked.union(chosen)
        open_ = {g: (bucket, lacks - used.get(g, 0)) for g, (bucket, lacks) in ends.items() if lacks > used.get(g, 0)}
    return runs, picked


def mix_sources(docs: DataFrame, sources: Column, size: Column, weights: Sequence[float] = (5, 2, 1),
                share: float = 1.5, repeats: int = 2, seed: int = 17) -> tuple[DataFrame, dict, dict]:
    """Choose how often each document enters the mix.

    ``sources`` is the array of sources a document belongs to, ``size`` its
    words. Returns the documents with ``size``, ``sources`` and ``copies``
    (0 to ``repeats``) in a struct column ``mix``, the words available per
    source, and the words wanted per source. Null is a source of its own; a
    document of size 0 gets the copies of its whole group. Repeated rows are
    documents of their own. An empty table gives an empty mix.
    """
    key = F.array_sort(F.array_distinct(sources))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("sources"), size.alias("size"))
    keyed = keyed.withColumn("draw", F.xxhash64(F.lit(seed), "doc"))
    keyed = stored(keyed.withColumn("row", F.expr("uuid()")), "mix-input")
    groups = {tuple(r.sources): (int(r.words), r.n) for r in
              keyed.groupBy("sources").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()}
    available: dict[str | None, int] = {}
    for names, (words, _) in groups.items():
        for s in names:
            available[s] = available.get(s, 0) + words
    wanted = quotas(available, weights, share * sum(w for w, _ in groups.values()) / max(1, sum(available.values())), repeats)
    flow = route({g: w for g, (w, _) in groups.items()}, wanted, repeats)

    plan, rests = [], {}
    for g, (words, n) in groups.items():
        total = sum(v for (a, _), v in flow.items() if a == g)
        whole, rest = divmod(total, words) if words else (0, 0)
        rests[g] = rest
        plan.append((list(g), whole, max(1, n // BUCKET_ROWS)))
    spark = docs.sparkSession
    plan = spark.createDataFrame(plan, "sources array<string>, whole long, buckets long")
    placed = keyed.join(F.broadcast(plan), "sources").withColumn("bucket", F.expr("pmod(draw, buckets)"))
    runs, picked = _fill_up(placed, rests)
    runs = spark.createDataFrame([(list(g), own) for g, own in runs.items()],
                                 "sources array<string>, runs array<struct<after:long,before:long,largest:long>>")
    within = F.expr("exists(runs, r -> bucket > r.after AND (r.before IS NULL OR bucket < r.before) AND size <= r.largest)")
    placed = placed.join(F.broadcast(runs), "sources").withColumn("extra", within)
    if picked is not None:
        placed = placed.join(picked.select("row", F.lit(True).alias("picked")), "row", "left").withColumn("extra", F.expr("extra OR picked IS NOT NULL"))
    copies = F.col("whole") + F.col("extra").cast("long")
    out = placed.select(
        "doc.*", F.struct("size", "sources", copies.alias("copies")).alias("mix"))
    return out, available, wanted
