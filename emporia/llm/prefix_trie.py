"""The trie of all beginnings that conversations share, and what caching them would save.

A node stands for one sequence of first turns. An Euler tour enters and leaves every node once, children in
between, so a subtree is a stretch of the tour: its totals are the difference of two running sums. The tour is a
linked list of two arcs per node. Ranking it means following links, which Spark does in two steps: nodes that lie
together in the table are mostly neighbours on the tour too, so each Arrow batch first shortens its own stretches to
one segment each; pointer doubling then ranks the few segments that are left.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import portable, stored

# A parent's children are put in order within so many ranges of conversation ids, so that no task needs all of them.
SIBLING_RANGES = 1024

STEP = "conv_id long, depth int, key1 long, key2 long, up1 long, up2 long, bytes long, last boolean"
TOUR = "node long, enter_head long, enter_next long, enter_leaves long, enter_saved long, exit_head long, exit_next long, exit_leaves long, exit_saved long"
ENDS = "key1 long, key2 long, ends_sha256 string"


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key of every beginning of each conversation, from rows (conv_id, digest, bytes, last) in order of turns.

    A key is the 128-bit hash of the key before it and the turn's digest; the root's is 0.
    """
    conv, depth, key = None, 0, bytes(16)
    for batch in batches:
        keys, depths = [], []
        for c, digest in zip(batch.column("conv_id").to_pylist(), batch.column("digest").to_pylist()):
            if c != conv:
                conv, depth, key = c, 0, bytes(16)
            keys.append(key)
            key = hashlib.blake2b(key + digest, digest_size=16).digest()
            depth += 1
            keys.append(key)
            depths.append(depth)
        halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 4)
        up1, up2, key1, key2 = (pa.array(np.ascontiguousarray(halves[:, k])) for k in range(4))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(depths, pa.int32()), key1, key2, up1, up2, batch.column("bytes"), batch.column("last")],
            ["conv_id", "depth", "key1", "key2", "up1", "up2", "bytes", "last"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shorten the tour within each batch of nodes (node, child, sibling, parent, saved).

    Arc 2n enters node n and 2n + 1 leaves it. For each arc: the head of its
    segment, the sums from the arc to the segment's end, and, for heads
    only, the arc after the segment (-1 at the tour's end).
    """
    for batch in batches:
        node, child, sibling, parent, saved = (
            batch.column(c).fill_null(-1).to_numpy(zero_copy_only=False) for c in ("node", "child", "sibling", "parent", "saved"))
        n = len(node)
        if not n:
            continue
        arcs = np.concatenate([2 * node, 2 * node + 1])
        leaving = np.where(sibling >= 0, 2 * sibling, np.where(parent >= 0, 2 * parent + 1, -1))
        after = np.concatenate([np.where(child >= 0, 2 * child, 2 * node + 1), leaving])
        order = np.argsort(arcs)
        at = order[np.minimum(np.searchsorted(arcs, after, sorter=order), 2 * n - 1)]
        inside = arcs[at] == after
        # Slot 2n stands for the end of a segment and leads to itself.
        jump = np.append(np.where(inside, at, 2 * n), 2 * n)
        head = np.ones(2 * n + 1, bool)
        head[jump] = False
        last = np.append(np.where(inside, -1, np.arange(2 * n)), -1)
        sums = np.zeros((2 * n + 1, 2), np.int64)
        sums[:n, 0], sums[:n, 1] = child < 0, saved
        while (jump != 2 * n).any():
            last = np.where(last < 0, last[jump], last)
            sums += sums[jump]
            jump = jump[jump]
        # All arcs of a segment end in the same one, which names the segment's head.
        head_of = np.zeros(2 * n, np.int64)
        heads = np.flatnonzero(head[:-1])
        head_of[last[heads]] = heads
        owner = head_of[last[:-1]]
        following = np.where(head[:-1], after[last[:-1]], np.int64(-2))
        columns = [pa.array(node)]
        for side in (slice(0, n), slice(n, 2 * n)):
            columns += [pa.array(arcs[owner[side]]), pa.array(following[side], mask=following[side] == -2),
                        pa.array(np.ascontiguousarray(sums[side, 0])), pa.array(np.ascontiguousarray(sums[side, 1]))]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in TOUR.split(", ")])


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the comma-joined ids of each key's rows (key1, key2, conv_id), which come in order."""
    key, digest = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]]), pa.array([digest.hexdigest()])], ["key1", "key2", "ends_sha256"])

    for batch in batches:
        done = []
        for *k, conv in zip(*(batch.column(c).to_pylist() for c in ("key1", "key2", "conv_id"))):
            if k == key:
                digest.update(b",%d" % conv)
                continue
            if key is not None:
                done.append(row())
            key, digest = k, hashlib.sha256(b"%d" % conv)
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if key is not None:
        yield row()


def _next_siblings(children: DataFrame) -> DataFrame:
    """``children`` (node, parent, conv_id) with the next node of the same parent, by conv_id, or null after the last."""
    low, high = children.agg(F.min("conv_id"), F.max("conv_id")).first()
    width = max(1.0, (float(high or 0) - float(low or 0)) / SIBLING_RANGES)
    ranged = children.withColumn("range", F.floor(F.col("conv_id").cast("double") / width))
    within = Window.partitionBy("parent", "range").orderBy("conv_id")
    ranged = ranged.withColumn("near", F.lead("node").over(within))
    opening = ranged.groupBy("parent", "range").agg(F.min_by("node", "conv_id").alias("opens"))
    later = opening.select("parent", "range", F.lead("opens").over(Window.partitionBy("parent").orderBy("range")).alias("far"))
    return ranged.join(later, ["parent", "range"]).select("node", F.coalesce("near", "far").alias("sibling"))


def rank_segments(segments: DataFrame) -> DataFrame:
    """Sums of ``segments`` (head, next, leaves, saved) from each one to the end of the list, by pointer doubling.

    ``next`` is the head of the following segment, or -1 after the last.
    """
    segments = stored(segments, "tour-segments")
    while segments.filter("next >= 0").limit(1).count():
        ahead = segments.select(F.col("head").alias("next"), F.col("next").alias("far"), F.col("leaves").alias("more"), F.col("saved").alias("extra"))
        segments = stored(segments.join(ahead, "next", "left").select(
            "head", F.coalesce("far", F.lit(-1)).alias("next"), (F.col("leaves") + F.coalesce("more", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("extra", F.lit(0))).alias("saved")), "tour-segments")
    return segments


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    - conv_id, depth: the smallest conversation that begins so, and the number of turns;
    - parent_conv_id: conv_id of the beginning one turn shorter (null for the empty one);
    - n_convs, n_children, n_leaves: conversations that begin so, different next turns, and beginnings below (or here) that nothing continues;
    - saved_tokens: UTF-8 bytes of text that need not be read again if every shared beginning below (or here) is read once;
    - ends_sha256: hash of the comma-joined ids, in ascending order, of the conversations that end here.

    Turns go by ``turn``, nulls first, and those of equal number in a fixed
    order; repeated rows are turns of their own. A null role or text counts as empty. ``conversations``
    (conv_id) adds conversations without turns; null ids are left out. An
    empty table gives no rows. Further columns are ignored. Beginnings are told by 128-bit hashes.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    narrow = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "digest")
    # The window leaves each conversation's rows together and in order, as _prefixes needs them.
    narrow = narrow.withColumn("last", F.lead(F.lit(True)).over(by_turn).isNull()).select("conv_id", "digest", "bytes", "last")
    steps = stored(narrow.mapInArrow(_prefixes, STEP), "trie-steps")

    ids = steps.filter("last").select("conv_id", "key1", "key2")
    if conversations is not None:
        known = conversations.filter("conv_id IS NOT NULL").select("conv_id").distinct()
        ids = ids.union(known.join(ids.select("conv_id"), "conv_id", "left_anti").select("conv_id", F.lit(0).cast("long"), F.lit(0).cast("long")))
    ends = stored(ids.repartition("key1", "key2").sortWithinPartitions("key1", "key2", "conv_id").mapInArrow(_ends, ENDS), "trie-ends")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        "conv_id", F.lit(0).alias("depth"), *(F.lit(0).cast("long").alias(c) for c in ("key1", "key2")),
        *(F.lit(None).cast("long").alias(c) for c in ("up1", "up2")), "n_convs", F.lit(0).cast("long").alias("saved"))
    below = steps.groupBy("key1", "key2").agg(*(F.min(c).alias(c) for c in ("conv_id", "depth", "up1", "up2", "bytes")), F.count("*").alias("n_convs"))
    nodes = root.unionByName(below.withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")).drop("bytes"))
    # Neighbours on the tour have near conversation ids: they are put near each other, and numbered in that order.
    nodes = nodes.repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "trie-nodes")

    families = nodes.filter("depth > 0").groupBy("up1", "up2").agg(F.count("*").alias("n_children"), F.min_by("node", "conv_id").alias("child"))
    families = families.withColumnsRenamed({"up1": "key1", "up2": "key2"})
    parents = stored(nodes.join(families, ["key1", "key2"], "left").join(ends, ["key1", "key2"], "left"), "trie-parents")
    up = parents.select(F.col("key1").alias("up1"), F.col("key2").alias("up2"), F.col("node").alias("parent"),
                        F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    linked = stored(parents.join(up, ["up1", "up2"], "left"), "trie-links")
    siblings = _next_siblings(linked.filter("siblings > 1").select("node", "parent", "conv_id"))
    arcs = linked.select("node", "child", "parent", "saved").join(siblings, "node", "left")
    tour = arcs.repartitionByRange("node").sortWithinPartitions("node").select("node", "child", "sibling", "parent", "saved")
    tour = stored(tour.mapInArrow(_segments, TOUR), "trie-tour")

    def side(name: str) -> Column:
        return F.struct(*(F.col(f"{name}_{c}").alias(c) for c in ("head", "next", "leaves", "saved")), (F.col(f"{name}_next").isNotNull()).alias("is_head"))

    heads = tour.select(F.explode(F.array(side("enter"), side("exit"))).alias("arc")).select("arc.*").filter("is_head").drop("is_head")
    total = rank_segments(heads)

    def after(name: str) -> DataFrame:
        """Sums behind the segment of an arc: those from its head on without the segment's own."""
        own = heads.select("head", F.col("leaves").alias("own_leaves"), F.col("saved").alias("own_saved"))
        return total.join(own, "head").select(F.col("head").alias(f"{name}_head"), (F.col("leaves") - F.col("own_leaves")).alias(f"{name}_more"),
                                              (F.col("saved") - F.col("own_saved")).alias(f"{name}_extra"))

    ranked = tour.join(after("enter"), "enter_head").join(after("exit"), "exit_head")
    ranked = ranked.select("node", *(
        (F.col(f"enter_{c}") + F.col(f"enter_{m}") - F.col(f"exit_{c}") - F.col(f"exit_{m}")).alias(name)
        for c, m, name in (("leaves", "more", "n_leaves"), ("saved", "extra", "saved_tokens"))))
    return linked.drop("saved").join(ranked, "node").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


portable(sys.modules[__name__])
