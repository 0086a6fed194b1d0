"""Near-duplicate groups by an exact n-gram Jaccard join.

The join is a sparse matrix product: documents by n-grams, times its
transpose, gives the overlap of every pair. It is done in blocks, and bounds
that follow from the sizes keep most of the matrix out of the product:

1. Equal n-gram sets become one row. Blocks of columns find the n-grams that
   more than one row holds; others add to no overlap.
2. A row of n n-grams needs an overlap of at least 0.75 n with a partner. Rows
   with fewer shared n-grams are dropped. The others must meet each partner in
   one of their rarest shared n-grams, which splits them into separate groups.
3. Each group is multiplied in blocks of rows, overlap counts add up over
   blocks of columns, and pairs below the bound of their two sizes are dropped.

N-grams and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.components import components
from emporia.llm.tables import as_bytes
from emporia.session import stored

SHINGLE = 5
PERCENT = 75
BLOCK_ENTRIES = 2_000_000
BATCH_ENTRIES = 1_000_000
BLOCK_ROWS = 1024
BLOCK_COLUMNS = 4096
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
SET = np.dtype([("id", "<i8"), ("size", "<i4"), ("count", "<i4")])


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the 5-word shingles; a shorter text is one shingle, one without words none."""
    import xxhash

    own = text.lower().split()
    if not own:
        return np.zeros(0, np.uint64)
    if len(own) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(own), seed=len(own))], np.uint64)
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, own), np.uint64, len(own))
    n = len(own) - SHINGLE + 1
    value = sum(word[k:k + n] * MIX[k] for k in range(SHINGLE))
    value ^= value >> np.uint64(31)
    return np.unique(value * np.uint64(0xBF58476D1CE4E5B9))


def _set_id(found: np.ndarray) -> int:
    import xxhash

    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingles(t) for t in as_bytes(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(len, found), pa.int64()), pa.array(map(_set_id, found), pa.int64())],
            ["doc_id", "n_shingles", "set"])


def _pack(part: np.ndarray, owner: np.ndarray, ids: np.ndarray, sizes: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Entries by part: (part, sets with their entry counts, entries); ``owner`` ascends within a part."""
    order = np.argsort(part, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else ():
        own, count = np.unique(owner[rows], return_counts=True)
        sets = np.zeros(len(own), SET)
        sets["id"], sets["size"], sets["count"] = ids[own], sizes[own], count
        yield int(part[rows[0]]), sets.tobytes(), *(c[rows].tobytes() for c in columns)


def _unpack(frames: pd.DataFrame, *dtypes: str) -> tuple[np.ndarray, ...]:
    sets = np.frombuffer(b"".join(frames["sets"]), SET)
    entries = (np.frombuffer(b"".join(frames[name]), dtype) for name, dtype in zip(("hashes", "ranks"), dtypes))
    return np.repeat(sets["id"], sets["count"]), np.repeat(sets["size"], sets["count"]), *entries


def _candidates(docs: DataFrame, blocks: int) -> DataFrame:
    """Sets that may have a partner: set, size, hashes (shared n-grams) and keys (the rarest of them)."""
    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}

        def close() -> pa.RecordBatch:
            ids, sizes = np.array(list(seen), np.int64), np.array([len(s) for s in seen.values()])
            hashes = np.concatenate(list(seen.values()))
            part = ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
            rows = list(zip(*_pack(part, np.repeat(np.arange(len(ids)), sizes), ids, sizes, hashes)))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, (pa.int32(), pa.binary(), pa.binary()))],
                                              ["part", "sets", "hashes"])

        total = 0
        for batch in batches:
            for text in as_bytes(batch.column("text")):
                found = shingles(text)
                if len(found) and (key := _set_id(found)) not in seen:
                    seen[key] = found
                    total += len(found)
                if total >= BATCH_ENTRIES:
                    yield close()
                    seen, total = {}, 0
        if seen:
            yield close()

    def shared(frames: pd.DataFrame) -> pd.DataFrame:
        ids, sizes, hashes = _unpack(frames, "<u8")
        order = np.lexsort((ids, hashes))
        ids, sizes, hashes = ids[order], sizes[order], hashes[order]
        new = np.r_[True, (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])]
        ids, sizes, hashes = ids[new], sizes[new], hashes[new]
        _, column, count = np.unique(hashes, return_inverse=True, return_counts=True)
        keep = count[column] > 1
        rank = np.ceil(np.log2(count[column][keep])).astype(np.uint8)
        ids, sizes, hashes = ids[keep], sizes[keep], hashes[keep]
        order = np.argsort(ids, kind="stable")
        own, first, owner = np.unique(ids[order], return_index=True, return_inverse=True)
        part = own[owner] % blocks
        return pd.DataFrame(_pack(part, owner, own, sizes[order][first], hashes[order], rank[order]),
                            columns=["part", "sets", "hashes", "ranks"])

    def bounded(frames: pd.DataFrame) -> pd.DataFrame:
        ids, sizes, hashes, ranks = _unpack(frames, "<u8", "u1")
        order = np.lexsort((hashes, ranks, ids))
        ids, sizes, hashes = ids[order], sizes[order], hashes[order]
        rows = []
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else []
        for a, b in zip(starts, [*starts[1:], len(ids)]):
            spare = b - a - -(-PERCENT * int(sizes[a]) // 100)
            if spare >= 0:
                rows.append((ids[a], sizes[a], hashes[a:b].tobytes(), hashes[a:a + spare + 1].view(np.int64)))
        return pd.DataFrame(rows, columns=["set", "size", "hashes", "keys"])

    entries = docs.mapInArrow(columns, "part int, sets binary, hashes binary")
    entries = entries.groupBy("part").applyInPandas(shared, "part int, sets binary, hashes binary, ranks binary")
    return stored(entries.groupBy("part").applyInPandas(bounded, "set long, size int, hashes binary, keys array<long>"), "candidates")


def _links(frame: pd.DataFrame) -> pd.DataFrame:
    """Multiply one pair of row blocks; tie every row to the smallest row it reaches by links."""
    sizes, ids = frame["size"].to_numpy(np.float32), frame["set"].to_numpy()
    hashes = [np.frombuffer(h, "<u8") for h in frame["hashes"]]
    row = np.repeat(np.arange(len(ids)), list(map(len, hashes)))
    _, column = np.unique(np.concatenate(hashes), return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(ids), len(ids)), np.float32)
    for low in range(0, int(column[-1]) + 1, BLOCK_COLUMNS):
        a, b = np.searchsorted(column, (low, low + BLOCK_COLUMNS))
        block = np.zeros((len(ids), min(BLOCK_COLUMNS, int(column[-1]) + 1 - low)), np.float32)
        block[row[a:b], column[a:b] - low] = 1
        overlap += block @ block.T
    linked = overlap * (100 + PERCENT) >= PERCENT * (sizes[:, None] + sizes)
    root = np.full(len(ids), -1)
    for first in range(len(ids)):
        if root[first] < 0:
            reached = np.zeros(len(ids), bool)
            new = reached.copy()
            new[first] = True
            while new.any():
                reached |= new
                new = linked[new].any(axis=0) & ~reached
            root[reached] = first
    return pd.DataFrame({"a": ids, "b": ids[root]})[root != np.arange(len(ids))]


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group ``docs`` (doc_id, text) by links of Jaccard similarity 0.75 or more over 5-word shingles.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that is
    reachable by links. A-Z are lower-cased and ASCII white space separates
    words. Null, empty and blank texts have no shingles and stay alone;
    repeated rows are equal texts and so belong together.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = stored(docs.mapInArrow(_sets, "doc_id long, n_shingles long, set long"), "shingle-sets")
    entries = sets.agg(F.sum("n_shingles")).first()[0] or 0
    found = _candidates(docs, 1 + entries // BLOCK_ENTRIES)

    keys = found.select("set", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("set").alias("hub"))
    groups = components(keys.join(hubs, "key").select(F.col("set").alias("a"), F.col("hub").alias("b")))
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    rows = found.join(groups, found["set"] == groups["node"]).join(blocks, "root").select("root", "set", "size", "hashes", "blocks")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = [F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")]
    links = rows.groupBy("root", *pair).applyInPandas(_links, "a long, b long")

    roots = components(links).select(F.col("node").alias("set"), "root")
    sets = stored(sets.join(roots, "set", "left").select("doc_id", "n_shingles", F.coalesce("root", "set").alias("root")), "set-roots")
    first = sets.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first"))
    alone = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id"))
    return sets.join(first, "root", "left").select("doc_id", "n_shingles", alone.alias("component_id"))
