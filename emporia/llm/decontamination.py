"""Find benchmark passages in a corpus with a positional inverted index.

The index is split by documents into segments, as distributed search engines
do: each row holds one term of a segment with all its positions, and no
posting list spans more than a segment. A phrase is looked up in each segment
from its rarest term: the term's positions, shifted back by its place in the
phrase, are the possible starts, and the other terms' shifted lists are
intersected with them one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.tables import as_bytes
from emporia.session import stored

SEGMENT_WORDS = 1_000_000
#: Passages are looked for in blocks of about so much text, each in a pass of its own.
ITEM_BLOCK_BYTES = 1 << 20
#: Word characters are digits, letters and everything outside ASCII; A-Z are lower-cased.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
INDEX = "segment string, term binary, positions binary"


def words(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def build_index(docs: DataFrame, terms: set[bytes], gap: int = 1) -> DataFrame:
    """Postings of ``terms`` in the whole texts of ``docs`` (doc_id, text).

    Positions count through a segment's documents, with ``gap`` free ones
    between two documents. The rows without a term hold the segment's document ids, their
    first positions, word counts and text hashes, so documents without any term stay
    listed. Null and empty texts have no words.
    """
    number = {t: i for i, t in enumerate(sorted(terms))}
    names = sorted(terms)
    shared = docs.sparkSession.sparkContext.broadcast((number, names))

    def close(ids: list[int], found: list[np.ndarray], counts: list[int], versions: list[int]) -> pa.RecordBatch:
        import uuid

        number_of, name_of = shared.value
        starts = np.cumsum([0, *(n + gap for n in counts[:-1])])
        flat = np.concatenate([np.r_[f, [-1] * gap] for f in found]) if found else np.zeros(0, np.int32)
        order = np.argsort(flat, kind="stable").astype("<i4")
        order = order[np.searchsorted(flat[order], 0):]
        cuts = np.flatnonzero(np.diff(flat[order])) + 1
        lists = np.split(order, cuts) if len(order) else []
        rows = [(None, np.array([ids, starts, counts, versions], "<i8").tobytes())]
        rows += [(name_of[flat[p[0]]], p.tobytes()) for p in lists]
        segment = uuid.uuid4().hex
        return pa.RecordBatch.from_arrays(
            [pa.array([segment] * len(rows)), pa.array([r[0] for r in rows], pa.binary()),
             pa.array([r[1] for r in rows], pa.binary())], ["segment", "term", "positions"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = shared.value[0].get
        ids, found, counts, versions, total = [], [], [], [], 0
        for batch in batches:
            for doc_id, text, version in zip(batch.column("doc_id").to_pylist(), as_bytes(batch.column("text")), batch.column("version").to_pylist()):
                own = words(text)
                ids.append(doc_id)
                versions.append(version)
                counts.append(len(own))
                found.append(np.fromiter((get(w, -1) for w in own), np.int32, len(own)))
                total += len(own) + 1
                if total >= SEGMENT_WORDS:
                    yield close(ids, found, counts, versions)
                    ids, found, counts, versions, total = [], [], [], [], 0
        if ids:
            yield close(ids, found, counts, versions)

    return stored(docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version")).mapInArrow(index, INDEX), "positional-index")


def _starts(keys: np.ndarray, span: int, phrases: np.ndarray, slack: int) -> tuple[np.ndarray, ...]:
    """Phrase numbers, start positions and positions of the rarest term in one segment.

    ``keys`` are term * span + position in ascending order; ``phrases`` has a
    row of term numbers per phrase. Each term must lie within ``slack`` words
    of its place in the phrase.
    """
    low = np.searchsorted(keys, phrases * span)
    count = np.searchsorted(keys, (phrases + 1) * span) - low
    alive = np.flatnonzero((count > 0).all(axis=1))
    order = np.argsort(count[alive], axis=1, kind="stable")
    first = order[:, 0]
    n = count[alive, first]
    which = np.repeat(alive, n)
    at = np.repeat(low[alive, first] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
    rare = keys[at] % span
    start = rare - np.repeat(first, n)
    order = np.repeat(order, n, axis=0)
    for k in range(1, phrases.shape[1]):
        term, place = phrases[which, order[:, k]], start + order[:, k]
        near = np.searchsorted(keys, term * span + np.maximum(place - slack, 0))
        hit = (keys[np.minimum(near, len(keys) - 1)] <= term * span + place + slack) & (near < len(keys)) & (place + slack >= 0)
        which, start, rare, order = which[hit], start[hit], rare[hit], order[hit]
    return which, start, rare


def _search(docs: DataFrame, items: DataFrame, window: int, slack: int) -> DataFrame:
    """Where passages of ``items`` occur: doc_id, version, n_words, begins and ends of the words hit, and item ids."""
    passages = [(r.item_id or "", words(bytes(r.text))) for r in items.collect()]
    terms = {w for _, own in passages for w in own}
    index = build_index(docs, terms, 1 + 2 * slack)
    number = {t: i for i, t in enumerate(sorted(terms))}
    phrases: dict[int, dict[tuple, set[str]]] = {}
    for item, own in passages:
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            phrases.setdefault(size, {}).setdefault(tuple(number[w] for w in own[k:k + size]), set()).add(item)
    tables = [(np.array(list(p), np.int64), [sorted(s) for s in p.values()]) for p in phrases.values()]
    shared = docs.sparkSession.sparkContext.broadcast((number, tables))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        number_of, wanted = shared.value
        head = rows["term"].isna()
        ids, starts, counts, versions = np.frombuffer(rows["positions"][head].iloc[0], "<i8").reshape(4, -1)
        span = int(starts[-1] + counts[-1] + 2)
        lists = sorted((number_of[bytes(t)], p) for t, p in zip(rows["term"][~head], rows["positions"][~head]))
        keys = np.concatenate([t * span + np.frombuffer(p, "<i4").astype(np.int64) for t, p in lists] or [np.zeros(0, np.int64)])
        edge, found = np.zeros(span + 1, np.int32), [set() for _ in ids]
        for table, names in wanted if len(keys) else ():
            which, start, rare = _starts(keys, span, table, slack)
            doc = np.searchsorted(starts, rare, side="right") - 1
            np.add.at(edge, np.maximum(start, starts[doc]), 1)
            np.add.at(edge, np.minimum(start + table.shape[1], starts[doc] + counts[doc]), -1)
            for d, w in set(zip(doc.tolist(), which.tolist())):
                found[d].update(names[w])
        # Free positions part the documents, so no run of hit words leaves its document.
        turns = np.flatnonzero(np.diff(np.cumsum(edge) > 0, prepend=False, append=False))
        begins, ends = turns[::2], turns[1::2]
        cuts = np.searchsorted(begins, starts)
        return pd.DataFrame({"doc_id": ids, "version": versions, "n_words": counts, "items": [sorted(f) for f in found]} | {
            name: [own - first for own, first in zip(np.split(at, cuts[1:]), starts)] for name, at in (("begins", begins), ("ends", ends))})

    columns = "doc_id long, version long, n_words long, items array<string>, begins array<long>, ends array<long>"
    return index.groupBy("segment").applyInPandas(search, columns)


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0, block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """Mark the words of ``docs`` that lie in passages of ``items`` (item_id, text).

    A passage is ``window`` consecutive words of an item, or the whole of a
    shorter item. With ``slack`` 0 it must occur exactly; otherwise each word
    may lie that many words off its place. Returns one row per document:
    doc_id, n_words, n_hit (words inside an occurrence) and items (ids whose
    passages occur, as strings in ascending order, null as the empty string).
    Items without words match nothing. Repeated documents have a row each, repeated items count once.

    The passages are sent to every task, so items are dealt into blocks of
    about ``block_bytes`` of text, and each block is searched in a pass over
    all documents. A document's text has to fit into a task's memory, an item's into the driver's.
    """
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).filter("text IS NOT NULL")
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = reduce(DataFrame.union, [_search(docs, items.filter(block == k), window, slack) for k in range(blocks)])
    if blocks > 1:  # Rows equal in id and text are alike in every block: their number is kept, not which is which.
        together = lambda name: F.flatten(F.collect_list(name)).alias(name)
        found = found.groupBy("doc_id", "version").agg(F.max("n_words").alias("n_words"), together("items"), together("begins"), together("ends"),
                                                       (F.count("*") / blocks).cast("int").alias("copies"))
        found = found.withColumns({"items": F.array_sort(F.array_distinct("items")), "copies": F.explode(F.sequence(F.lit(1), "copies"))})
    runs = F.array_sort(F.zip_with("begins", "ends", lambda begin, end: F.struct(begin.alias("begin"), end.alias("end"))))
    none = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("reached"))
    covered = F.aggregate(runs, none, lambda seen, run: F.struct(
        (seen["hit"] + F.greatest(F.lit(0), run["end"] - F.greatest(run["begin"], seen["reached"]))).alias("hit"),
        F.greatest(seen["reached"], run["end"]).alias("reached")))
    return found.select("doc_id", "n_words", covered["hit"].alias("n_hit"), "items")
