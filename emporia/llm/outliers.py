"""Drop documents of unusual make-up: fixed quality rules, then robust multivariate outliers.

For each language and source, the minimum covariance determinant gives a
centre and a spread that up to half of the documents cannot distort. From
several starts, concentration steps look for the half of the documents with the
smallest determinant. They run as Spark aggregations: documents are ranked by
distance in narrow bins, whose sums of moments go to the driver, so neither
a large source nor the number of documents matters to any single task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.tables import as_bytes
from emporia.session import stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
#: White space and the bytes that continue a UTF-8 character.
NOT_COUNTED = bytes([32, *range(9, 14), *range(0x80, 0xC0)])
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
BINS_PER_DOUBLING = 8
LEAST_DOCS = 50


def _repeated(own: list[bytes], window: int = 5) -> int:
    """Words inside windows that occur at least twice."""
    if len(own) <= window:
        return 0
    word = np.fromiter(map(hash, own), np.int64, len(own)).view(np.uint64)
    n = len(own) - window + 1
    value = sum(word[k:k + n] * MIX[k] for k in range(window))
    order = np.argsort(value)
    same = np.diff(value[order]) == 0
    if not same.any():
        return 0
    edge = np.zeros(len(own) + 1, np.int64)
    starts = np.zeros(n, bool)
    starts[order[1:][same]] = starts[order[:-1][same]] = True
    edge[:n] += starts
    edge[window:] -= starts
    return int((np.cumsum(edge) > 0).sum())


def statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of each whole text of ``docs`` (doc_id, text, lang, source).

    Words are separated by ASCII white space. A repeated line has a word and
    equals an earlier line. Null and empty texts count 0 throughout.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in as_bytes(batch.column("text")):
                own = text.split()
                lines = [line for line in text.split(b"\n") if line.strip()]
                rows.append((len(own), len(text.translate(None, NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
                             len(lines) - len(set(lines)), _repeated(own)))
            counts = np.array(rows, np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "lang", "source")), *map(pa.array, counts)],
                ["doc_id", "lang", "source", *COUNTS])

    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"), F.col("source").cast("string")).mapInArrow(run, schema)


def vector() -> list[Column]:
    """The counts as rates, steadied by a few typical words so that short texts do not stand out."""
    n, chars = F.col("n_words"), F.col("word_chars")
    return [
        (chars + 300) / (n + 50),
        F.log1p(100 * F.col("n_symbols") / (chars + 300)),
        F.log1p(100 * F.col("n_dup_lines") / (n + 50)),
        F.log1p(10 * F.col("n_repeat_words") / (n + 50)),
    ]


#: Spread that each rate may have in any source, as its standard deviation.
FLOOR = np.array([0.4, 0.3, 0.3, 0.3])


def _chi2(share: float, freedom: int) -> float:
    """Quantile of the chi-squared distribution (Wilson and Hilferty)."""
    a = 2 / (9 * freedom)
    return freedom * (1 - a + NormalDist().inv_cdf(share) * a ** 0.5) ** 3


def _distance(d: int) -> Column:
    apart = [F.col("x")[i] - F.col("centre")[i] for i in range(d)]
    return sum(apart[i] * apart[j] * F.col("inverse")[i * d + j] for i in range(d) for j in range(d))


def distances(rows: DataFrame, group: Column, values: list[Column], floor: np.ndarray,
              support: float = 0.5, steps: int = 8) -> DataFrame:
    """``rows`` with ``distance``: squared Mahalanobis distance from the robust centre of its group.

    The estimate starts from the lower quartiles, the medians and the upper
    quartiles, and keeps the outcome with the smallest determinant. Distances are scaled so that their median is that of the chi-squared
    distribution. Groups under 50 rows are estimated together. ``floor`` is
    the least standard deviation of each value.
    """
    d, spark = len(values), rows.sparkSession
    rows = stored(rows.withColumns({"x": F.array(*[v.cast("double") for v in values]), "grp": group}), "outlier-vectors")
    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75]) for i in range(d)]
    found = {r.grp: r for r in rows.groupBy("grp").agg(F.count("*").alias("n"), F.array(*quartiles).alias("q")).collect()}
    rest = rows.agg(F.array(*quartiles).alias("q")).first()
    small = {g for g, r in found.items() if r.n < LEAST_DOCS}
    model = {}
    for g, r in found.items():
        quarters = np.array(rest.q if g in small else r.q, float).T
        spread = np.diag(((quarters[2] - quarters[0]) / 1.349) ** 2 + floor ** 2)
        model |= {(g, start): (centre, spread, 1.0) for start, centre in enumerate(quarters)}

    def placed() -> DataFrame:
        table = [(g, "" if g in small else g, start, m.tolist(), (np.linalg.inv(c) / s).ravel().tolist()) for (g, start), (m, c, s) in model.items()]
        table = spark.createDataFrame(table, "grp string, pool string, start int, centre array<double>, inverse array<double>")
        return rows.join(F.broadcast(table), "grp").withColumn("distance", _distance(d))

    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    for step in range(steps if found else 0):
        bin_ = F.floor(F.log2(F.greatest("distance", F.lit(1e-6))) * BINS_PER_DOUBLING)
        sums = placed().groupBy("pool", "start", bin_.alias("bin")).agg(
            F.count("*").alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in range(d)]).alias("s"),
            F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]).alias("ss")).collect()
        bins = defaultdict(list)
        for r in sorted(sums, key=lambda r: r.bin):
            bins[r.pool, r.start].append(r)
        for (pool, start), own in bins.items():
            count = np.cumsum([r.n for r in own])
            near = own[: int(np.searchsorted(count, support * count[-1])) + 1]
            n = sum(r.n for r in near)
            centre = np.sum([r.s for r in near], axis=0) / n
            spread = np.zeros((d, d))
            for (i, j), v in zip(pairs, np.sum([r.ss for r in near], axis=0) / n):
                spread[i, j] = spread[j, i] = v - centre[i] * centre[j]
            middle = 2 ** ((own[int(np.searchsorted(count, count[-1] / 2))].bin + 0.5) / BINS_PER_DOUBLING)
            scale = max(1.0, middle / _chi2(0.5, d)) if step == steps - 1 else 1.0
            for g in small if pool == "" else (pool,):
                model[g, start] = centre, spread + np.diag(floor ** 2), scale
    best = [min(((g, start) for start in range(3)), key=lambda k: np.linalg.det(model[k][1])) for g in found]
    model = {k: model[k] for k in best}
    if not found:
        return rows.withColumn("distance", F.lit(0.0)).drop("x", "grp")
    return placed().drop("x", "grp", "pool", "start", "centre", "inverse")


def judge(docs: DataFrame, tail: float = 1e-7) -> DataFrame:
    """Statistics and verdict of each document of ``docs`` (doc_id, text, lang, source).

    ``base_failed`` marks texts of fewer than 10 words and texts with over a
    fifth of their words in repeated windows. Of the others, ``kept`` is false
    if a document lies further from its language and source than a share
    ``tail`` of regular ones would. Null languages and sources are groups too.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = stored(statistics(docs).withColumn("base_failed", failed), "text-statistics")
    group = F.to_json(F.struct("lang", "source"))
    good = distances(rows.filter("NOT base_failed"), group, vector(), FLOOR)
    bad = rows.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))
    both = good.select(*bad.columns).union(bad)
    return both.withColumn("kept", F.coalesce(F.col("distance") <= _chi2(1 - tail, 4), F.lit(False)))
