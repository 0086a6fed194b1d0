"""Score toxicity with subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of the word and of its character
n-grams, so a misspelt word lies near the word it stands for. A document is
the mean of its distinct words' vectors, padded with a few empty ones so that
no word of a short text weighs too much; embeddings and classifier are trained
together, in numpy, on a bounded sample of labelled documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.decontamination import words
from emporia.llm.tables import as_bytes

SAMPLE_DOCS = 6000
BUCKETS = 1 << 17
DIMENSIONS = 8
MEMORY_WORDS = 500_000
PADDING = 10


def subwords(own: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and buckets of the words themselves and of their 3- to 5-grams, with marks at both ends."""
    marked = [b"<" + w + b">" for w in own]
    sizes = np.fromiter(map(len, marked), np.int64, len(own))
    text = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    word, end = np.repeat(np.arange(len(own)), sizes), np.repeat(np.cumsum(sizes), sizes)
    numbers, buckets = [np.arange(len(own))], [np.fromiter(map(zlib.crc32, marked), np.int64, len(own)) % BUCKETS]
    value = text + np.uint64(1)
    for n in range(2, 6):
        value = value[:-1] * np.uint64(0x9E3779B97F4A7C15) + text[n - 1:] + np.uint64(1)
        if n > 2:
            whole = np.flatnonzero(np.arange(len(value)) + n <= end[: len(value)])
            numbers.append(word[whole])
            buckets.append(((value[whole] ^ value[whole] >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(40)).astype(np.int64) % BUCKETS)
    return np.concatenate(numbers), np.concatenate(buckets)


def word_weights(own: list[bytes], weight: np.ndarray) -> np.ndarray:
    """Toxicity weight of each word: the mean over its subwords."""
    number, bucket = subwords(own)
    return np.bincount(number, weight[bucket], len(own)) / np.bincount(number, minlength=len(own))


@dataclass
class Model:
    """Toxicity weight of every subword bucket, and the offset of the decision."""

    weight: np.ndarray
    offset: float


def sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_DOCS) -> list[tuple[bytes, int]]:
    """The distinct words and the label of about ``size`` documents, a quarter of them toxic.

    They are drawn from ``labels`` (doc_id, toxic) by a hash of doc_id; only
    then are their texts fetched from ``docs`` (doc_id, text). A document
    labelled more than once counts as toxic if one label says so, and rows of
    one doc_id all get its label. Null labels and texts are left out.
    """
    labels = labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = labels.groupBy("toxic").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    drawn = labels.join(F.broadcast(totals), "toxic").filter(draw * F.col("n") < F.when(F.col("toxic") == 1, size // 4).otherwise(size - size // 4))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array([b" ".join(dict.fromkeys(words(text))) for text in as_bytes(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), own, batch.column("toxic")], ["doc_id", "words", "toxic"])

    texts = docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(drawn.select("doc_id", F.col("toxic").cast("int"))), "doc_id")
    rows = texts.select("doc_id", "text", "toxic").mapInArrow(run, "doc_id long, words binary, toxic int")
    return [(own, toxic) for _, own, toxic in sorted((r.doc_id, bytes(r.words), r.toxic) for r in rows.collect())]


def fit(examples: list[tuple[bytes, int]], steps: int = 24_000, rate: float = 0.5, seed: int = 5) -> Model:
    """Train embeddings and softmax together, one document a step.

    Without examples of both classes every score is the same.
    """
    bags = []
    for text, toxic in examples:
        own = list(dict.fromkeys(words(text)))
        if own:
            number, bucket = subwords(own)
            each = 1 / np.bincount(number)[number] / (len(own) + PADDING)
            rows, where = np.unique(bucket, return_inverse=True)
            bags.append((rows.astype(np.int32), np.bincount(where, each).astype(np.float32), toxic))
    share = float(np.mean([b[2] for b in bags])) if bags else 0.0
    if share in (0.0, 1.0):
        return Model(np.zeros(BUCKETS, np.float32), 40.0 * share - 20.0)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-0.5, 0.5, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    classes, offset = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    squares, class_squares = np.full(BUCKETS, 1e-6, np.float32), 1e-6
    for _ in range(-(-steps // len(bags))):
        for k in random.permutation(len(bags)):
            rows, each, toxic = bags[k]
            mean = each @ vectors[rows]
            score = classes @ mean + offset
            error = np.exp(score - score.max())
            error = error / error.sum()
            error[toxic] -= 1
            back = error @ classes
            class_squares += float((np.outer(error, mean) ** 2).sum())
            classes -= rate / np.sqrt(class_squares) * np.outer(error, mean)
            offset -= 0.05 * error
            squares[rows] += each ** 2 * float(back @ back)
            vectors[rows] -= (rate * each / np.sqrt(squares[rows]))[:, None] * back
    towards = classes[1] - classes[0]
    return Model(vectors @ towards, float(offset[1] - offset[0]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Probability that each whole text of ``docs`` (doc_id, text) is toxic: doc_id, score.

    Null and empty texts get the score that the classifier gives to no words at all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, offset = shared.value.weight, shared.value.offset
        known: dict[bytes, float] = {}
        for batch in batches:
            found = []
            for text in as_bytes(batch.column("text")):
                own = list(dict.fromkeys(words(text)))
                new = [w for w in own if w not in known]
                if len(known) + len(new) > MEMORY_WORDS:
                    known, new = {}, own
                if new:
                    known.update(zip(new, word_weights(new, weight).tolist()))
                found.append(offset + sum(map(known.__getitem__, own)) / (len(own) + PADDING))
            logits = np.clip(np.array(found, float), -500, 500)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-logits)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
