"""Identify languages by compression.

A text compresses best with a dictionary of its own language. Each language
gets a zstandard raw-content dictionary of sample text; a document is encoded
with all of them and takes the language with the smallest result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCS = 400
DICTIONARY_BYTES = 110_000
CHUNK = 4096
UNKNOWN = "und"
#: Bytes outside letters, folded to a space so that numbers and symbols do not count.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def normalised(text: str) -> bytes:
    return b" " + b" ".join(text.lower().encode().translate(LETTERS).split()) + b" "


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Raw dictionary content per language from ``labelled`` (doc_id, text, lang).

    About ``sample_docs`` documents a language are drawn by a hash of their
    id, and each gives an equal piece of the dictionary of ``size`` bytes. The
    piece starts anywhere in the text and goes on at its beginning after its end.
    Rows without text or language are left out.
    """
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    totals = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    drawn = labelled.join(F.broadcast(totals), "lang").filter(draw * F.col("n") < sample_docs)
    length = F.ceil(4 * size / F.least("n", F.lit(sample_docs))).cast("int")
    start = (1 + F.pmod(F.xxhash64("text"), F.greatest(F.length("text"), F.lit(1)))).cast("int")
    piece = F.concat_ws(" ", F.col("text").substr(start, length), F.col("text").substr(F.lit(1), F.least(length, start - 1)))
    pieces: dict[str, list[bytes]] = {}
    for row in drawn.select("lang", piece.alias("text")).distinct().orderBy("lang", F.xxhash64("text"), "text").collect():
        pieces.setdefault(row.lang, []).append(b" ".join(dict.fromkeys(normalised(row.text).split())))
    return {lang: b"".join(text[: size // len(own) - 1] + b" " for text in own) for lang, own in pieces.items()}


def classify(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.02, level: int = 3) -> DataFrame:
    """Language of each whole text of ``docs`` (doc_id, text).

    Returns doc_id, lang (smallest encoding; ties go to the first language by
    name), score (0 to 1, the weight of that language when encoded sizes are
    read as code lengths) and sure (false if the second-best encoding is less
    than ``margin`` larger). Null texts and texts without a letter get
    ``und``, score 0 and sure false, as does every text if no language was
    learned. Long texts are encoded in chunks, so every part counts.
    """
    langs = sorted(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encoders = []
        for lang in langs:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters.from_level(
                level, source_size=CHUNK, dict_size=len(dictionaries[lang]), write_content_size=False, write_dict_id=False)
            content.precompute_compress(compression_params=settings)
            encoders.append(zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress)
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py()
                if not langs or not text or not any(map(str.isalpha, text)):
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                data = normalised(text)
                chunks = [data[k:k + CHUNK] for k in range(0, len(data), CHUNK)]
                sizes = np.array([sum(len(encode(c)) for c in chunks) for encode in encoders], float)
                best = int(sizes.argmin())
                rest = np.delete(sizes, best)
                score = 1 / np.exp2(np.maximum(-8 * (sizes - sizes[best]), -1000)).sum()
                rows.append((langs[best], float(score), bool(not len(rest) or rest.min() >= (1 + margin) * sizes[best])))
            lang, score, sure = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(sure, pa.bool_())],
                ["doc_id", "lang", "score", "sure"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang string, score double, sure boolean")
