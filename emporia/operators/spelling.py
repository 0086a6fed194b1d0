"""Words that differ from a given word by a typing error or two, found without comparing all pairs.

Cut a word into one piece more than the edits allowed: each edit changes one piece, so a similar word still holds at
least one of them, moved by at most the number of edits. Pieces are therefore joined for equality, and
only words that share one are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Edits allowed for words from so many characters on. Shorter words have to be equal.
ONE_EDIT_FROM, TWO_EDITS_FROM = 4, 8


def _piece(length: Column, edits: int, k: Column) -> tuple[Column, Column]:
    """Start (from 0) and size of piece ``k`` of a word; the last pieces are longer where they cannot all be equal."""
    pieces = edits + 1
    size, longer = F.floor(length / pieces).cast("int"), (length % pieces).cast("int")
    return k * size + F.greatest(F.lit(0), k - (pieces - longer)), size + (k >= pieces - longer).cast("int")


def similar_terms(queries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Pairs ``(query, term, distance)`` of distinct ``queries`` (query) and words of ``vocabulary`` (term).

    The distance is the number of characters to insert, delete or replace: 0
    for short queries, up to 1 from four characters on and up to 2 from eight.
    """
    found = queries.join(vocabulary, F.col("query") == F.col("term")).select("query", "term", F.lit(0).alias("distance"))
    size = F.char_length("query")
    for edits, asked in ((1, (size >= ONE_EDIT_FROM) & (size < TWO_EDITS_FROM)), (2, size >= TWO_EDITS_FROM)):
        numbers, shifts = F.sequence(F.lit(0), F.lit(edits)), F.sequence(F.lit(-edits), F.lit(edits))

        def cut(word: str, length: Column, k: Column, shift: Column) -> Column:
            """Piece ``k`` of a word of ``length`` characters, looked for in ``word`` at a place moved by ``shift``."""
            start, wide = _piece(length, edits, k)
            fits = (start + shift >= 0) & (start + shift + wide <= F.char_length(word))
            return F.when(fits, F.struct(length.alias("length"), k.alias("k"), F.substring(F.col(word), start + shift + 1, wide).alias("text")))

        held = vocabulary.select("term", F.explode(F.transform(numbers, lambda k: cut("term", F.char_length("term"), k, F.lit(0)))).alias("piece"))
        lengths = F.transform(shifts, lambda more: size + more)
        sought = F.flatten(F.flatten(F.transform(lengths, lambda length: F.transform(
            numbers, lambda k: F.transform(shifts, lambda shift: cut("query", length, k, shift))))))
        sought = queries.filter(asked).select("query", F.explode(F.array_distinct(F.array_compact(sought))).alias("piece"))
        pairs = sought.join(held, "piece").select("query", "term").distinct()
        distance = F.levenshtein("query", "term", edits)
        found = found.unionByName(pairs.withColumn("distance", distance).filter("distance > 0"))
    return found
