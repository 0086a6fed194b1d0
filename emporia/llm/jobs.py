"""The corpus operators applied to whole tables: each job takes ``(spark, data_root)`` and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import chat, decontamination, jaccard, language, licences, mixing, outliers, records, repair, sharding, toxicity
from emporia.llm.tables import held_out, read
from emporia.session import stored

SHARD_BYTES = 8 << 20
TOXIC_FROM = 0.7


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document enter a mix of all sources, with its source's size and target."""
    docs = read(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed, sizes, targets = mixing.mix_sources(docs, F.array("source"), F.col("size"))
    known = spark.createDataFrame([(s, sizes[s], float(targets[s])) for s in sizes], "name string, source_size long, target double")
    mixed = mixed.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name")))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("mix.copies") * F.col("size")).cast("long").alias("taken"))


def token_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents as record files and read them back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return records.read_records(records.write_records(read(spark, root, "documents"), tokenizer))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and the items they come from."""
    found = decontamination.contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the two thirds of them that are not held out."""
    docs = read(spark, root, "documents")
    learned = language.fit(docs.filter(~held_out(F.col("doc_id"))))
    return language.classify(docs, learned).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "sure")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document."""
    return licences.scan_licences(read(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return outliers.judge(read(spark, root, "documents")).select("doc_id", *outliers.COUNTS, "base_failed", "kept")


def learn_toxicity(spark: SparkSession, root: str) -> toxicity.Model:
    """Train on the labelled documents that are not held out."""
    labels = read(spark, root, "labels").filter(~held_out(F.col("doc_id")))
    return toxicity.fit(toxicity.sample(read(spark, root, "documents"), labels))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = toxicity.score(read(spark, root, "documents"), learn_toxicity(spark, root))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document, each at most 8 MB of text."""
    return sharding.shard(read(spark, root, "documents").select("doc_id", "text"), SHARD_BYTES).select("doc_id", "shard.*")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return jaccard.near_duplicates(read(spark, root, "documents"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations for training and read turns and learned text back from the result, as counts and hashes."""
    formatted = chat.format_conversations(turns)
    read_back = formatted.select("conv_id", "formatted", chat.turns_of(F.col("formatted")).alias("turns"),
                                 chat.learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a hash of the repaired turns for each of ``conversations`` (conv_id), also those without turns."""
    found = repair.repair_conversations(turns)
    listed = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    found = found.withColumn("repaired_sha256", F.sha2(listed, 256)).drop("repaired")
    missing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()} | {c: 0 for c in found.columns if c not in ("conv_id", "audit", "repaired_sha256")}
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").fillna(missing)


def archived_pages(archives: DataFrame) -> DataFrame:
    """Convert ARC files (file: URI) to WARC and list the captured pages, by their ``X-Page-Id`` field, from the new files.

    Of pages with equal payloads of at least 1,000 bytes, the one with the
    largest id is the response and the others revisit it.
    """
    from emporia.llm import archives as web

    page = F.col("http")["x-page-id"].cast("long")
    found = stored(web.read_warc(web.convert(archives, page)).withColumn("page_id", page), "warc-records")
    original = found.filter("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("of_page"), F.col("payload_bytes").alias("of_bytes"))
    return found.join(original, "refers_to", "left").select(
        "page_id", F.coalesce("of_bytes", "payload_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", F.col("of_page").alias("refers_to"))
