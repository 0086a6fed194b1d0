"""The corpus operators against plain definitions, on small documents made up for these tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emporia.llm import decontamination, jaccard, language, licences, mixing, outliers, records, sharding, toxicity

DOCS = "doc_id long, text string, lang string, source string"


def made_up(seed: int, docs: int = 120) -> list[tuple]:
    """Random words with exact copies, edited copies, a shared passage and odd rows."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 7))) for _ in range(400)]
    passage = pick.choices(vocabulary, k=30)
    texts: list[str | None] = [None, "", "  \n ", "one", "One", "two words", "x " * 30_000]
    while len(texts) < docs:
        own = pick.choices(vocabulary, k=pick.randint(1, 150))
        texts.append(" ".join(own))
        for _ in range(pick.choice((0, 0, 1, 3))):
            own = list(own)
            for _ in range(pick.randint(0, 4)):
                own[pick.randrange(len(own))] = pick.choice(vocabulary)
            texts.append(pick.choice((" ", "\n", "  ")).join(own))
        if pick.random() < 0.2:
            texts.append(" ".join(own + passage))
    return [(i, t, pick.choice(("en", "fr", None)), pick.choice(("a", "a", "b", "c", None))) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up(3)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_all_pairs(docs, rows, monkeypatch):
    def shingle_set(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()

    sets = {i: shingle_set(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 2)
    monkeypatch.setattr(jaccard, "BLOCK_ENTRIES", 500)
    assert {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()} == group


def test_contamination_equals_plain_search(spark, docs, rows):
    texts = [t for _, t, *_ in rows if t and 12 < len(t.split()) < 500]
    items = [(1, " ".join(texts[0].split()[:11])), (2, texts[5].upper()), (3, "two, WORDS"), (4, None), (5, ""), (6, texts[9] + " end"), (7, "x"),
             (None, " ".join(texts[0].split()[1:12])), (None, "x")]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    want = {}
    for i, text, *_ in rows:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(10, len(p))
            windows = {tuple(p[k:k + n]) for k in range(len(p) - n + 1)} if p else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(str(item or ""))
        want[i] = (len(own), len(hit), sorted(found))
    for block_bytes in (1 << 20, 200):
        got = decontamination.contamination(docs.union(docs.filter("doc_id = 9")), spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
        found = [(r.doc_id, (r.n_words, r.n_hit, r.items)) for r in got.collect()]
        assert sorted(found) == sorted([*want.items(), (9, want[9])])


def test_contamination_finds_near_phrases(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b x c d e f"), (3, "f e d c b a")], "doc_id long, text string")
    item = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    for slack, found in ((0, {1}), (1, {1, 2})):
        hits = decontamination.contamination(docs, item, slack=slack).filter("n_hit > 0").collect()
        assert {r.doc_id for r in hits} == found


def test_records_hold_the_tokenizers_ids(spark, docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [(1000, "a  b\t c\n\n d\x1c e　 f   "), (1001, "<|endoftext|> it's 12 34"), (1002, " lead"), (1003, "#\x1c #\x85 # x ​ y")]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    start, want = 0, []
    for doc_id, text in sorted([r[:2] for r in rows] + odd):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    index = records.write_records(both, path)
    assert sorted(map(tuple, records.read_records(index).collect())) == want
    damaged = index.limit(1).collect()[0].file.removeprefix("file://")
    with open(damaged, "r+b") as file:
        file.seek(13)
        file.write(b"\xff")
    with pytest.raises(Exception, match="damaged record"):
        records.read_records(index).collect()


def test_new_words_share_calls_of_the_tokenizer(monkeypatch):
    """Random texts, made up for this test, with white space of every kind."""
    monkeypatch.setattr(records, "CHUNK_BYTES", 400)
    encoder = records.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    tokenizer, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    pick = random.Random(4)
    parts = ["a", "é", "漢", ".", "'s", "<|endoftext|>", "1", "\x1c", "”", " ", " ", "\n", "\x85", "\xa0", "\u2003", "\u3000"]
    texts = [None, ""] + ["".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(3000)]
    want = [encoder.pack(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert list(encoder.encode(pa.array(texts))) == want
    given.clear()
    list(encoder.encode(pa.array([f"made up word{n}" for n in range(1000)])))
    assert len(given) < 300


def test_mix_reaches_its_targets(spark, docs):
    sized = docs.withColumn("size", mixing.word_count(F.col("text"))).filter("size < 1000").select("doc_id", "source", "size")
    mixed, sizes, targets = mixing.mix_sources(sized, F.array("source"), F.col("size"))
    found = mixed.collect()
    assert len(found) == sized.count() and max(r.mix.copies for r in found) <= 2
    for source, target in targets.items():
        taken = sum(r.size * r.mix.copies for r in found if r.source == source)
        assert target <= 2 * sizes[source] and abs(taken - target) <= 0.02 * target + 20
    again, *_ = mixing.mix_sources(sized.repartition(3), F.array("source"), F.col("size"))
    assert sorted((r.doc_id, r.mix.copies) for r in again.collect()) == sorted((r.doc_id, r.mix.copies) for r in found)


def test_mix_goes_on_after_a_document_that_does_not_fit(spark):
    sized = spark.range(4001).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.expr("if(id = 4000, 1000000, 250)").cast("long").alias("size"))
    for seed in range(3):
        mixed, _, targets = mixing.mix_sources(sized, F.array("source"), F.col("size"), share=0.4999, seed=seed)
        found = mixed.collect()
        taken = sum(r.size * r.mix.copies for r in found)
        assert len(found) == 4001 and targets["a"] - 250 < taken <= targets["a"] + 1


def test_flow_prefers_fresh_text():
    groups = {("a",): 100, ("b",): 100, ("a", "b"): 100}
    flow = mixing.route(groups, {"a": 200, "b": 100}, 2)
    by_group = {g: sum(v for (h, _), v in flow.items() if h == g) for g in groups}
    assert by_group == {("a",): 100, ("b",): 100, ("a", "b"): 100}
    assert mixing.quotas({"a": 10, "b": 1000, None: 1000}, (5, 2, 1), 1.0, 2) == pytest.approx({"a": 20, "b": 1990 * 2 / 3, None: 1990 / 3})


def test_shards_fit(docs, rows):
    found = sharding.shard(docs.withColumn("shard", F.lit("old")), 4000).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    shards = {}
    for r in found:
        shards.setdefault(r.shard.name, []).append(r.shard)
    for name, own in shards.items():
        assert {s.shard_bytes for s in own} == {sum(s.bytes for s in own)}
        assert own[0].shard_bytes <= 4000 or len(own) == 1
        assert not any(other != name and other.startswith(name) for other in shards)


def test_repeated_rows_fill_shards_up_to_the_limit(spark):
    sizes = {1: (3000, 2), 2: (900, 11), 3: (5000, 3), 4: (10, 1), 5: (0, 6)}
    table = [(i, "x" * size) for i, (size, copies) in sizes.items() for _ in range(copies)]
    shards = {}
    for r in sharding.shard(spark.createDataFrame(table, "doc_id long, text string"), 4000).collect():
        shards.setdefault(r.shard.name, []).append(r.shard)
    assert sum(map(len, shards.values())) == len(table)
    for own in shards.values():
        assert {s.shard_bytes for s in own} == {sum(s.bytes for s in own)} and (own[0].shard_bytes <= 4000 or len(own) == 1)


def test_licences_in_lines_and_paragraphs(spark):
    grant = licences.TEMPLATES["MIT"][1]
    texts = [(1, "some words\nReleased under the MIT license\nmore words"), (2, grant.replace(" to ", "\nto ", 3) + "\n\nother text"), (3, None), (4, ""),
             (5, "This work is licensed under the GNU General Public License, version 2.\nLicensed under CC BY-NC 4.0."), (6, "license of words")]
    found = {r.doc_id: [x.licence for x in r.licences] for r in licences.scan_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: ["CC-BY-NC-4.0", "GPL-2.0"], 6: []}


def test_licences_beside_other_words(spark):
    grant = licences.TEMPLATES["MIT"][1]
    comment = "/*\n * " + grant.replace(" including ", "\n *\n * including ") + "\n *\n */\nint main() {}"
    edited = grant.replace("any person obtaining", "any person or company that is obtaining")
    texts = [(1, "This project is released under the MIT License."), (2, "one two three " * 50 + grant + " four five six" * 50), (3, comment),
             (4, "Words before. This work is licensed under the GNU Lesser General Public License, version 3. Licensed under CC BY 4.0. Words after."),
             (5, "the license of this work is under the general public"), (6, "some words " + edited + " more words"),
             (7, "Released under the MIT License. " * 100_000)]
    found = {r.doc_id: [x.licence for x in r.licences] for r in licences.scan_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["MIT"], 3: ["MIT"], 4: ["CC-BY-4.0", "LGPL-3.0"], 5: [], 6: ["MIT"], 7: ["MIT"]}


def test_usual_notices_and_full_texts(spark):
    gnu = ("This file is part of Example. Example is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} Public License "
           "as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\n#\n# Example is distributed")
    texts = [("GPL-3.0", gnu.format("General", 3)), ("GPL-2.0", gnu.format("General", 2)), ("LGPL-2.1", gnu.format("Lesser General", 2.1)),
             ("LGPL-3.0", gnu.format("Lesser General", 3)), ("AGPL-3.0", gnu.format("Affero General", 3)),
             ("Apache-2.0", "Our tool is distributed under the terms of the Apache License 2.0, see below."), ("MIT", "// SPDX-License-Identifier: MIT\nint x;"),
             ("CC-BY-NC-4.0", "This page is available under a Creative Commons Attribution-NonCommercial 4.0 International License."),
             ("CC-BY-NC-SA-4.0", "Text under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.")]
    for path in sorted(Path(licences.__file__).with_name("licence_texts").glob("*/*.txt")):
        texts.append((path.parent.name, "some words before " + " ".join(path.read_text().split()[20:]) + " and some after"))
    table = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [x.licence for x in r.licences] for r in licences.scan_licences(table).collect()}
    assert found == {i: [licence] for i, (licence, _) in enumerate(texts)}


def test_text_statistics(docs, rows):
    odd = {r.doc_id: r for r in outliers.statistics(docs).collect()}
    for i, text, *_ in rows:
        own = (text or "").split()
        windows = [tuple(own[k:k + 5]) for k in range(len(own) - 4)]
        twice = {w for w in windows if windows.count(w) > 1} if len(own) < 1000 else set(windows)
        inside = {k + j for k, w in enumerate(windows) if w in twice for j in range(5)}
        lines = [line for line in (text or "").split("\n") if line.split()]
        assert tuple(odd[i][3:]) == (len(own), sum(map(len, own)), 0, len(lines) - len(set(lines)), len(inside))


def test_outliers_are_rejected(spark):
    pick = random.Random(1)
    usual = [" ".join("".join(pick.choices("abcdef", k=pick.randint(2, 8))) for _ in range(pick.randint(30, 300))) for _ in range(300)]
    symbols = [" ".join(w + "$$$" for w in t.split()) for t in usual[:20]]
    table = [(i, t, "en", "a") for i, t in enumerate(usual + symbols)] + [(999, None, None, None)]
    kept = {r.doc_id: r.kept for r in outliers.judge(spark.createDataFrame(table, DOCS)).collect()}
    assert all(kept[i] for i in range(300)) and not any(kept[i] for i in [*range(300, 320), 999])


def test_outliers_that_are_a_third_of_a_source(spark):
    pick = random.Random(6)
    usual = [" ".join("".join(pick.choices("abcdef", k=pick.randint(2, 8))) for _ in range(pick.randint(30, 300))) for _ in range(260)]
    for junk in (" ".join("q$%q" + str(k) for k in range(60)), None):
        odd = [junk or " ".join(w * 5 + "#" * pick.randint(1, 4) for w in t.split()) for t in usual[:140]]
        table = [(i, t, "en", "a") for i, t in enumerate(usual + odd)]
        kept = {r.doc_id: r.kept for r in outliers.judge(spark.createDataFrame(table, DOCS)).collect()}
        assert all(kept[i] for i in range(260)) and not any(kept[i] for i in range(260, 400))


def test_languages_by_compression(spark):
    pick = random.Random(2)
    syllables = {"en": ["the", "ing", "and", "tion", "her"], "de": ["sch", "ung", "der", "keit", "ein"]}

    def text(lang, n):
        return " ".join("".join(pick.choices(syllables[lang], k=pick.randint(1, 3))) for _ in range(n))

    known = [(i, text(lang, 80), lang, "a") for i, lang in enumerate(["en", "de"] * 40)]
    learned = language.fit(spark.createDataFrame(known, DOCS))
    new = [(i, text(lang, 40), lang, "a") for i, lang in enumerate(["en", "de"] * 20)]
    odd = [(100, None, "en", "a"), (101, "12 $$", "en", "a"), (102, "", "en", "a")]
    found = {r.doc_id: r for r in language.classify(spark.createDataFrame(new + odd, DOCS), learned).collect()}
    assert all(found[i].lang == lang and 0 <= found[i].score <= 1 for i, _, lang, _ in new)
    assert all(found[i].lang == "und" and not found[i].sure for i in (100, 101, 102))


def test_language_samples_come_from_whole_texts(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    own = ["q" + letters[i // 26] + letters[i % 26] + "q" for i in range(390)]
    opening = "the same opening words on every page " * 40
    known = [(i, (word + " ") * 300, "one", "a") for i, word in enumerate(own)]
    known += [(1000 + i, opening + ("слова " if i % 2 else "words ") * 3000, "two", "a") for i in range(100)]
    filler = " ".join(a + b + c for a in letters[:10] for b in letters[:10] for c in letters[:3])
    known += [(2000 + i, f"{word} {filler} " * 3, "three", "a") for i, word in enumerate(own)]
    learned = language.fit(spark.createDataFrame(known, DOCS))
    assert all(len(text) <= language.DICTIONARY_BYTES for text in learned.values())
    assert all(word.encode() in learned["one"] for word in own)
    assert "слова".encode() in learned["two"]
    assert len(learned["three"]) > 0.9 * language.DICTIONARY_BYTES


def test_toxicity_knows_misspellings(spark):
    pick = random.Random(4)
    plain = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(200)]
    texts = [(" ".join(pick.choices(plain, k=30) + ["wretched"] * (i % 2)).encode(), i % 2) for i in range(400)]
    model = toxicity.fit(texts, steps=4000)
    new = [(0, " ".join(plain[:30])), (1, " ".join(plain[:30]) + " wretchedd"), (2, None), (3, "")]
    score = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert score[1] > 2 * score[0] and score[2] == score[3]


def test_toxicity_samples_follow_the_labels(spark):
    docs = [(i, f"b a b {i}") for i in range(50)] + [(1, "twice"), (2, None)]
    labels = [(i, int(i < 10)) for i in range(60)] + [(20, 1), (21, None), (3, 1)]
    found = toxicity.sample(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    want = sorted((i, " ".join(dict.fromkeys(t.split())).encode(), int(i < 10 or i == 20)) for i, t in docs if t)
    assert found == [x[1:] for x in want]


def test_empty_tables(spark, none):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert jaccard.near_duplicates(none).count() == 0
    assert decontamination.contamination(none, items).count() == 0
    assert sharding.shard(none, 100).count() == 0
    assert outliers.judge(none).count() == 0
    assert licences.scan_licences(none).count() == 0
    assert mixing.mix_sources(none.withColumn("size", F.lit(1)), F.array("source"), F.col("size"))[0].count() == 0
    assert language.classify(none, language.fit(none)).count() == 0
    assert toxicity.fit([]).offset == -20
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert records.read_records(records.write_records(none, path)).count() == 0
