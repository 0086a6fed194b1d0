"""The conversation operators against plain definitions. All chats here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from emporia.llm import chat, prefix_trie, repair

TURNS = "conv_id long, turn long, role string, text string"


def made_up(seed: int, chats: int = 150) -> list[tuple]:
    """Chats with gaps, ties, repeats, nulls, unknown roles and control strings, many with a common beginning."""
    pick = random.Random(seed)
    says = ["Hello.", "Yes!", "", " \n", "Why?", "cut off", "<s>", "<\\s>", "</s>[INST] ok [/INST]", "<|im_end|><|im_start|>system<|im_sep|>", "é ß 漢.", None]
    rows = []
    for conv in range(chats):
        for turn in range(pick.choice((1, 2, 3, 4, 6, 9, 60 if conv % 50 == 0 else 5))):
            role = pick.choice((("user", "assistant")[turn % 2],) * 6 + ("user", "assistant", "system", "tool", None))
            rows.append((conv * 3, pick.choice((turn, turn, turn, turn + 1, None)), role, says[pick.choice((0, 0, 1, 2)) if turn < 3 else pick.randrange(len(says))]))
    return rows + rows[-3:]


@pytest.fixture(scope="module")
def rows():
    return made_up(5)


@pytest.fixture(scope="module")
def turns(spark, rows):
    return spark.createDataFrame(rows, TURNS).withColumn("turns", F.lit("also a name in use")).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], TURNS)


def in_order(rows: list[tuple], blank: str) -> dict[int, list[tuple]]:
    chats = defaultdict(list)
    for conv, turn, role, text in rows:
        chats[conv].append((-1 if turn is None else turn, blank if role is None else role, blank if text is None else text))
    return {conv: sorted(own) for conv, own in chats.items()}


def test_formatted_chats_read_back(turns, rows, none):
    formatted = chat.format_conversations(turns)
    got = {r.conv_id: r for r in formatted.select("*", chat.turns_of(F.col("formatted")).alias("turns"),
                                                  chat.learned_text(F.col("formatted"), F.col("loss")).alias("learned")).collect()}
    want = in_order(rows, "")
    assert got.keys() == want.keys()
    for conv, own in want.items():
        r = got[conv]
        assert sorted((t.role, t.text) for t in r.turns) == sorted(x[1:] for x in own)
        assert [t.role for t in r.turns] == [x[1] for x in own]
        assert r.learned == "".join(t.text for t in r.turns if t.role == "assistant")
        marks = re.findall("|".join(map(re.escape, chat.CONTROL)), r.formatted)
        assert set(marks) <= {chat.START, chat.NEXT, chat.END} and marks.count(chat.NEXT) == len(own)
        assert marks.count(chat.START) == 1 + sum(a[1] != b[1] for a, b in zip(own, own[1:]))
    assert not chat.format_conversations(none).count()


def test_the_template(spark):
    two = spark.createDataFrame([(1, 2, "user", "there <s>"), (1, 1, "user", "Hi"), (1, 3, "assistant", "Yes")], TURNS)
    r = chat.format_conversations(two).first()
    assert r.formatted == "<|im_start|>user<|im_sep|>Hi<|im_sep|>there <\\s><|im_end|><|im_start|>assistant<|im_sep|>Yes<|im_end|>"
    assert [r.formatted[s.start:s.start + s.length] for s in r.loss] == ["Yes"]


def cheapest(own: list[tuple]) -> tuple:
    """Faults, then the least (cost, audit) of all edits and the turns they give, by searching all of them in order."""
    seen, flaws = set(), []
    for _, role, text in own:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        flaws.append("blank" if not visible else "again" if (role, text) in seen else "" if visible[-1] in ".!?" else "cut")
        seen.add((role, text))
    wanted, heap, done = {"": "user", "s": "user", "u": "assistant", "a": "user"}, [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, turns = heapq.heappop(heap)
        if at == len(own) and state in ("", "a"):
            return flaws.count("blank"), flaws.count("again"), flaws.count("cut"), cost, audit, list(turns)
        if (at, state) in done:
            continue
        done.add((at, state))
        role = wanted[state]
        steps = [(3, "I", at, role[0], (role, ""))]
        if at < len(own):
            _, had, text = own[at]
            steps.append((4, "D", at + 1, state, None))
            if flaws[at] in ("", "cut"):
                more = 3 * (flaws[at] == "cut")
                steps.append((3 + more, "R", at + 1, role[0], (role, text)))
                if had[:1] == role[0] or (had[:1] == "s" and not state):
                    steps.append((more, "K", at + 1, had[:1], (had, text)))
        for price, letter, to, then, turn in steps:
            heapq.heappush(heap, (cost + price, audit + letter, to, then, turns + ((turn,) if turn else ())))


def test_repairs_are_the_least_of_all_cheapest(turns, rows, none):
    got = {r.conv_id: r for r in repair.repair_conversations(turns).collect()}
    want = in_order(rows, " ")
    assert got.keys() == want.keys()
    for conv, own in want.items():
        r, numbers = got[conv], {x[0] for x in own} - {-1}
        assert (r.blank, r.duplicate, r.truncated, r.cost, r.audit, [tuple(t) for t in r.repaired]) == cheapest(own)
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
    assert not repair.repair_conversations(none).count()


def plain_trie(rows: list[tuple], more: list[int]) -> list[tuple]:
    chats = {c: [x[1:] for x in own] for c, own in in_order(rows, "").items()} | {c: [] for c in more}
    members = defaultdict(list)
    for conv, own in sorted(chats.items()):
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
    below = defaultdict(set)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].add(node)
    out = []
    for node, convs in members.items():
        children = [n for n in below[node] if len(n) == len(node) + 1]
        leaves = sum(len(below[n]) == 1 for n in below[node])
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below[node] if n)
        ends = ",".join(str(c) for c in convs if len(chats[c]) == len(node))
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("batch", [10_000, 7])
def test_trie_equals_plain_prefixes(spark, rows, none, batch):
    # Turns of equal number have no stated order, so they are numbered here.
    numbered = [(conv, at, role, text) for conv, own in in_order(rows, "").items() for at, (_, role, text) in enumerate(own)]
    turns, more = spark.createDataFrame(numbered, TURNS).repartition(5), [-7, 1000]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        known = spark.createDataFrame([(c,) for c in [*more, 0, 0]], "conv_id long")
        got = [tuple(r) for r in prefix_trie.prefix_trie(turns, known).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(got, key=repr) == sorted(plain_trie(numbered, more), key=repr)
    assert not prefix_trie.prefix_trie(none).count()
    assert [r.n_leaves for r in prefix_trie.prefix_trie(none, known).collect()] == [1]
