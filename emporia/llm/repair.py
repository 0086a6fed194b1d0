"""Repair of conversations whose turns were lost, emptied, cut, repeated or given a wrong role.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. The cheapest
edits that make one are found by dynamic programming over rows and roles. Often several sets of edits cost
the same; their audits (one letter per edit) are then ordered by prefix doubling: the arcs of cheapest paths are
ranked by their next letter, then by 2, 4, 8 ... letters, and the least path is read off the doubled pointers.

Spark gathers each conversation and applies the edits; only numbers per turn go to Python, which repairs all
conversations of an Arrow batch at once.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.session import portable

KEEP_CUT, REROLE, DELETE, INSERT = 3, 3, 4, 3
SPACE = r"\x20\x09-\x0D"

# Roles by their first letter, and the states of a repaired conversation: empty, or its last turn's role.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Which role has to come next, and the state that it leads to.
WANTED = np.array([USER, USER, ASSISTANT, USER])
LEADS_TO = np.array([AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER])
LETTERS = np.frombuffer(b"DIKR", np.uint8)
FAR = 1 << 40

EDITS = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, rows array<int>, roles array<string>"


def _keep_to(role: np.ndarray, state: np.ndarray) -> np.ndarray:
    """State after keeping a turn, or -1 where its role may not come next."""
    to = np.where(role == WANTED[state], LEADS_TO[state], -1)
    return np.where((role == SYSTEM) & (state == EMPTY), AFTER_SYSTEM, to)


def _costs(role: np.ndarray, gone: np.ndarray, cut: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Cost of repairing the rest, from each row (and from each conversation's end) and state.

    Conversations are taken together, each from its end to its start, the
    longest first, so that those still under way are always the leading ones.
    """
    togo = np.zeros((len(role) + len(size), 4), np.int64)
    order, states = np.argsort(-size, kind="stable"), np.arange(4)
    under_way = len(size) - np.searchsorted(np.sort(size), np.arange(size.max(initial=0) + 1))
    for back, n in enumerate(under_way):
        which = order[:n]
        layer = first[which] + which + size[which] - back
        if not back:
            best = np.tile([0, FAR, FAR, 0], (n, 1))
        else:
            row = first[which] + size[which] - back
            later, to = togo[layer + 1], _keep_to(role[row][:, None], states)
            stay = np.where(to < 0, FAR, np.take_along_axis(later, np.maximum(to, 0), 1))
            best = np.minimum(stay, REROLE + later[:, LEADS_TO]) + KEEP_CUT * cut[row][:, None]
            best = np.minimum(np.where(gone[row][:, None], FAR, best), DELETE + later)
        once = LEADS_TO[states]
        togo[layer] = np.minimum(best, np.minimum(INSERT + best[:, once], 2 * INSERT + best[:, LEADS_TO[once]]))
    return togo


def _least_paths(role: np.ndarray, gone: np.ndarray, cut: np.ndarray, first: np.ndarray, size: np.ndarray, togo: np.ndarray):
    """The arcs of each conversation's least audit: letter, row and state reached, and how many arcs each has."""
    conv = np.repeat(np.arange(len(size)), size)
    layer_row = np.full(len(togo), -1)
    layer_row[np.arange(len(role)) + conv] = np.arange(len(role))
    layer, state = np.divmod(np.arange(togo.size), 4)
    row = layer_row[layer]
    there, r = row >= 0, np.maximum(row, 0)
    role, gone, cut = (x[r] if len(x) else np.zeros(len(r), x.dtype) for x in (role, gone, cut))
    kept, led, below = _keep_to(role, state), LEADS_TO[state], np.minimum(layer + 1, len(togo) - 1)
    cost = togo.ravel()
    moves = (  # in the order of LETTERS: allowed, price, node reached
        (there, DELETE, below * 4 + state),
        (np.ones(len(row), bool), INSERT, layer * 4 + led),
        (there & ~gone & (kept >= 0), KEEP_CUT * cut, below * 4 + np.maximum(kept, 0)),
        (there & ~gone, REROLE + KEEP_CUT * cut, below * 4 + led),
    )
    cheapest = np.stack([ok & (price + cost[to] == cost) for ok, price, to in moves], 1)
    node, move = np.nonzero(cheapest)
    target = np.stack([to for _, _, to in moves], 1)[node, move]
    # Arcs of one node lie together and have different letters. The last arc stands for the end of every path.
    end = len(node)
    leaving = np.searchsorted(node, np.arange(togo.size + 1))
    follow = np.where(leaving[target] < leaving[target + 1], leaving[target], end)
    rank, jumps = np.append(move + 1, 0), [np.append(follow, end)]
    while (jumps[-1] != end).any():
        _, rank = np.unique(rank * (end + 2) + rank[jumps[-1]], return_inverse=True)
        jumps.append(jumps[-1][jumps[-1]])
    start = (first + np.arange(len(size))) * 4 + EMPTY
    arc = np.full(len(size), end)
    for k in range(len(LETTERS)):
        other = np.where(leaving[start] + k < leaving[start + 1], leaving[start] + k, end)
        arc = np.where((other != end) & ((arc == end) | (rank[other] < rank[arc])), other, arc)
    at, length = arc, (arc != end).astype(np.int64)
    for k in reversed(range(len(jumps))):
        ahead = jumps[k][at]
        length, at = np.where(ahead != end, length + (1 << k), length), np.where(ahead != end, ahead, at)
    path = np.repeat(arc, length)
    step = np.arange(len(path)) - np.repeat(np.cumsum(length) - length, length)
    for k, jump in enumerate(jumps):
        path = np.where(step >> k & 1, jump[path], path)
    return move[path], row[node[path]], target[path] % 4, length


def plan_edits(initials: pd.Series, flaws: pd.Series, digests: pd.Series) -> pd.DataFrame:
    """Faults and least cheapest edits of conversations, given per turn: role as a number, 1 blank or 2 cut, text digest."""
    size = initials.map(len).to_numpy(np.int64)
    first = np.cumsum(size) - size
    role, flaw, digest = (np.concatenate([np.zeros(0, np.int64), *s]).astype(np.int64) for s in (initials, flaws, digests))
    conv = np.repeat(np.arange(len(size)), size)
    order = np.lexsort((np.arange(len(conv)), digest, conv))
    again = np.zeros(len(conv), bool)
    again[order[1:]] = (conv[order[1:]] == conv[order[:-1]]) & (digest[order[1:]] == digest[order[:-1]])
    blank, cut = flaw == 1, (flaw == 2) & ~again
    again &= ~blank
    before, after = role[:-1], role[1:]
    fits = ((before == SYSTEM) | (before == ASSISTANT)) & (after == USER) | (before == USER) & (after == ASSISTANT)
    illegal = np.append(False, ~fits & (conv[1:] == conv[:-1])) if len(conv) else np.zeros(0, bool)
    togo = _costs(role, blank | again, cut, first, size)
    move, row, state, length = _least_paths(role, blank | again, cut, first, size, togo)
    letters, stop = LETTERS[move].tobytes().decode(), np.cumsum(length)
    names = np.array(["", "", "user", "assistant"], object)[state]
    names[LETTERS[move] == ord("K")] = None
    row = np.where(LETTERS[move] == ord("I"), -1, row - np.repeat(first, length)).astype(np.int32)
    stays = LETTERS[move] != ord("D")
    cuts = [slice(b - n, b) for b, n in zip(stop, length)]

    def count(flag: np.ndarray) -> np.ndarray:
        return np.bincount(conv, flag, len(size)).astype(np.int64)

    return pd.DataFrame({
        "blank": count(blank), "duplicate": count(again), "truncated": count(cut), "illegal": count(illegal),
        "cost": togo[first + np.arange(len(size)), EMPTY], "audit": [letters[c] for c in cuts],
        "rows": [row[c][stays[c]] for c in cuts], "roles": [names[c][stays[c]] for c in cuts]})


def _role(turn: Column) -> Column:
    letter = F.substring(turn["role"], 1, 1)
    return F.when(letter == "s", SYSTEM).when(letter == "u", USER).when(letter == "a", ASSISTANT).otherwise(OTHER)


def _flaw(turn: Column) -> Column:
    """1: nothing but white space; 2: the last other character ends no sentence."""
    return F.when(~turn["text"].rlike(f"[^{SPACE}]"), 1).when(~turn["text"].rlike(rf"[.!?][{SPACE}]*\z"), 2).otherwise(0)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, edits and repaired turns.

    - gaps: turn numbers missing between the lowest and the highest;
    - blank, duplicate, truncated: turns without a visible character, turns equal in role and text to an earlier
      one, and turns that end no sentence, each turn counted for the first of these that holds;
    - illegal: neighbours whose roles may not follow each other;
    - cost: of keeping a turn 0, or 3 if truncated; of changing its role 3 more; of deleting it 4 (blank and
      duplicate turns have to go); of inserting an empty turn 3;
    - audit: one letter per edit, D, I, K or R (delete, insert, keep, change role), the first in alphabetical order among the cheapest;
    - repaired: the turns (role, text) after these edits.

    Turns go by ``turn``, nulls first, then by role and text. A null role or text counts as one space. Equal
    texts are told by 64-bit hashes within one conversation. An empty table gives no rows; further columns are
    ignored. A conversation is one row, so it has to fit into a task's memory.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    numbers = F.array_compact(F.col("turns")["turn"])
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    edits = F.pandas_udf(plan_edits, EDITS)(
        F.transform("turns", _role), F.transform("turns", _flaw), F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    planned = whole.withColumn("gaps", F.coalesce(gaps, F.lit(0)).cast("long")).withColumn("edits", edits)

    def repaired(row: Column, at: Column) -> Column:
        source = F.get("turns", row)
        return F.struct(F.coalesce(F.get("edits.roles", at), source["role"]).alias("role"), F.coalesce(source["text"], F.lit("")).alias("text"))

    return planned.select("conv_id", "gaps", *(f"edits.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")),
                          F.transform("edits.rows", repaired).alias("repaired"))


portable(sys.modules[__name__])
