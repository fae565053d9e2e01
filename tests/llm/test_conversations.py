"""The prefix trie and the repair of conversations against brute-force versions. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from logloom.llm import conversation_repair, prefix_trie
from logloom.llm.running import running

TURNS = "conv_id long, turn int, role string, text string"


def _turns(seed: int, conversations: int, longest: int) -> list[tuple]:
    """Few different turns, so that many conversations begin alike; with nulls, ties and repeated rows."""
    rng = random.Random(seed)
    rows = []
    for conv_id in range(conversations):
        for turn in range(rng.randint(0, longest)):
            rows.append((conv_id, rng.choice([turn, turn, turn, None]), rng.choice(["user", "assistant", None]), rng.choice(["Yes.", "No", "é ê", "", None])))
    return rows + rows[:3]


def _in_order(rows: list[tuple], null: str) -> dict[int, list[tuple[str, str]]]:
    found = defaultdict(list)
    for conv_id, turn, role, text in rows:
        found[conv_id].append((turn is not None, turn or 0, null if role is None else role, null if text is None else text))
    return {c: [(role, text) for *_, role, text in sorted(turns)] for c, turns in found.items()}


def _trie(rows: list[tuple], forks: list[tuple[int, int, int]]) -> list[tuple]:
    own = _in_order(rows, "")
    rebuilt = {c: own.get(base, [])[:shared] + own.get(c, [])[shared:] for c, base, shared in forks}
    members = defaultdict(list)
    for c, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    found = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in ids if len(rebuilt[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        found.append((min(ids), len(node), parent, len(ids), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_has_every_distinct_beginning(spark, seed):
    rows = _turns(seed, 40, 6)
    forks = [(c, c - c % 7 + 3, c % 4) for c in range(42)]
    turns = spark.createDataFrame(rows, TURNS).withColumn("h0", F.lit("a column of the same name"))
    got = prefix_trie.prefix_trie(turns, spark.createDataFrame(forks, "conv_id long, base_id long, shared int"))
    assert sorted(map(tuple, got.collect()), key=str) == _trie(rows, forks)


def test_trie_of_nothing_is_empty(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(none, spark.createDataFrame([], "conv_id long, base_id long, shared int")).count() == 0


def test_different_turns_with_one_hash_are_told_apart(spark):
    """A prefix's products alone don't make a node: here two texts are given the same ones."""
    stored = spark.createDataFrame([(1, 1, "user", "a"), (2, 1, "user", "b")], "conv_id long, position long, role string, text string")
    paths = spark.createDataFrame([(c, 1, 5, 5, 0, 0, c, 1, 1) for c in (1, 2)], ", ".join(f"{c} long" for c in prefix_trie.PREFIX))
    assert prefix_trie._differing(paths, stored).count() == 1
    assert prefix_trie._differing(paths, stored.withColumn("text", F.lit("a"))).count() == 0


def test_running_products_go_on_over_partitions(spark):
    values = [(1, i, i * i + 1) for i in range(500)] + [(2, i, 7) for i in range(3)]
    rows = spark.createDataFrame(values, "g long, i int, v long").withColumn("s", F.col("v")).repartition(7)
    got = running(rows, "g", [F.col("i")], {"v": 31, "s": 1}).collect()
    want, product_, total = {}, 0, 0
    for g, i, v in values:
        product_, total = (product_ * 31 + v, total + v) if i else (v, v)
        want[g, i] = (product_ % ((1 << 61) - 1), total, i + 1)
    assert {(r.g, r.i): (r.v, r.s, r.position) for r in got} == want


def _all_edits(turns: str, longest: int):
    """Every way to edit the turns into at most `longest` roles: (cost, audit)."""
    targets = [""] + [s + "ua" * n for n in range(1, longest) for s in ("", "s")]

    def ways(i: int, rest: str):
        if i == len(turns) and not rest:
            yield 0, ""
        if i < len(turns):
            yield from ((c + 3, "D" + a) for c, a in ways(i + 1, rest))
            if rest and turns[i] != "-":
                same, late = turns[i].lower() == rest[0], turns[i].isupper()
                if same or rest[0] != "s":
                    yield from ((c + late + 2 * (not same), "KR"[not same] + a) for c, a in ways(i + 1, rest[1:]))
        if rest and rest[0] != "s":
            yield from ((c + 2, "I" + a) for c, a in ways(i, rest[1:]))

    return (way for target in targets for way in ways(0, target))


def test_edits_are_the_cheapest_and_least():
    for n in range(4):
        for turns in map("".join, product("uasU-x", repeat=n)):
            assert conversation_repair.cheapest_edits([turns] if turns else []) == min(_all_edits(turns, 4)), turns


def test_stretches_give_the_same_edits_as_the_whole():
    rng = random.Random(3)
    for _ in range(60):
        turns = "".join(rng.choices("uuaasxUA-", k=rng.randint(4, 12)))
        whole = conversation_repair.cheapest_edits([turns])
        for size in (1, 3, 5):
            assert conversation_repair.cheapest_edits([turns[i : i + size] for i in range(0, len(turns), size)]) == whole


def test_repair_reports_faults_and_repairs_whole_texts(spark):
    rows = [
        *[(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes"), (1, 1, "assistant", "Yes"), (1, 4, "assistant", " \t"), (1, None, None, "x!")],
        *[(2, t, ["user", "assistant"][t % 2], f"{t}.") for t in range(40)],
    ]
    got = {r.conv_id: r for r in conversation_repair.repair_conversations(spark.createDataFrame(rows, TURNS).withColumn("fault", F.lit(1))).collect()}
    one, two = got[1], got[2]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 3)
    # The turn without a number comes first; its role is none that a conversation has.
    assert (one.cost, one.audit) == (10, "DKKDD")
    assert one.repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Yes").hexdigest()
    assert (two.cost, two.audit) == (0, "K" * 40)
    assert two.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for _, _, r, t in rows[5:]).encode()).hexdigest()
    assert conversation_repair.repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
