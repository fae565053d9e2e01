"""Repair of damaged conversations: the cheapest edits that make turns alternate.

A whole conversation's roles are nothing, or an optional system turn and then
pairs of user and assistant turns. Turns may be kept, given another role,
deleted or inserted, each at a cost. Turns are aligned to the alternating
string of each feasible length, as in Wagner and Fischer's edit distance. Only
a band of that table is filled: what would cost more than the best alignment
so far is left out, as Ukkonen showed. The audits of the lengths, the edits'
initials traced back from the table, are then compared.

Long conversations are aligned in short stretches, for each place in a pair
where a stretch may begin and end. Every insertion belongs to the turn behind
it, so no audit of a stretch begins another one, and the least audits of the
stretches in a row are the least of the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.session import ensure_checkpoint_dir

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: Turns aligned at once.
STRETCH = 8
#: Stretches remembered by each worker; they often recur.
REMEMBERED = 1 << 16
_NEVER = 1 << 40
#: What a conversation is at by the role before: nothing yet, s, u or a. It may end with nothing or with a.
PLACES = ("", "s", "u", "a")
_AT_END = {"": (0, ""), "s": (2 * INSERT, "II"), "u": (INSERT, "I"), "a": (0, "")}


def _targets(before: str, length: int) -> Iterator[str]:
    """The role strings of a length that may follow a role."""
    pairs = "ua" * (length // 2 + 1)
    if before == "u":
        yield pairs[1 : length + 1]
        return
    yield pairs[:length]
    if not before and length:
        yield "s" + pairs[: length - 1]


def _skew(more: int) -> int:
    """The least cost of meeting so many more roles than turns, or fewer."""
    return more * INSERT if more > 0 else -more * DELETE


def _aligned(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """The least cost of turning `turns` into `target`, with the least such audit; None above the limit."""
    n, m = len(turns), len(target)
    if _skew(m - n) > limit:
        return None
    # costs[i][j]: of the turns from i on and the roles from j on. Nothing is inserted behind the last turn.
    costs = [[_NEVER] * (m + 2) for _ in range(n + 1)]
    costs[n][m] = 0

    def met(i: int, j: int) -> int:
        """The cost of giving turn i role j."""
        if turns[i] == "-" or j == m:
            return _NEVER
        same = turns[i].lower() == target[j]
        return _NEVER if not same and target[j] == "s" else (0 if same else REROLE) + TRUNCATED * turns[i].isupper()

    for i in range(n - 1, -1, -1):
        for j in range(m, -1, -1):
            if _skew(j - i) + _skew(m - j - n + i) <= limit:
                inserted = INSERT + costs[i][j + 1] if j < m and target[j] != "s" else _NEVER
                costs[i][j] = min(DELETE + costs[i + 1][j], inserted, met(i, j) + costs[i + 1][j + 1])
    if costs[0][0] > limit:
        return None
    audit, i, j = [], 0, 0
    while i < n:
        # In ASCII order: D, I, K, R.
        if costs[i][j] == DELETE + costs[i + 1][j]:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and costs[i][j] == INSERT + costs[i][j + 1]:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return costs[0][0], "".join(audit)


@lru_cache(maxsize=REMEMBERED)
def alignments(turns: str) -> dict[tuple[str, str], tuple[int, str]]:
    """(cost, audit) of a stretch for each role before it and each last role after it.

    A turn is written as its role's initial, in upper case if it is truncated
    and as `-` if it has to go; roles that no conversation has are `x`.
    """
    found: dict[tuple[str, str], tuple[int, str]] = {}
    for before in PLACES:
        # Lengths near the number of turns come first, as they are likely to be cheap.
        for length in sorted(range(2 * len(turns) + 3), key=lambda m: _skew(m - len(turns))):
            for target in _targets(before, length):
                way = before, target[-1:] or before
                best = found.get(way, (DELETE * len(turns) + 2 * INSERT * len(PLACES), "~"))
                found_now = _aligned(turns, target, best[0])
                if found_now and found_now < best:
                    found[way] = found_now
    return found


def cheapest_edits(stretches: list[str]) -> tuple[int, str]:
    """Cost and audit of a conversation given in stretches (see `alignments`)."""
    # From the end on, the least cost after each place; then the least audit from the beginning.
    rest = [{place: cost for place, (cost, _) in _AT_END.items()}]
    for turns in reversed(stretches):
        ways, after = alignments(turns), rest[-1]
        rest.append({p: min((c + after[q] for (b, q), (c, _) in ways.items() if b == p), default=_NEVER) for p in PLACES})
    rest.reverse()
    place, audit = "", []
    for turns, here, after in zip(stretches, rest, rest[1:], strict=False):
        ways = alignments(turns)
        edits, place = min((a, q) for (b, q), (c, a) in ways.items() if b == place and c + after[q] == here[place])
        audit.append(edits)
    return rest[0][""], "".join(audit) + _AT_END[place][1]


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with their digest and faults; null roles and texts are one blank."""
    filled = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    blanks = F.lit(" \t\n\x0b\x0c\r")
    end = F.right(F.btrim("text", blanks), F.lit(1))
    fault = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated")
    marked = filled.withColumns({"digest": F.unhex(F.sha2("text", 256)), "fault": fault})
    # Repeats are counted before they meet, so a text that comes very often is one row for each task.
    repeats = marked.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    later = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    return marked.join(repeats, ["conv_id", "role", "digest"], "left").withColumn("later", later).select("conv_id", "turn", "role", "digest", "fault", "later", "text")


ORDER = ["turn", "role", "digest"]
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


class _Report:
    """What is known of a conversation whose turns come one after another."""

    def __init__(self, conv_id: int):
        self.conv_id, self.faults = conv_id, {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = None
        self.distinct = self.illegal = 0
        self.before: tuple | None = None
        self.stretches: list[list[str]] = []

    def add(self, turn: int | None, role: str, digest: bytes, fault: str | None, later: bool) -> None:
        if fault != "blank" and (later or self.before == (turn, role, digest)):
            fault = "duplicate"
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        self.illegal += self.before is not None and self.before[1][:1] + role[:1] not in ("su", "ua", "au")
        self.before = turn, role, digest
        if not self.stretches or len(self.stretches[-1]) == STRETCH:
            self.stretches.append([])
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        self.stretches[-1].append("-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        cost, audit = cheapest_edits(["".join(s) for s in self.stretches])
        return self.conv_id, gaps, *self.faults.values(), self.illegal, cost, audit


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report = None

    def out(rows: list[tuple]) -> pa.RecordBatch:
        columns = [*zip(*rows, strict=True)] or [[]] * 8
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:7]), pa.array(columns[7], pa.string())], ["conv_id", *_COUNTS, "audit"])

    for batch in batches:
        rows = []
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if report is None or report.conv_id != conv_id:
                if report:
                    rows.append(report.row())
                report = _Report(conv_id)
            report.add(*turn)
        yield out(rows)
    if report:
        yield out([report.row()])


def repaired_turns(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The turns (role, text) that an audit leaves, one after another."""
    before = ""
    for edit in audit:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if before == "u" else "u"]
        yield role, text
        before = role[:1]


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's repaired turns as they come; its audit comes first."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                yield from zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True)

    def out(found: list[tuple]) -> pa.RecordBatch:
        columns = [*zip(*found, strict=True)] or [[], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string())], ["conv_id", "repaired_sha256"])

    source, found = rows(), []
    for conv_id, _, _, audit in source:
        # An audit has exactly one edit for each of the turns that follow it.
        turns, digest, between = ((role, text) for _, _, role, text in source), hashlib.sha256(), b""
        for role, text in repaired_turns(turns, audit):
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        found.append((conv_id, digest.hexdigest()))
        if len(found) == 1000:
            yield out(found)
            found = []
    yield out(found)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of `turns` (conv_id, turn, role, text).

    Turns are in the order of `turn`, null first, ties in that of role and a
    digest of the text. Each turn's first fault counts: blank, duplicate (role
    and text came before) or truncated (no full stop, exclamation or question
    mark ends it). Blank ones and duplicates are always deleted. Null roles
    and texts are one blank; rows without a conv_id are left out, further
    columns ignored, and an empty table gives an empty one.

    Columns: conv_id; gaps (turn numbers missing between the first and last);
    blank, duplicate, truncated; illegal (neighbours that no whole
    conversation has); cost and audit of the cheapest edits (K keep, R give
    another role, D delete, I insert an empty turn; the ASCII-least of equally
    cheap ones); repaired_sha256 (of the repaired turns as `role:text` lines).

    Each conversation's turns pass one by one through one task, as a digest of
    its whole text needs them in order; none is held as a whole.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    ordered = _ordered(turns).checkpoint()
    slim = ordered.select("conv_id", *ORDER, "fault", "later")
    reports = slim.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER).mapInArrow(_reported, f"conv_id long, {', '.join(f'{c} long' for c in _COUNTS)}, audit string").checkpoint()
    audits = reports.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit(b"").alias("digest"), F.col("audit").alias("text"))
    texts = ordered.select("conv_id", F.lit(1).alias("kind"), F.col("turn").cast("long"), "role", "digest", "text")
    lined_up = audits.unionByName(texts).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER).select("conv_id", "kind", "role", "text")
    return reports.join(lined_up.mapInArrow(_digested, "conv_id long, repaired_sha256 string"), "conv_id")
