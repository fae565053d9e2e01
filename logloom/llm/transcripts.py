"""Chat transcripts to canonical turns, with a hidden Markov model over lines.

The hidden state of a line is who speaks and whether a turn begins there. What
is seen of a line is its speaker marker (`User:`, `<|assistant|>`, `### Bot`)
and some features of its shape. The model is learned by counting over lines
whose roles are known. The Viterbi path through a transcript then gives every
line its role, also where a marker is missing, unknown, or part of the text.

A transcript of any length can be stored in stretches. Each stretch tells the
best path between any two states at its ends, from which follow the states at
all ends on the best path through the whole. Every stretch is then decoded
between its own.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A marker is one or two words at the start of a line, in brackets or before a colon.
_MARKER = re.compile(
    r"\s*(?:<\|(?:im_start\|>)?\s*(?P<tag>\w{1,20})(?:\|>)?|\[(?P<square>\w{1,20})\]:?|#{2,3}\s*(?P<hash>\w{1,20})\s*:?(?=\s|$)"
    r"|\*\*(?P<bold>\w{1,20}):?\*\*:?|(?P<plain>\w{1,20}(?:\x20\w{1,20})?)\x20?:(?=\s|$))\x20?"
)
#: Marker words are hashed to so many values, so that any speaker's name can be learned.
MARKERS = 1024
_SHAPES = 24
#: Counts added to all that can be seen, for what training has not shown.
SMOOTHING = 0.1
#: Written around each turn. Texts that hold these strings get a blank put into them.
OPEN, CLOSE = "<|{role}|>\n", "<|end|>\n"
TURNS = "array<struct<role: string, text: string>>"
#: States of a stretch's first and last line, and how it joins its neighbours.
ENDS = "struct<first: int, last: int, after_blank: boolean, goes_on: boolean, gone_on: boolean>"


def split_marker(line: str) -> tuple[int, str]:
    """The hashed marker of a line, 0 for none, and the line without it."""
    found = _MARKER.match(line)
    if not found:
        return 0, line
    style, word = next((k, v) for k, v in found.groupdict().items() if v is not None)
    return 1 + zlib.crc32(f"{style == 'plain'}:{word.lower()}".encode()) % (MARKERS - 1), line[found.end() :]


def line_features(line: str, after_blank: bool) -> tuple[int, int]:
    """(marker, shape): shape joins length, question mark, and whether a blank line came before."""
    marker, rest = split_marker(line)
    length = 0 if not rest.strip() else 1 + min(4, len(rest).bit_length() // 2)
    return marker, length * 4 + 2 * rest.rstrip().endswith("?") + after_blank


def _seen(text: str, after_blank: bool = False) -> list[tuple[int, int]]:
    lines = text.split("\n")
    return [line_features(line, not lines[i - 1].strip() if i else after_blank) for i, line in enumerate(lines)]


@dataclass(frozen=True)
class TurnModel:
    """Log chances; state 2r opens a turn of role r, state 2r + 1 goes on with it."""

    roles: list[str]
    starts: np.ndarray
    steps: np.ndarray
    markers: np.ndarray
    shapes: np.ndarray

    def chances(self, seen: list[tuple[int, int]]) -> np.ndarray:
        """Log chance of what is seen of each line, by state."""
        marker, shape = np.array(seen).T
        return self.markers[:, marker].T + self.shapes[:, shape].T


def learn_turns(turns: DataFrame) -> TurnModel:
    """Count over labelled turns: previous_role (null for a first turn), role, and text as it stands in a transcript.

    Rows without a role or text are left out. The counts of all rows are
    added up in Spark; what comes back doesn't grow with them.
    """
    turns = turns.where("role IS NOT NULL AND text IS NOT NULL").select("previous_role", "role", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple, int] = {}
            for before, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                features = _seen(text)
                found = [("step", before, role, 0), ("stay", None, role, len(features) - 1)]
                for kind, i in (("marker", 0), ("shape", 1)):
                    found += [(kind, "open" if at == 0 else "more", role, f[i]) for at, f in enumerate(features)]
                for key in found:
                    # Lines that go on are counted by their number.
                    key, amount = ((*key[:3], 0), key[3]) if key[0] == "stay" else (key, 1)
                    seen[key] = seen.get(key, 0) + amount
            columns = [*zip(*seen, strict=True)] if seen else [[], [], [], []]
            kinds = [pa.string(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds), pa.array([*seen.values()], pa.int64())], ["kind", "context", "role", "value", "n"])

    counts = turns.mapInArrow(counted, "kind string, context string, role string, value long, n long")
    rows = counts.groupBy("kind", "context", "role", "value").agg(F.sum("n").alias("n")).collect()
    roles = sorted({r["role"] for r in rows})
    states = 2 * len(roles)
    starts, steps = np.full(states, SMOOTHING), np.full((states, states), SMOOTHING)
    markers, shapes = np.full((states, MARKERS), SMOOTHING / 10), np.full((states, _SHAPES), SMOOTHING)
    for kind, context, role, value, n in rows:
        state = 2 * roles.index(role)
        if kind == "step" and context is None:
            starts[state] += n
        elif kind == "step" and context in roles:
            before = 2 * roles.index(context)
            steps[before : before + 2, state] += n
        elif kind == "stay":
            steps[state : state + 2, state + 1] += n
        elif kind in ("marker", "shape"):
            (markers if kind == "marker" else shapes)[state + (context == "more"), value] += n
    # A turn is only gone on with by its own role, and none begins in the middle.
    for state in range(1, states, 2):
        starts[state] = 1e-12
        steps[[s for s in range(states) if s // 2 != state // 2], state] = 1e-12
    return TurnModel(roles, *(np.log(a / a.sum(-1, keepdims=True)) for a in (starts, steps, markers, shapes)))


def stretch_paths(text: str, model: TurnModel) -> dict:
    """What joining stretches needs of one: the best paths from each state of its first line to each of its last.

    What is seen of the first line depends on the line before it, so its
    chances stand apart: first without, then with a blank line before.
    """
    chances = model.chances(_seen(text))
    best = np.where(np.eye(len(model.starts), dtype=bool), 0.0, -np.inf)
    for line in chances[1:]:
        best = (best[:, :, None] + model.steps).max(1) + line
    first = [model.chances(_seen(text.split("\n", 1)[0], blank))[0] for blank in (False, True)]
    return {"paths": best.ravel().tolist(), "firsts": np.concatenate(first).tolist(), "ends_blank": not text.rpartition("\n")[2].strip(), "blank": not text.strip()}


def join_stretches(stretches: list[dict], model: TurnModel) -> list[dict]:
    """The states at both ends of each stretch on the best path through all, given in order; none if all are blank."""
    if all(s["blank"] for s in stretches) or not model.roles:
        return []
    states, before, ways = len(model.starts), model.starts, []
    blanks = [False, *(s["ends_blank"] for s in stretches[:-1])]
    for number, (stretch, blank) in enumerate(zip(stretches, blanks, strict=True)):
        into = before[None, :] if not number else before[:, None] + model.steps
        paths = (into.max(0) + np.reshape(stretch["firsts"], (2, states))[int(blank)])[:, None] + np.reshape(stretch["paths"], (states, states))
        # For each last state the best first one, and for each first state the best last one of the stretch before.
        ways.append((paths.argmax(0).astype(np.int16), into.argmax(0).astype(np.int16)))
        before = paths.max(0)
    last, found, gone_on = int(before.argmax()), [], False
    for number in range(len(stretches) - 1, -1, -1):
        first = int(ways[number][0][last])
        goes_on = number > 0 and first % 2 == 1
        found.append({"first": first, "last": last, "after_blank": blanks[number], "goes_on": goes_on, "gone_on": gone_on})
        last, gone_on = int(ways[number][1][first]), goes_on
    return found[::-1]


def decode_turns(text: str, model: TurnModel, ends: dict | None = None) -> list[dict]:
    """The turns of a transcript by its most likely path; time and memory grow with its lines.

    `ends`, from `join_stretches`, is for a stretch of a longer transcript. Its
    first turn may go on with the last one of the stretch before.
    """
    if not model.roles or not (ends or text.strip()):
        return []
    chances = model.chances(_seen(text, bool(ends and ends["after_blank"])))
    starts = np.where(np.arange(len(model.starts)) == ends["first"], 0.0, -np.inf) if ends else model.starts
    best, back = starts + chances[0], np.zeros(chances.shape, np.int16)
    for i in range(1, len(chances)):
        ways = best[:, None] + model.steps
        back[i] = ways.argmax(0)
        best = ways.max(0) + chances[i]
    state, path = ends["last"] if ends else int(best.argmax()), []
    for i in range(len(chances) - 1, -1, -1):
        path.append(state)
        state = int(back[i, state])
    turns: list[tuple[str, list[str]]] = []
    for state, line in zip(reversed(path), text.split("\n"), strict=True):
        if state % 2 == 0 or not turns:
            turns.append((model.roles[state // 2], [split_marker(line)[1]]))
        else:
            turns[-1][1].append(line)
    texts = ["\n".join(lines) for _, lines in turns]
    # Blank lines are cut off where a turn begins or ends, not between two stretches of it.
    texts = [t if ends and ends["goes_on"] and i == 0 else t.lstrip() for i, t in enumerate(texts)]
    texts = [t if ends and ends["gone_on"] and i == len(texts) - 1 else t.rstrip() for i, t in enumerate(texts)]
    return [{"role": role, "text": text} for (role, _), text in zip(turns, texts, strict=True)]


def parse_turns(text: Column, model: TurnModel, ends: Column | None = None) -> Column:
    """The turns (role, text) of each whole transcript, or stretch with its `ends`; none for null, empty or blank transcripts."""

    @F.arrow_udf(TURNS)
    def parsed(texts: pa.Array, ends: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([decode_turns(text.as_py() or "", model, end.as_py()) for text, end in zip(texts, ends, strict=True)], kind)

    return parsed(text, F.lit(None).cast(ENDS) if ends is None else ends)


def parse_stretches(stretches: DataFrame, model: TurnModel, transcript: str = "conv_id", place: str = "part", text: str = "text") -> DataFrame:
    """`stretches` with their turns, goes_on and gone_on, as if each transcript had been decoded as a whole.

    A stretch is a run of whole lines, and `place` orders those of a transcript;
    no two may share a place. goes_on tells that the first turn goes on with
    the last one of the stretch before, gone_on that the last turn does in the
    next. Null ids are one transcript. Columns with the three names are
    replaced. Only a few numbers for each stretch meet in one task.
    """
    several = stretches.groupBy(F.col(transcript).alias("_transcript")).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    long = stretches.select(F.col(transcript).alias("_id"), F.col(place).alias("_place"), F.col(text).alias("_text"))
    long = long.join(several, F.col("_id").eqNullSafe(F.col("_transcript")), "left_semi")
    kinds = {f.name: f.dataType.simpleString() for f in long.schema}
    summary = pa.struct([("paths", pa.list_(pa.float64())), ("firsts", pa.list_(pa.float64())), ("ends_blank", pa.bool_()), ("blank", pa.bool_())])
    states = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("after_blank", pa.bool_()), ("goes_on", pa.bool_()), ("gone_on", pa.bool_())])

    @F.arrow_udf("struct<paths: array<double>, firsts: array<double>, ends_blank: boolean, blank: boolean>")
    def summed(texts: pa.Array) -> pa.Array:
        return pa.array([stretch_paths(t.as_py() or "", model) for t in texts], summary)

    def joined(group: pa.Table) -> pa.Table:
        group = group.sort_by("_place")
        found = join_stretches(group["_summary"].to_pylist(), model)
        return group.slice(0, len(found)).select(["_id", "_place"]).append_column("_ends", pa.array(found, states))

    schema = f"_id {kinds['_id']}, _place {kinds['_place']}, _ends {ENDS}"
    ends = long.select("_id", "_place", summed(F.col("_text")).alias("_summary")).groupBy("_id").applyInArrow(joined, schema)
    same = F.col(transcript).eqNullSafe(F.col("_id")) & F.col(place).eqNullSafe(F.col("_place"))
    known = stretches.join(ends, same, "left").drop("_id", "_place")
    flags = {c: F.coalesce(F.col("_ends")[c], F.lit(False)) for c in ("goes_on", "gone_on")}
    return known.withColumns({"turns": parse_turns(F.col(text), model, F.col("_ends")), **flags}).drop("_ends")


def render_turns(turns: Column, goes_on: Column | None = None, gone_on: Column | None = None) -> Column:
    """Canonical text of an array of turns; empty for none.

    With the flags of `parse_stretches`, the texts of a transcript's stretches
    put together are that of the whole.
    """

    def rendered(turn: Column) -> Column:
        safe = F.replace(turn["text"], F.lit("<|"), F.lit("< |"))
        return F.concat(F.lit(OPEN.split("{role}")[0]), turn["role"], F.lit(OPEN.split("{role}")[1]), safe, F.lit("\n" + CLOSE))

    chat = F.array_join(F.transform(turns, rendered), "")
    if goes_on is not None:
        opened = F.char_length(F.try_element_at(turns, F.lit(1))["role"]) + len(OPEN.replace("{role}", ""))
        chat = F.when(goes_on, F.substr(chat, opened + 1)).otherwise(chat)
    return chat if gone_on is None else F.when(gone_on, F.substr(chat, F.lit(1), F.char_length(chat) - len(CLOSE))).otherwise(chat)
