"""Order MinHash fingerprints: likeness that reflects edit distance.

A text's k-mers are numbered by occurrence, so that repeats count. Each of a
fixed number of slots ranks all numbered k-mers in an order of its own, puts
the first few back in text order, and hashes the tuple. In that order the
k-mers that one common hash deals to the slot come first, so only slots that
get too few, as in short texts, have to look at the others.
Two texts agree in a slot only if they share those k-mers *and* have them in
the same order, so moved passages lower the likeness as edits do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.words import mix, window_hashes

KMER = 8
SLOTS = 64
#: K-mers in a tuple.
CHOSEN = 2
#: Hex digits for each slot; those of an empty text are dashes.
DIGITS = 4


def _numbered(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each k-mer with the number of equal ones before it, and the k-mer's place."""
    low = np.uint64(len(kmers).bit_length())
    # Sorting hash and place in one number is much faster than a stable sort of the places.
    packed = np.sort(kmers >> low << low | np.arange(len(kmers), dtype=np.uint64))
    equal, at = packed >> low, np.arange(len(kmers))
    new = np.ones(len(kmers), bool)
    np.not_equal(equal[1:], equal[:-1], out=new[1:])
    number = (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)
    places = packed & ((np.uint64(1) << low) - np.uint64(1))
    return mix(kmers[places] ^ number * np.uint64(0xA24BAED4963EE407)), places.astype(np.int64)


def fingerprint_text(text: str) -> str:
    """The fingerprint; a text shorter than a k-mer is one k-mer as a whole, an empty one has only dashes."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(points):
        return "-" * DIGITS * SLOTS
    kmers = window_hashes(points, min(KMER, len(points)))
    ranks, at = _numbered(kmers)
    # The top bits are the slot, so sorting the hashes sorts within all slots at once.
    bits = np.uint64(64 - (SLOTS - 1).bit_length())
    # Nearly always the smallest hashes of all slots are among a small part, which is then all that's sorted.
    some = _smallest(ranks, bits, len(ranks))
    order = some[np.argsort(ranks[some])]
    slots = (ranks[order] >> bits).astype(np.int64)
    firsts = np.searchsorted(slots, np.arange(SLOTS + 1))
    chosen = firsts[:-1, None] + np.arange(CHOSEN)
    there = chosen < firsts[1:, None]
    places = np.where(there, at[order[np.minimum(chosen, len(order) - 1)]], len(kmers))
    if len(short := np.flatnonzero(~there[:, -1])):
        first = _first_of_all(ranks, bits, short)
        places[short, : first.shape[1]] = at[first]
    # In text order, with missing places last.
    places = np.sort(places, 1)
    values = np.where(places < len(kmers), kmers[np.minimum(places, len(kmers) - 1)], np.uint64(0))
    total = np.zeros(SLOTS, np.uint64)
    for k in range(CHOSEN):
        total = mix(total * np.uint64(3) + values[:, k])
    return (total >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()


def _first_of_all(ranks: np.ndarray, bits: np.uint64, slots: np.ndarray) -> np.ndarray:
    """For each of these slots the first hashes in its order: those dealt to it, then all others by a hash of the slot's own."""
    slots = slots.astype(np.uint64)[:, None]
    others = mix(ranks ^ mix(slots + np.uint64(1))) >> np.uint64(1) | np.uint64(1 << 63)
    own = ranks & ((np.uint64(1) << bits) - np.uint64(1))
    return np.argsort(np.where(ranks >> bits == slots, own, others), 1)[:, :CHOSEN]


def _smallest(ranks: np.ndarray, bits: np.uint64, count: int) -> np.ndarray:
    """Places of hashes that are low within their slot: enough for each slot, or else all."""
    if count > 12 * SLOTS * CHOSEN:
        within = ranks & ((np.uint64(1) << bits) - np.uint64(1))
        some = np.flatnonzero(within < np.uint64(int(6 * SLOTS * CHOSEN / count * 2 ** int(bits))))
        if np.bincount((ranks[some] >> bits).astype(np.int64), minlength=SLOTS).min() >= CHOSEN:
            return some
    return np.arange(count)


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text as a string; null counts as empty. Equal texts have equal ones."""

    @F.arrow_udf("string")
    def computed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(text.as_py() or "") for text in texts], pa.string())

    return computed(text)


def alike(a: str | None, b: str | None) -> float | None:
    """The share of slots that two fingerprints agree in, of those that either has; 1 for two empty ones, None with None."""
    if a is None or b is None:
        return None
    s, t = (np.frombuffer(mark.encode(), f"S{DIGITS}") for mark in (a, b))
    filled = (s != b"-" * DIGITS) | (t != b"-" * DIGITS)
    return float((s == t)[filled].mean()) if filled.any() else 1.0


def likeness(a: Column, b: Column) -> Column:
    """What `alike` says of two fingerprint columns, null with null."""

    @F.arrow_udf("double")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([alike(x.as_py(), y.as_py()) for x, y in zip(left, right, strict=True)], pa.float64())

    return compared(a, b)


#: Runs of consecutive documents for each shuffle partition.
RUNS = 4
#: Texts of a batch that are unpacked at once.
_SLICE = 64
_FIRST = -(1 << 63)


def _in_runs(docs: DataFrame) -> DataFrame:
    """(run, last, place, doc_id, text): runs of consecutive documents, each with the next run's first one behind it."""
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(_FIRST)).cast("long").alias("place"))
    count = RUNS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted({int(b) for b in placed.approxQuantile("place", [i / count for i in range(count)], 0.2 / count)})

    def run(starts: list[int]) -> Column:
        begun = F.filter(F.array(*[F.lit(s).cast("long") for s in starts]), lambda start: start <= F.col("place"))
        return F.greatest(F.size(begun) - 1, F.lit(0))

    # The bounds are about right; the runs' real first documents are one row for each.
    starts = sorted(r["first"] for r in placed.select(run(bounds).alias("run"), "place").groupBy("run").agg(F.min("place").alias("first")).collect())
    own = F.struct(run(starts).alias("run"), F.lit(0).alias("last"))
    before = F.struct(F.pmod(run(starts) - 1, F.lit(max(1, len(starts)))).alias("run"), F.lit(1).alias("last"))
    opens = F.col("place").isin(starts)
    dealt = placed.select(F.explode(F.when(opens, F.array(own, before)).otherwise(F.array(own))).alias("to"), "place", "doc_id", "text")
    return dealt.select("to.run", "to.last", "place", "doc_id", "text").repartition("run").sortWithinPartitions("run", "last", "place", "text")


def compare_with_edits(docs: DataFrame, edit: Callable[[str, str], str]) -> DataFrame:
    """How fingerprints follow an edit: each text of `docs` (doc_id, text) against its edited text and against the next text.

    `edit` makes the edited text from a text and the next one, in ascending
    order of doc_id (null first, ties by text); the first text follows the
    last. All is computed in one pass, in which a task holds few texts at a
    time. Null texts are empty, repeated rows stay, further columns are left
    out, and an empty table gives an empty one.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: tuple | None = None
        for batch in (b.slice(at, _SLICE) for b in batches for at in range(0, len(b), _SLICE)):
            rows = []
            for run, last, _, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                mark = fingerprint_text(text)
                if before and before[0] == run:
                    _, own_id, own, own_mark = before
                    edited = edit(own, text)
                    edited_mark = fingerprint_text(edited)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    rows.append((own_id, len(own), digest, own_mark, edited_mark, alike(own_mark, edited_mark), alike(own_mark, mark)))
                before = None if last else (run, doc_id, text, mark)
            columns = [*zip(*rows, strict=True)] or [[]] * 7
            kinds = [batch["doc_id"].type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds)], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    doc_id = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    return _in_runs(docs).mapInArrow(compared, f"{doc_id}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
