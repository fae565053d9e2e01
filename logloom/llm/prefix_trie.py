"""The prefix trie of conversations that begin with turns of others.

A conversation may be kept as a fork: it begins with some turns of a base
conversation and goes on with its own turns from there. The rebuilt texts are
never written out. A prefix is known by a hash product of its turns, and the
product of a base's head and of an own suffix gives that of both in a row:

    H(head + suffix) = H(head) * B^len(suffix) + H(suffix)

All prefixes with one product are one node. Their equality is then verified
turn by turn: each keeps a reference to the stored turn that it ends with, and
what these references lead to must be the same text under the same parent. If
it ever isn't, the trie is built anew with another hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.running import PRIME, joined, running

#: Bases of the two products that together make a fingerprint.
BASES = (0x1B873593CC9E2D51 % PRIME, 0x0E6546B64F3A1C77 % PRIME)
NODE = ["depth", "f0", "f1"]
#: Conversation ids that are written out as one piece of text before they are hashed.
PIECE_IDS = 1 << 15
_EMPTY = hashlib.sha256(b"").hexdigest()


def stored_turns(turns: DataFrame, seed: int) -> DataFrame:
    """Each turn with its position and the products f0, f1 of its conversation up to it; null roles and texts are empty."""
    filled = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    hashes = [F.pmod(F.xxhash64(F.lit(2 * seed + k), "role", "text"), F.lit(PRIME)) for k in (0, 1)]
    hashed = filled.withColumns({f"{name}{k}": hashes[k] for name in ("h", "f") for k in (0, 1)})
    return running(hashed, "conv_id", [F.col("turn"), F.col("role"), F.col("text")], {"f0": BASES[0], "f1": BASES[1]})


def prefixes(stored: DataFrame, forks: DataFrame) -> DataFrame:
    """A row for each prefix of each rebuilt conversation: its node, the parent's products p0 and p1, and the stored turn it ends with."""
    slim = stored.select("conv_id", "position", "h0", "h1", "f0", "f1", F.char_length("text").alias("chars"))
    base = slim.select(F.col("conv_id").alias("base_id"), F.col("position").alias("depth"), *slim.columns[2:])
    heads = forks.join(base, "base_id").where("depth <= shared")
    ends = heads.groupBy("conv_id").agg(F.max(F.struct("depth", "f0", "f1")).alias("head"))
    cut = slim.join(forks, "conv_id").where("position = shared").select("conv_id", F.struct("f0", "f1").alias("left_out"))
    own = slim.join(forks.join(ends, "conv_id", "left").join(cut, "conv_id", "left"), "conv_id").where("position > shared")

    def spliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inverse = [pow(b, -1, PRIME) for b in BASES]
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                head, left_out, length = row["head"] or {}, row["left_out"] or {}, row["position"] - row["shared"]
                found = []
                for k, b in enumerate(BASES):
                    # The own product without the turns left out, behind the head.
                    f = joined(head.get(f"f{k}", 0) - left_out.get(f"f{k}", 0), row[f"f{k}"], b, length)
                    found += [f, (f - row[f"h{k}"]) * inverse[k] % PRIME]
                rows.append((row["conv_id"], head.get("depth", 0) + length, found[0], found[2], found[1], found[3], row["ref_id"], row["position"], row["chars"]))
            columns = [*zip(*rows, strict=True)] or [[]] * 9
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], PREFIX)

    kind = ", ".join(f"{c} long" for c in PREFIX)
    none = F.lit(None).cast("struct<depth: long, f0: long, f1: long>")
    of_head = heads.select("conv_id", F.col("depth").alias("position"), F.lit(0).cast("long").alias("shared"), "h0", "h1", "f0", "f1", "chars", none.alias("head"), none.alias("left_out"), F.col("base_id").alias("ref_id"))
    own = own.select("conv_id", "position", "shared", "h0", "h1", "f0", "f1", "chars", "head", F.struct(F.lit(0).cast("long").alias("depth"), "left_out.f0", "left_out.f1").alias("left_out"), F.col("conv_id").alias("ref_id"))
    own = own.withColumn("left_out", F.when(F.col("left_out.f0").isNotNull(), F.col("left_out")))
    roots = forks.select("conv_id", *[F.lit(v).cast("long").alias(c) for c, v in zip(PREFIX[1:], [0, 0, 0, None, None, None, None, 0], strict=True)])
    return of_head.unionByName(own).mapInArrow(spliced, kind).unionByName(roots)


PREFIX = ["conv_id", "depth", "f0", "f1", "p0", "p1", "ref_id", "ref_position", "chars"]


def _differing(paths: DataFrame, stored: DataFrame) -> DataFrame:
    """Nodes whose prefixes aren't all equal, judged by the texts of the stored turns that they end with."""
    refs = paths.where("depth > 0").groupBy(*NODE, "p0", "p1", "ref_id", "ref_position").agg(F.lit(1).alias("one"))
    shared = refs.groupBy(*NODE).agg(F.count("*").alias("refs")).where("refs > 1").select(*NODE)
    texts = stored.select(F.col("conv_id").alias("ref_id"), F.col("position").alias("ref_position"), "role", "text")
    content = F.struct("p0", "p1", "role", "text")
    ends = refs.join(shared, NODE, "left_semi").join(texts, ["ref_id", "ref_position"])
    return ends.groupBy(*NODE).agg(F.min(content).alias("least"), F.max(content).alias("most")).where("least <> most")


def _hashed_ends(paths: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ids that end there, in ascending order and joined by commas.

    The ids are first written out side by side. Each node's few long pieces
    are then hashed one after another, and never held together.
    """
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("end.*", "conv_id")
    node = "depth long, f0 long, f1 long"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            held: list[int] = []
            for *key, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (rows[-1][:3] != tuple(key) or len(held) >= PIECE_IDS):
                    rows[-1] += (",".join(map(str, held)),)
                    held = []
                if not held:
                    rows.append((*key, conv_id))
                held.append(conv_id)
            if held:
                rows[-1] += (",".join(map(str, held)),)
            columns = [*zip(*rows, strict=True)] or [[]] * 5
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.string())], [*NODE, "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None

        def out(rows: list[tuple]) -> pa.RecordBatch:
            columns = [*zip(*rows, strict=True)] or [[]] * 4
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())], [*NODE, "ends_sha256"])

        for batch in batches:
            rows = []
            for *key, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key == current:
                    digest.update(b"," + ids.encode())
                    continue
                if current:
                    rows.append((*current, digest.hexdigest()))
                current, digest = key, hashlib.sha256(ids.encode())
            yield out(rows)
        if current:
            yield out([(*current, digest.hexdigest())])

    written = last.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInArrow(pieces, f"{node}, first long, ids string")
    return written.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(hashed, f"{node}, ends_sha256 string")


def _subtree_sums(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each node the leaves in its subtree and the characters saved there.

    Every node belongs to its smallest conversation, whose own nodes are the
    end of its path. So a node's subtree is what its owner has from there on,
    and all that the other conversations through it own.
    """
    owned = nodes.select("conv_id", *NODE, F.when(F.col("n_children") == 0, 1).otherwise(0).alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    sums = running(owned, "conv_id", [F.desc("depth")], {"n_leaves": 1, "saved_tokens": 1})
    totals = sums.groupBy("conv_id").agg(F.min("depth").alias("own_depth"), F.max("n_leaves").alias("n_leaves"), F.max("saved_tokens").alias("saved_tokens")).checkpoint()
    others = paths.select("conv_id", *NODE).join(totals, "conv_id").where("depth < own_depth").select(*NODE, "n_leaves", "saved_tokens")
    both = sums.select(*NODE, "n_leaves", "saved_tokens").unionByName(others)
    return both.groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row for each distinct sequence of leading turns (role, text) of the rebuilt conversations.

    `turns` has conv_id, turn, role and text. `forks` has one row for each
    conversation: conv_id, base_id, and shared, the number of first turns
    taken from the base instead of its own (all if the base has fewer, none
    if it is absent). Turns are in the order of `turn`, null first, and ties
    in that of role and text. A null role or text is empty; rows without a
    conv_id are left out, and repeated rows are turns of their own. Further
    columns don't matter. An empty `forks` gives an empty trie.

    Columns: conv_id (the smallest of the conversations that begin so),
    depth, parent_conv_id (null for the root, which all conversations are
    in), n_convs, n_children, n_leaves (of the subtree), saved_tokens (the
    code points of the last texts in the subtree that needn't be stored
    again), and ends_sha256 (of the ids that end here, comma-joined).
    """
    forks = forks.where("conv_id IS NOT NULL").select("conv_id", "base_id", F.col("shared").cast("long").alias("shared")).dropDuplicates(["conv_id"])
    seed = 0
    while True:
        stored = stored_turns(turns, seed).checkpoint()
        paths = prefixes(stored, forks).checkpoint()
        if _differing(paths, stored).isEmpty():
            break
        seed += 1
    nodes = paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("p0", "p1", "chars")]).checkpoint()
    parent = [(F.col("depth") - 1).alias("depth"), F.col("p0").alias("f0"), F.col("p1").alias("f1")]
    children = nodes.where("depth > 0").select(*parent).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("f0").alias("p0"), F.col("f1").alias("p1"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(above, ["depth", "p0", "p1"], "left").join(_subtree_sums(paths, nodes), NODE).join(_hashed_ends(paths), NODE, "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return found.select(*columns, F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256"))
