"""Near-duplicate classes: an exact Jaccard join on word shingles.

Two texts are linked when their sets of distinct five-word shingles have a
Jaccard similarity of at least 80 %. The join never compares all texts. It
filters by prefixes under several global orders of the shingles:

1.  Linked texts share at least 80 % of the shingles of each of them. So if
    all shingles are put in one global order, the first fifth (and one more)
    of both texts' shingles must have one in common. This holds under *every*
    order, so candidates must meet in the prefixes of each of them.
2.  All orders begin with the shingles that only one text has. These can't
    be shared, so a text with more than a fifth of them has no partner and
    leaves early, and the other prefixes become short. Behind them the orders
    go by how common a shingle is, in powers of two, and only then each by its
    own hash. So a passage that very many texts share stands last and hardly
    gets into prefixes.
3.  Texts that meet are first compared with the most central text they meet
    (the one with the fewest shingles of its own). This ties large groups of
    copies together with one comparison per text. Then only candidates in
    *different* groups are left. Those that could be similar by what both
    share with the same central text are all verified.

Shingles and sets are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import bitmap
from logloom.llm.components import connected_components
from logloom.llm.words import mix, shingle_sets
from logloom.session import ensure_checkpoint_dir, source_path

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
ORDERS = (1, 2)
#: Share of all shingle hashes looked at to find the texts without any partner.
FIRST_LOOK = 0.3
#: Texts that have a shingle from which on the orders go by its number of texts.
COMMON = 16
#: Leading shingles kept beside each prefix entry, to report a pair only where it first meets.
LEADING = 4


def _needed(size, percent: int):
    """The least number of shingles of a set that a linked set shares."""
    return -(-size * percent // 100)


def _set_key(shingles: np.ndarray) -> int:
    """One hash for a whole set, which doesn't depend on the order."""
    total = np.add.reduce(mix(shingles + np.uint64(0x2545F4914F6CDD1D)), dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(shingles))]))[0].astype(np.int64))


def with_set_keys(docs: DataFrame, words: int = SHINGLE_WORDS, *kept: str) -> DataFrame:
    """The `kept` columns with n_shingles and node: equal shingle sets have the same node, an empty set has none."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _set_key(s) if len(s) else None) for s in shingle_sets(batch["text"], words)]
            found = [pa.array([n for n, _ in sets], pa.int64()), pa.array([k for _, k in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *found], [*kept, "n_shingles", "node"])

    kinds = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept]
    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(keyed, ", ".join([*kinds, "n_shingles long, node long"]))


def _listed_shingles(docs: DataFrame, words: int, share: float = 1.0, bits: np.ndarray | None = None) -> DataFrame:
    """(shingle, node) for each shingle of each set, of the lowest `share` of all hashes, and of those that a filter lets through."""
    highest = np.uint64(min(int(share * 2**64), 2**64 - 1))
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                sets = list(shingle_sets(batch["text"].slice(first, 1000), words))
                looked_at = [s[: np.searchsorted(s, highest, "right")] for s in sets]
                keys = np.array([_set_key(s) if len(s) else 0 for s in sets], np.int64)
                shingles, nodes = np.concatenate(looked_at), np.repeat(keys, [len(s) for s in looked_at])
                if sent.value is not None:
                    passes = bitmap.passes(sent.value, shingles)
                    shingles, nodes = shingles[passes], nodes[passes]
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(nodes)], ["shingle", "node"])

    return docs.select("text").mapInArrow(exploded, "shingle long, node long")


def _met(shingles: DataFrame) -> DataFrame:
    """(shingle, node, other, n): the lowest and highest set that have a shingle; they are the same if no other set has it."""
    return shingles.groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("other"), F.count("*").alias("n"))


def own_shingles(docs: DataFrame, words: int, share: float = 1.0) -> DataFrame:
    """(node, shingle) for each shingle that occurs in one set alone, of the lowest `share` of all hashes."""
    return _met(_listed_shingles(docs, words, share)).where("node = other").select("node", "shingle")


def _with_rarity(texts: DataFrame, words: int) -> DataFrame:
    """`texts` with the shingles that no other text has (own), and the very common ones with their rank (common)."""
    met = _met(_listed_shingles(texts, words)).where((F.col("node") == F.col("other")) | (F.col("n") >= COMMON)).checkpoint()
    own = met.where("node = other").groupBy("node").agg(F.collect_list("shingle").alias("own"))
    ranked = met.where("node <> other").select("shingle", F.floor(F.log2(F.col("n") / COMMON) + 1).alias("rank"))
    found = _listed_shingles(texts, words, bits=bitmap.build(ranked.select("shingle"))).join(ranked, "shingle")
    common = found.groupBy("node").agg(F.collect_list(F.struct("shingle", "rank")).alias("common"))
    return texts.join(own, "node", "left").join(common, "node", "left")


def _prefixes(texts: DataFrame, order: int, words: int, percent: int) -> DataFrame:
    """(token, node, n, shared, rest, leading): the prefix of each text under one order, its own shingles left out.

    `token` is the shingle's rank in the order, `shared` the number of
    shingles that other texts have too, and `rest` how many of these the
    order has from this one on.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], [], [], []]
            widths = [np.zeros(1, np.int32)]
            for node, own, ranked, shingles in zip(batch["node"].to_pylist(), batch["own"], batch["common"], shingle_sets(batch["text"], words), strict=True):
                own = np.asarray(own.values, np.int64).view(np.uint64) if own.is_valid else shingles[:0]
                common = np.setdiff1d(shingles, own, assume_unique=True)
                ranks = (mix(common ^ np.uint64(order * 0x5851F42D4C957F2D % 2**64)) >> np.uint64(7)).view(np.int64)
                if ranked.is_valid:
                    frequent, rank = (np.asarray(ranked.values.field(k), np.int64) for k in (0, 1))
                    ranks[np.searchsorted(common, frequent.view(np.uint64))] += rank << 57
                ranks = np.sort(ranks)
                prefix = ranks[: max(0, len(common) - _needed(len(shingles), percent) + 1)]
                out[0].append(prefix)
                for column, value in zip(out[1:4], (node, len(shingles), len(common)), strict=True):
                    column.append(np.full(len(prefix), value, np.int64))
                out[4].append(len(common) - np.arange(len(prefix)))
                out[5].append(np.tile(ranks[:LEADING], len(prefix)))
                widths.append(np.full(len(prefix), min(LEADING, len(ranks)), np.int32))
            if out[0]:
                *columns, leading = (pa.array(np.concatenate(c)) for c in out)
                leading = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(widths), dtype=np.int32)), leading)
                yield pa.RecordBatch.from_arrays([*columns, leading], ["token", "node", "n", "shared", "rest", "leading"])

    return texts.select("node", "own", "common", "text").mapInArrow(listed, "token long, node long, n long, shared long, rest long, leading array<long>")


def _may_link(percent: int, overlap: str = "shared"):
    """Whether a pair's sizes allow the similarity (100 * overlap >= percent * union) with no more overlap than in the column."""
    return (100 + percent) * F.least(f"x.{overlap}", f"y.{overlap}") >= percent * (F.col("x.n") + F.col("y.n"))


def _may_link_by_centre(percent: int):
    """Whether a pair may link by what both share with the same third text; true where they have no such text.

    What x and y share is in the third text too, or else in the shared rest of either.
    """

    def most(x: str, y: str):
        return F.col(f"{x}.in_centre") + F.col(f"{y}.shared") - F.col(f"{y}.in_centre")

    possible = (100 + percent) * F.least(most("x", "y"), most("y", "x")) >= percent * (F.col("x.n") + F.col("y.n"))
    return F.coalesce(F.col("x.centre") != F.col("y.centre"), F.lit(True)) | possible


def _first_meeting():
    """Whether the pair meets at no smaller token among the leading ones of both."""
    earliest = F.array_min(F.array_intersect("x.leading", "y.leading"))
    return earliest.isNull() | (earliest >= F.col("x.token"))


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _centre_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Each text with the most central one that it meets at a token."""
    centre = F.min(F.struct((1 - F.col("shared") / F.col("n")).alias("own_share"), "node", "n", "shared"))
    centres = entries.groupBy("token").agg(centre.alias("c"), F.count("*").alias("met")).where("met > 1").select("token", "c.*")
    x, y = centres.alias("x"), entries.alias("y")
    return _pairs(x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.node") != F.col("y.node")) & _may_link(percent)))


def _cross_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """All pairs that meet at a token and are in different groups (column root)."""
    groups = entries.groupBy("token").agg(F.min(F.struct((1 - F.col("shared") / F.col("n")).alias("s"), "node", "root")).alias("c"), F.min("root").alias("lo"), F.max("root").alias("hi"))
    split = groups.where("lo <> hi").select("token", F.col("c.root").alias("main"))
    met = entries.join(split, "token")
    # One side leaves out the central text's group, which may be very large.
    x, y = met.where("root <> main").alias("x"), met.alias("y")
    # Where a pair first meets, all that it shares is still to come.
    once = (F.col("y.root") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))
    on = (F.col("x.token") == F.col("y.token")) & (F.col("x.root") != F.col("y.root")) & once & _may_link(percent, "rest") & _may_link_by_centre(percent) & _first_meeting()
    return _pairs(x.join(y, on))


def _measured(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs with the number of shingles they share, and whether that makes them similar enough."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlaps, linked = [], []
            for s, t in zip(shingle_sets(batch["text_a"], words), shingle_sets(batch["text_b"], words), strict=True):
                overlaps.append(len(np.intersect1d(s, t, assume_unique=True)))
                linked.append(100 * overlaps[-1] >= percent * (len(s) + len(t) - overlaps[-1]))
            columns = [batch["a"], batch["b"], pa.array(overlaps, pa.int64()), pa.array(linked, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "overlap", "linked"])

    sides = (texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    joined = reduce(lambda found, side: found.join(side, side.columns[0]), sides, pairs)
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(measured, "a long, b long, overlap long, linked boolean")


def _nearest_centres(measured: DataFrame) -> DataFrame:
    """For each text the one it was found to share most with: (node, centre, in_centre)."""
    both = measured.select(F.col("a").alias("node"), F.col("b").alias("centre"), "overlap").unionByName(
        measured.select(F.col("b").alias("node"), F.col("a").alias("centre"), "overlap")
    )
    nearest = both.groupBy("node").agg(F.max(F.struct("overlap", "centre")).alias("c"))
    return nearest.select("node", "c.centre", F.col("c.overlap").alias("in_centre"))


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the rows with one of the ids; a filter of fixed size spares most others the shuffle."""
    hashed = F.xxhash64("doc_id").alias("h")
    bits = docs.sparkSession.sparkContext.broadcast(bitmap.build(ids.select(hashed)))

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["h"].to_numpy(zero_copy_only=False).view(np.uint64)
            yield batch.filter(pa.array(bitmap.passes(bits.value, hashes))).select(["doc_id", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", hashed).mapInArrow(filtered, f"doc_id {kind}, text string").join(ids, "doc_id", "left_semi")


def similarity_links(docs: DataFrame, keyed: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Links (a, b) between nodes of `keyed` that connect exactly the texts which chains of similar pairs connect."""

    def may_have_partner(own_count):
        return own_count <= F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)

    own = own_shingles(docs, words, FIRST_LOOK).groupBy("node").agg(F.count("*").alias("own"))
    sets = keyed.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))
    first = sets.join(own, "node", "left").where(may_have_partner(F.coalesce("own", F.lit(0)))).select("doc_id").checkpoint()
    texts = with_set_keys(_with_ids(docs, first), words, "text").checkpoint()
    texts = _with_rarity(texts, words).where(may_have_partner(F.coalesce(F.size("own"), F.lit(0)))).checkpoint()

    entries = [_prefixes(texts, order, words, percent) for order in ORDERS]
    central = reduce(DataFrame.intersect, [_centre_pairs(e, percent) for e in entries])
    measured = _measured(central, texts, words, percent).checkpoint()
    links = measured.where("linked").select("a", "b")
    groups, centres = connected_components(links), _nearest_centres(measured)
    grouped = [e.join(groups, "node", "left").join(centres, "node", "left").withColumn("root", F.coalesce("root", "node")) for e in entries]
    crossing = reduce(DataFrame.intersect, [_cross_pairs(e, percent) for e in grouped])
    return links.unionByName(_measured(crossing, texts, words, percent).where("linked").select("a", "b"))


def near_duplicate_classes(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_shingles and component_id.

    component_id is the smallest doc_id that similar pairs lead to, the row's
    own included. Words are runs of anything but ASCII white space, with A-Z
    lower-cased. A text of fewer than `words` words is one shingle. A text
    without words, or null, has no shingles and is linked with nothing. Rows
    without a doc_id keep a null component_id unless a copy has an id, and
    lead to no other text. Repeated rows stay, in the same class. Other
    columns are left out; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = with_set_keys(docs, words, "doc_id").checkpoint()
    groups = connected_components(similarity_links(docs, keyed, words, percent))
    # Exact copies are one row here, and classes are named before the documents come in.
    sets = keyed.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("lowest"))
    rooted = sets.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")).checkpoint()
    smallest = rooted.groupBy("root").agg(F.min("lowest").alias("smallest")).checkpoint()
    named = rooted.join(smallest, "root").select("node", "smallest").checkpoint()
    return keyed.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole documents table."""
    return near_duplicate_classes(spark.read.parquet(source_path(data_dir, "documents")))
