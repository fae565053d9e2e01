"""Byte-level BPE over whole text columns with the tokenizers library.

The library takes the bytes of a text as printable characters, one for each
byte value. Texts are first cut where the split pattern breaks for certain,
and each distinct piece of an Arrow batch is encoded once. The ids are those
of encoding each text in one go.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from logloom.llm.words import text_blocks
from logloom.session import source_path

#: What rank files split texts by before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
#: ASCII white space, and every byte that other white space may have in it.
_MAYBE_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3, *range(0x80, 0xC0)])


#: Bytes of text encoded in one go; a longer single text is still taken whole.
ENCODED_BYTES = 1 << 21


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable and not blank, else the next free one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file with one base64-coded byte string and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _merges(ranks: dict[bytes, int]) -> Iterator[tuple[bytes, bytes]]:
    """For each token of several bytes, in order of rank, the two tokens whose merge makes it."""
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], rank))
            if ranks.get(parts[best] + parts[best + 1], rank) >= rank:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        if len(parts) == 2:
            yield parts[0], parts[1]


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """A byte-level tokenizer from a rank file (`.tiktoken`) or the library's own JSON file.

    Strings of special tokens in a text are ordinary text.
    """
    if not path.endswith(".tiktoken"):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        return tokenizer
    ranks, characters = read_ranks(path), byte_characters()

    def spelled(token: bytes) -> str:
        return "".join(characters[b] for b in token)

    merges = [(spelled(a), spelled(b)) for a, b in _merges(ranks)]
    tokenizer = Tokenizer(models.BPE({spelled(t): r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer


@lru_cache(maxsize=4)
def token_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, and where those of each id begin (one more entry at the end)."""
    codes = {character: b for b, character in enumerate(byte_characters())}
    vocabulary = load_tokenizer(path).get_vocab(with_added_tokens=True)
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, index in vocabulary.items():
        tokens[index] = bytes(codes[c] for c in token) if all(c in codes for c in token) else token.encode()
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def _gathered(values: np.ndarray, begins: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs values[begins[w]:begins[w + 1]] for each w of `which` in a row, and where each begins."""
    sizes = (begins[1:] - begins[:-1])[which]
    ends = np.r_[0, np.cumsum(sizes)]
    return values[np.repeat(begins[:-1][which] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def _sure_breaks(data: np.ndarray) -> np.ndarray:
    """Where the split pattern begins a new part whatever stands around, judged by ASCII bytes alone."""
    letter, blank = _LETTER[data], _MAYBE_SPACE[data]
    ascii_other = (data < 0x80) & ~letter
    breaks = np.zeros(len(data), bool)
    # Before a space that a word or sign follows, and between a letter and what is none.
    breaks[:-1] = (data[:-1] == 0x20) & ~blank[1:]
    breaks[1:] |= letter[:-1] & ascii_other[1:]
    # Before a letter after a sign (an apostrophe may belong to it) or after a single line break or tab.
    sign = ascii_other & (data != 0x27) & ~blank
    sign[1:] |= ascii_other[1:] & blank[1:] & (data[1:] != 0x20) & ~blank[:-1]
    breaks[1:] |= letter[1:] & sign[:-1]
    return breaks


class PieceEncoder:
    """Encodes pieces of text, each distinct one once as long as it is remembered.

    A piece is split by the pattern, its bytes are written as characters, and
    the library's model merges these.
    """

    #: Pieces remembered at most, about 30 MB; then it starts anew.
    REMEMBERED = 150_000

    def __init__(self, path: str):
        self._merge = load_tokenizer(path).model.tokenize
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._spelling = str.maketrans(dict(enumerate(byte_characters())))
        self._known: dict[str, bytes] = {}

    def _encode(self, piece: str) -> bytes:
        whole = piece.removeprefix(" ").isalpha()
        parts = [piece] if whole else self._split(piece)
        spelled = (part.encode().decode("latin-1").translate(self._spelling) for part in parts)
        return array("I", [token.id for part in spelled for token in self._merge(part)]).tobytes()

    def __call__(self, pieces: list[str]) -> list[bytes]:
        """For each piece its ids as unsigned 32-bit integers in a row."""
        if len(self._known) > self.REMEMBERED:
            self._known.clear()
        known, out = self._known, []
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = self._encode(piece)
            out.append(ids)
        return out


@lru_cache(maxsize=4)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker and vocabulary."""
    return PieceEncoder(path)


def encode_texts(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The token ids (unsigned 32-bit) of each whole text by the vocabulary file `path`; null counts as empty."""
    encode = piece_encoder(path)
    for _, data, offsets in text_blocks(texts, ENCODED_BYTES):
        if not len(data):
            yield from [np.zeros(0, np.uint32)] * (len(offsets) - 1)
            continue
        begins = _sure_breaks(data)
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.r_[starts, len(data)].astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        encoded = encode(pieces.dictionary.to_pylist())
        begins = np.r_[0, np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4)]
        flat = np.frombuffer(b"".join(encoded), np.uint32)
        ids, piece_begins = _gathered(flat, begins, pieces.indices.to_numpy())
        bounds = piece_begins[np.searchsorted(starts, offsets)]
        yield from (ids[begin:end] for begin, end in zip(bounds[:-1], bounds[1:], strict=True))


def decode_ids(ids: np.ndarray, path: str) -> bytes:
    """The bytes that the ids stand for; a character split over several tokens becomes whole again."""
    return _gathered(*token_bytes(path), ids.astype(np.int64))[0].tobytes()


def id_offsets(ids: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each token begins and ends in its text, in code points; all tokens of a split character cover it whole."""
    data, begins = _gathered(*token_bytes(path), ids.astype(np.int64))
    # For each byte the number of characters begun up to and with it.
    begun = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    return begun[begins[:-1] + 1] - 1, begun[begins[1:]]


def encode(text: Column, path: str) -> Column:
    """The token ids of a text column, as little-endian unsigned 32-bit integers in a row (binary).

    `path` names a vocabulary file that every executor has. Null and empty
    texts have no ids; texts of any length are encoded whole.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([ids.astype("<u4").tobytes() for ids in encode_texts(texts, path)], pa.binary())

    return encoded(text)


def decode(ids: Column, path: str, with_ids: bool = False) -> Column:
    """The bytes (binary) of token ids that `encode` returns; null for null. Cast them to string for text.

    `with_ids` gives a struct of the `ids` and their `bytes`. A query that needs
    both takes them from there: Spark runs `encode` once for `decode` and once
    more for ids that are selected beside it.
    """

    def bytes_of(rows: pa.Array) -> pa.Array:
        return pa.array([None if r is None else decode_ids(np.frombuffer(r, "<u4"), path) for r in rows.to_pylist()], pa.binary())

    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        return bytes_of(rows)

    @F.arrow_udf("struct<ids: binary, bytes: binary>")
    def decoded_with_ids(rows: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([rows, bytes_of(rows)], ["ids", "bytes"])

    return decoded_with_ids(ids) if with_ids else decoded(ids)


def offsets(ids: Column, path: str) -> Column:
    """The place in the text of each token id that `encode` returns: an array of (start, end), end exclusive, in code points; null for null."""
    place = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("array<struct<start: long, end: long>>")
    def placed(rows: pa.Array) -> pa.Array:
        found = [id_offsets(np.frombuffer(r or b"", "<u4"), path) for r in rows.to_pylist()]
        bounds = pa.array(np.cumsum([0, *(len(starts) for starts, _ in found)]), pa.int32())
        columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *side]), pa.int64()) for side in (zip(*found, strict=True) if found else ((), ()))]
        return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, fields=list(place)), mask=rows.is_null())

    return placed(ids)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every whole document."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(source_path(data_dir, "documents")).select("doc_id", encode(F.col("text"), path).alias("ids"))
    return docs.select("doc_id", decode(F.col("ids"), path, with_ids=True).alias("tokens")).select(
        "doc_id",
        F.floor(F.octet_length("tokens.ids") / 4).alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.bytes", 256).alias("decoded_sha256"),
    )
