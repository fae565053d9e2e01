"""Secrets in texts: fixed patterns, and random strings found by how badly they tokenize.

A tokenizer's vocabulary is full of word parts, so ordinary text has many
characters for each token. Keys and passwords are random and fall apart into
tokens of one to two characters. Strings that are known not to be secret are
left out first: digests of the usual lengths, UUIDs, and plain numbers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from logloom.session import source_path

Span = tuple[int, int, str]

#: In the order in which spans that begin together are listed. Letters of the first pattern's names count in either case.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_NAMES = re.compile(r"(?ai:passw|secret|token|api_?key)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: Strings that may be random: at least so many characters of usual key alphabets in a row.
RANDOM_LENGTH = 16
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{RANDOM_LENGTH},}}={{0,2}}")
#: Fewer characters a token than this are taken as random.
RANDOM_RATIO = 2.3
#: The same for strings without a digit, as long words come closer to random strings than anything with digits does.
LETTERS_RATIO = 2.0
_UUID = r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
#: Digests (hex of 32, 40, 56, 64, 96 or 128 digits), UUIDs, and numbers with their separators.
_HARMLESS = re.compile(
    rf"(?i:[0-9a-f]{{32}}|[0-9a-f]{{40}}|[0-9a-f]{{56}}|[0-9a-f]{{64}}|[0-9a-f]{{96}}|[0-9a-f]{{128}})|{_UUID}|[0-9+/_=-]+"
)
#: What separators part in a candidate. A UUID is one part. Further separators, after the first or at the end, may belong to a key.
_PART = re.compile(rf"{_UUID}(?![A-Za-z0-9])|(?:(?<=[+/_-])[+/_-]+)?[A-Za-z0-9]+(?:[+/_-]*=*$)?")


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def characters_per_token(string: str, path: str) -> float:
    return len(string) / max(1, len(_vocabulary(path).encode_ordinary(string)))


def _fixed_spans(text: str) -> Iterator[Span]:
    if _ASSIGN_NAMES.search(text):
        yield from ((*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12)
    if "AKIA" in text:
        yield from ((*m.span(), "access") for m in _ACCESS.finditer(text))
    yield from ((*m.span(), "hex") for m in _HEX.finditer(text))


def _is_random(string: str, path: str, ratio: float) -> bool:
    if _HARMLESS.fullmatch(string):
        return False
    if any(c.isdigit() for c in string):
        return characters_per_token(string, path) < ratio
    # Vocabularies have few words in capitals: names like MAX_LINE_WIDTH are judged by their small letters.
    return characters_per_token(string.lower() if string.isupper() and not string.isalpha() else string, path) < min(ratio, LETTERS_RATIO)


def _random_parts(string: str, path: str, ratio: float) -> Iterator[tuple[int, int]]:
    """Random strings beside words, as in a path.

    Keys may have separators themselves, so neighbouring parts that each
    tokenize badly are judged together.
    """

    def is_bad(part: re.Match[str]) -> bool:
        return not _HARMLESS.fullmatch(part[0]) and characters_per_token(part[0], path) < ratio

    for bad, group in groupby(_PART.finditer(string), is_bad):
        parts = list(group)
        start, end = parts[0].start(), parts[-1].end()
        if bad and end - start >= RANDOM_LENGTH and _is_random(string[start:end], path, ratio):
            yield start, end


def _random_spans(text: str, path: str, ratio: float) -> Iterator[Span]:
    for m in _CANDIDATE.finditer(text):
        if _is_random(m[0], path, ratio):
            yield (*m.span(), "random")
        elif not _HARMLESS.fullmatch(m[0]):
            yield from ((m.start() + start, m.start() + end, "random") for start, end in _random_parts(m[0], path, ratio))


def find_spans(text: str, path: str, ratio: float = RANDOM_RATIO) -> list[Span]:
    """All (start, end, kind) of a text in code points, by start, then by kind as listed in KINDS."""
    spans = [*_fixed_spans(text), *_random_spans(text, path, ratio)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(text: Column, path: str, ratio: float = RANDOM_RATIO) -> Column:
    """The secrets of a text column: an array of (start, end, kind), end exclusive, in code points.

    `path` names a rank file that every executor has. Null and empty texts
    have none. Spans of different kinds may overlap.
    """

    @F.arrow_udf("array<struct<start: long, end: long, kind: string>>")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        rows = ([dict(zip(("start", "end", "kind"), s, strict=True)) for s in find_spans(t.as_py() or "", path, ratio)] for t in texts)
        return pa.array(rows, kind)

    return found(text)


def redact(text: Column, path: str, mark: str = "[secret]", ratio: float = RANDOM_RATIO) -> Column:
    """The text with `mark` in place of every secret; overlapping ones get one mark. Null stays null."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array((None if not t.is_valid else _without(t.as_py(), find_spans(t.as_py(), path, ratio), mark) for t in texts), pa.string())

    return redacted(text)


def _without(text: str, spans: list[Span], mark: str) -> str:
    parts, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_secrets(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Secrets of every whole document: counts of the fixed kinds, a digest of their spans, and all spans."""
    docs = spark.read.parquet(source_path(data_dir, "documents"))
    found = docs.select("doc_id", secret_spans(F.col("text"), vocabulary or default_ranks()).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")

    fixed = F.filter("found", lambda s: s.kind != "random")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
