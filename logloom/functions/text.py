"""String expressions: trimming, field splitting, URL cleaning, aliasing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 .. U+0020: what "strip" removes at both ends of a field.
# Spark's plain trim() removes spaces only, so tabs and control bytes would stay.
ASCII_BLANKS = "".join(chr(i) for i in range(0x21))


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (tabs included)."""
    return F.btrim(c, F.lit(ASCII_BLANKS))


def blank_to_null(c: Column) -> Column:
    """Strip a field and turn the empty result into NULL."""
    return F.nullif(strip_blanks(c), F.lit(""))


def split_fields(c: Column, sep: str = ";") -> Column:
    """Split on a literal separator, keeping empty fields (also trailing ones)."""
    return F.split(c, _regex_literal(sep), -1)


def field(arr: Column, i: int) -> Column:
    """0-based field of a split row; NULL past the end."""
    return F.get(arr, i)


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in s)


def replace_all(c: Column, aliases: Mapping[str, str]) -> Column:
    """Replace every occurrence of each key by its value, case-sensitive, in order."""
    for old, new in aliases.items():
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def normalize_url(request: Column, mode: str = "legacy") -> Column:
    """Clean a request line into a page address.

    ``legacy`` (default), in this order:
      1. drop the leading ``GET `` (4 characters) or ``POST `` (5 characters);
         other verbs stay;
      2. cut at the first ``?`` unless it is the first character;
      3. likewise at the first ``;``;
      4. if the rest ends in ``1.1`` drop its last 9 characters (`` HTTP/1.1``).
    A text too short for a cut gives NULL.

    ``query``: only cut before the first ``?``.
    ``path``: the URI of a three-token request (see :func:`split_request`).
    """
    if mode == "query":
        return F.substring_index(request, "?", 1)
    if mode == "path":
        return split_request(request)["uri"]
    if mode != "legacy":
        raise ValueError(f"unknown url mode {mode!r}")
    n = F.char_length(request)
    s = (
        F.when(request.startswith("GET"), F.when(n >= 4, F.substring(request, 5, 1 << 30)))
        .when(request.startswith("POST"), F.when(n >= 5, F.substring(request, 6, 1 << 30)))
        .otherwise(request)
    )
    for ch in ("?", ";"):
        pos = F.instr(s, ch)
        s = F.when(pos > 1, F.substring(s, 1, pos - 1)).otherwise(s)
    m = F.char_length(s)
    return F.when(
        s.endswith("1.1"), F.when(m >= 9, F.substring(s, 1, m - 9))
    ).otherwise(s)


def split_request(request: Column) -> Column:
    """Struct (method, uri, protocol) of a request with exactly three tokens.

    Trailing spaces are removed, then the text is split on single spaces with
    empty tokens kept; any other token count gives three NULLs.
    """
    toks = F.split(F.rtrim(request), " ", -1)
    ok = F.size(toks) == 3
    return F.struct(
        F.when(ok, F.get(toks, 0)).alias("method"),
        F.when(ok, F.get(toks, 1)).alias("uri"),
        F.when(ok, F.get(toks, 2)).alias("protocol"),
    )


def tokens(line: Column) -> Column:
    """Space-separated tokens: trailing spaces removed, empty inner tokens kept."""
    return F.split(F.rtrim(line), " ", -1)
