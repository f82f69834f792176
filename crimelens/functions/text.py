"""Text column functions: matching, normalising and tokenising.

All are built-in Spark expressions, so they run inside whole-stage code
generation. Patterns carry ``(?U)`` so that ``\\s`` and ``\\S`` follow Unicode
white space (tabs, no-break spaces) rather than ASCII only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from crimelens.functions._cols import ColumnOrName, as_col

# One maximal run of non-white-space characters.
TOKEN_PATTERN = r"(?U)\S+"


def contains_phrase(col: ColumnOrName, phrase: str) -> Column:
    """Case-insensitive literal substring test; NULL text gives NULL (dropped by a filter)."""
    return F.lower(as_col(col)).contains(phrase.lower())


def contains_any(col: ColumnOrName, words: Iterable[str]) -> Column:
    """True when the lower-cased text contains any of ``words``, inside words too."""
    lowered = F.lower(as_col(col))
    tests = [lowered.contains(w.lower()) for w in words]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def strip_space(col: ColumnOrName) -> Column:
    """Remove outer white space of every kind (tabs and no-break spaces too).

    A character-set trim over the Unicode white-space set: the same result as
    stripping ``(?U)\\s`` at both ends, without a regular expression per row.
    """
    return F.trim(as_col(col), F.lit(UNICODE_SPACE_CHARS))


def normalize_key(col: ColumnOrName) -> Column:
    """Join key for names: upper-cased, outer spaces removed.

    Only plain spaces are: tabs, line breaks and no-break spaces are kept, so a
    name typed with one of them shows up among the unmatched names.
    """
    return F.trim(F.upper(as_col(col)))


def address_key(col: ColumnOrName) -> Column:
    """An address for comparison: upper-cased, runs of white space as one space, none outside; NULL if blank."""
    return F.nullif(F.trim(F.regexp_replace(F.upper(as_col(col)), r"(?U)\s+", " ")), F.lit(""))


def is_blank(col: ColumnOrName) -> Column:
    """True for NULL, empty and white-space-only text."""
    c = as_col(col)
    return c.isNull() | ~c.rlike(r"(?U)\S")


# Every character Spark's ``(?U)\s`` treats as white space (the Unicode
# White_Space set): tab, line feed, vertical tab, form feed, carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break, medium mathematical and
# ideographic space.
UNICODE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def space_pieces(col: ColumnOrName) -> Column:
    """Pieces of the text between single white-space characters, empty pieces included.

    Cheaper than ``raw_tokens`` (a character translation and a one-character
    split, no regular expression), and exact for membership tests against
    non-empty tokens, which an empty piece can never equal.
    """
    spaced = F.translate(as_col(col), UNICODE_SPACE_CHARS, " " * len(UNICODE_SPACE_CHARS))
    return F.split(spaced, " ")


def raw_tokens(col: ColumnOrName) -> Column:
    """White-space-separated tokens in text order, repeats kept; never empty tokens."""
    return F.regexp_extract_all(as_col(col), F.lit(TOKEN_PATTERN), 0)


def tokens(col: ColumnOrName) -> Column:
    """Distinct white-space-separated tokens, sorted as text.

    NULL gives NULL; empty or white-space-only text gives an empty array. Unlike
    ``split`` this never yields empty tokens for doubled or trailing spaces.
    """
    return F.array_sort(F.array_distinct(raw_tokens(col)))


def split_first(col: ColumnOrName) -> tuple[Column, Column]:
    """Split at the first white-space run: (head, rest).

    Leading white space is dropped and trailing white space stays with the rest.
    Text with fewer than two tokens gives two empty strings.
    """
    pattern = r"(?sU)^\s*(\S+)\s+(\S.*)$"
    c = as_col(col)
    return F.regexp_extract(c, pattern, 1), F.regexp_extract(c, pattern, 2)


# White space as Spark's ``(?U)\s`` sees it (the Unicode White_Space set), as
# the body of an RE2 character class for SQL engines whose ``\s`` is ASCII only.
RE2_UNICODE_SPACE = r"\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def unicode_space_sql(sql: str) -> str:
    """Rewrite ``\\s`` and ``\\S`` in RE2 patterns of ``sql`` to the Unicode white-space classes."""
    return sql.replace(r"\S", f"[^{RE2_UNICODE_SPACE}]").replace(r"\s", f"[{RE2_UNICODE_SPACE}]")
