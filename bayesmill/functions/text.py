"""Text column expressions: tokens, terms, hashing and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of ASCII letters, digits and underscore; every other
# character, non-ASCII letters included, separates tokens.
ASCII_WORD = "[A-Za-z0-9_]+"
# Unicode-aware alternative: letters, marks, decimal digits and underscore.
UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}_]+"
# Stop files are split on runs of characters that are not ASCII word characters.
ASCII_SEPARATOR = "[^A-Za-z0-9_]+"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(text, pattern: str = ASCII_WORD) -> Column:
    """Tokens of ``text`` in order; null text gives null (and so no rows once exploded)."""
    return F.regexp_extract_all(col_(text), F.lit(pattern), 0)


def term_of(token) -> Column:
    """Term of an ASCII token: lower case with one trailing 's' removed."""
    return F.regexp_replace(F.lower(col_(token)), "s$", "")


def unicode_term_of(token) -> Column:
    """Term of a Unicode token under the simple lower-case mapping.

    Spark's ``lower`` follows the JVM's full mapping, which has two
    context-dependent cases: capital sigma becomes final sigma at a word end,
    and dotted capital I becomes 'i' plus a combining dot.  Mapping those two
    letters first gives the simple, per-character result.
    """
    return F.regexp_replace(F.lower(F.translate(col_(token), "Σİ", "σi")), "s$", "")


def term_hash(term) -> Column:
    """Portable 60-bit term hash: the first 15 hex digits of the MD5 of the UTF-8 bytes."""
    return F.conv(F.substring(F.md5(col_(term)), 1, 15), 16, 10).cast("long")


def term_sign(term) -> Column:
    """+1 for a term with an odd number of characters, -1 for even (the empty term is even)."""
    return F.when(F.length(col_(term)) % 2 == 1, F.lit(1)).otherwise(F.lit(-1))


def base_name(path) -> Column:
    """The part of a path after its last '/', or the whole path when it has none."""
    return F.substring_index(col_(path), "/", -1)


def label_of_name(name, marker: str) -> Column:
    """1 when the base name contains the marker (case-sensitive, anywhere), else 0."""
    return F.when(F.instr(col_(name), marker) > 0, F.lit(1)).otherwise(F.lit(0))


def has_non_ascii(text) -> Column:
    """True when the text holds any character above U+007F."""
    return col_(text).rlike("[^\\x00-\\x7F]")
