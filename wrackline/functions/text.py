"""String normalization and comparison."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wrackline.functions.literals import typed_literal

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PLAIN_WORDS = r"\A[\p{L} ]*+\z"
_PLAIN_TITLE = r"\A[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+\z"

# Characters that an accent-insensitive collation would conflate, and a private-use substitute for each.
_SPACES_AND_QUOTES = WHITE_SPACE + "‘’‚‛“”„‟"
_PRIVATE_USE = "".join(
    chr(0xE000 + offset) for offset in range(len(_SPACES_AND_QUOTES))
)

# Accented Latin, Greek and Cyrillic letters mapped to their base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0xC0, 0x500), *range(0x1E00, 0x2000)])
    if letter.isalpha() and len(unicodedata.normalize("NFD", letter)) > 1
}


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column) -> Column:
    """Remove surrounding whitespace, including the tabs and non-breaking spaces that ``trim`` keeps."""
    # Fast path: checking the first and last byte is much cheaper than searching the whitespace list.
    last_byte = F.substring(text.cast("binary"), -1, 1).cast("string")
    has_printable_ends = (F.least(text, last_byte) > "!") & (
        F.greatest(text, last_byte) < "~"
    )
    return F.when(has_printable_ends, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def null_if_in(text: Column, placeholders: Iterable[str]) -> Column:
    """Replace missing-value placeholders with null."""
    return F.when(~text.isin(*placeholders), text)


def title_case(text: Column) -> Column:
    """Capitalize every letter that does not follow a letter: ``o'neil 3d`` becomes ``O'Neil 3D``.

    ``initcap`` only treats spaces as word boundaries, so each separator is temporarily padded with
    a leading underscore and a trailing space.
    """
    padded = F.regexp_replace(text, r"\P{L}", "_$0 ")
    fallback = F.regexp_replace(F.initcap(padded), r"_(\P{L}) ", "$1")
    # The fast paths for the two common cases are much cheaper than the fallback.
    return (
        F.when(text.rlike(_PLAIN_TITLE), text)
        .when(text.rlike(_PLAIN_WORDS), F.initcap(text))
        .otherwise(fallback)
    )


def replace_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace exact, case-sensitive matches and leave other values unchanged."""
    return F.coalesce(
        F.try_element_at(typed_literal(dict(replacements), "map<string,string>"), text),
        text,
    )


def strip_accents(text: Column) -> Column:
    """Remove both precomposed and combining accents."""
    translated = F.translate(
        text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.regexp_replace(translated, r"[̀-ͯ]", "")


def spelling_key(text: Column) -> Column:
    """Return a case- and accent-insensitive comparison key."""
    return F.collate(
        F.translate(text, _SPACES_AND_QUOTES, _PRIVATE_USE), "UNICODE_CI_AI"
    )
