"""Bitmaps of integer ids, packed into 64-bit words.

Sequential ids produce dense words, so grouping by word instead of by id reduces shuffle size
up to 64-fold. Each function takes column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_word_index(id_column: str) -> Column:
    """Return the index of the word containing an id. Word indexes preserve id order."""
    return F.shiftright(id_column, 6)


def bitmap_word_agg(id_column: str) -> Column:
    """Aggregate ids that share a word index into one word, with a bit set for each id."""
    return F.expr(f"coalesce(bit_or(1L << int({id_column} & 63)), 0)")


def bitmap_rank(id_column: str, word_column: str) -> Column:
    """Count the ids in a word that are less than or equal to the given id, which must be in that word."""
    return F.expr(f"bit_count({word_column} << int(63 - ({id_column} & 63)))")


def bitmap_to_ids(index_column: str, word_column: str) -> Column:
    """Decode the word at the given word index into an array of ids."""
    return F.expr(
        f"transform(filter(sequence(0, 63), bit -> getbit({word_column}, bit) = 1), bit -> ({index_column} << 6) + bit)"
    )
