"""Row numbers, running totals and tiles for datasets too large to sort in one task.

An unpartitioned window, or one with a huge partition, runs in a single task. These operators
range-partition the rows into sorted blocks instead. Each block is numbered independently and offset
by the size of the preceding blocks. Range boundaries are sampled randomly, so the blocks are
materialized before they are counted, which keeps the numbering correct if a stage is retried.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wrackline.functions.bitmaps import bitmap_rank, bitmap_word_index, bitmap_word_agg
from wrackline.functions.literals import typed_literal
from wrackline.operators.joins import null_safe_join
from wrackline.session import shuffle_partitions
from wrackline.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Repeated rows are generated in chunks of at most this size, with roughly ten or more chunks per task.
RUN_ROWS = 20_000
_BLOCKS_PER_PARTITION = 8


def row_index_in_partition() -> Column:
    """Return a row's zero-based index in its partition: the lowest 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def rank_top_n(
    df: DataFrame, order: SortOrder, limit: int, name: str = "rank_no"
) -> DataFrame:
    """Return the top ``limit`` rows by ``order``, ranked from 1. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.select(F.row_number().over(Window.orderBy(*order)).alias(name), "*")


def number_rows(
    df: DataFrame, order: SortOrder, name: str, after: int = 0
) -> DataFrame:
    """Prepend a bigint column of consecutive row numbers in ``order``, starting at ``after + 1``.

    If ``order`` is empty, rows are numbered in their existing partition order, without a shuffle.
    """
    ordered = df.orderBy(*order) if order else df
    blocks = materialize(
        ordered.withColumns(
            {"_block": F.spark_partition_id(), "_place": row_index_in_partition()}
        )
    )
    row_number = F.col("_place") + (after + 1)
    if _has_multiple_blocks(blocks):
        row_number += _block_row_offset(
            dict(blocks.groupBy("_block").count().collect())
        )
    return blocks.select(row_number.alias(name), *df.columns)


class KeyRanks:
    """One-based ranks for an integer ``key`` that is unique and non-null in ``df``.

    Unlike :func:`number_rows`, this sorts and materializes only a bitmap of the keys, not the rows.
    Each bitmap word covers at most 64 rows, so joining it back cannot be skewed.
    """

    def __init__(self, df: DataFrame, key: str):
        has_valid_keys = F.bit_count(bitmap_word_agg(key)) == F.count("*")
        size = F.when(has_valid_keys, F.count("*")).otherwise(
            F.raise_error(f"{key} is null or repeated in some rows")
        )
        words = df.groupBy(bitmap_word_index(key).alias("_word_no")).agg(
            bitmap_word_agg(key).alias("_word"), size.alias("_size")
        )
        self._key = key
        self._words = materialize(
            running_total(words, ["_word_no"], "_size").drop("_size")
        )

    def add_to(self, df: DataFrame, name: str) -> DataFrame:
        """Prepend each row's rank as the bigint column ``name``."""
        rank = F.col("weight_before") + bitmap_rank(self._key, "_word")
        joined = df.withColumn("_word_no", bitmap_word_index(self._key)).join(
            self._words, "_word_no"
        )
        return joined.select(rank.alias(name), "*").drop(*self._words.columns)


def rank_rows(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add a ``rank_no`` by ``order`` to every row, for rankings without a limit."""
    return number_rows(df, order, "rank_no").withColumn(
        "rank_no", F.col("rank_no").cast("int")
    )


def running_total(
    df: DataFrame, order: SortOrder, weight: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``weight_before``, the sum of the ``weight`` column over all preceding rows.

    The total resets for each ``within`` group. A group may span any number of tasks.
    """
    blocks = materialize(
        df.orderBy(*within, *order).withColumn("_block", F.spark_partition_id())
    )
    block_keys = [*within, "_block"]
    weight_before = _sum_preceding(weight, block_keys, order)
    if _has_multiple_blocks(blocks):
        # A group has at most one subtotal per partition, so this window stays small regardless of data size.
        subtotals = blocks.groupBy(*block_keys).agg(F.sum(weight).alias(weight))
        offsets = subtotals.select(
            *block_keys, _sum_preceding(weight, within, ["_block"]).alias("_offset")
        )
        blocks = null_safe_join(blocks, offsets, block_keys, "inner")
        weight_before += F.col("_offset")
    return blocks.select(*df.columns, weight_before.alias("weight_before"))


def repeat_rows(df: DataFrame, count_column: str, name: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, and number the output from 1.

    Large counts are split into chunks expanded by different tasks, so one row can safely produce much
    of the output. ``df`` is read twice and must come directly from Parquet files.
    """
    output_columns = [column for column in df.columns if column != count_column]
    n_partitions = shuffle_partitions(df.sparkSession)
    chunk_starts = F.explode(
        F.sequence(F.lit(0), F.col(count_column) - 1, F.lit(RUN_ROWS))
    )
    chunks = df.filter(F.col(count_column) > 0).withColumn("_start", chunk_starts)
    chunks = chunks.withColumns(
        {
            "_length": F.least(F.col(count_column) - F.col("_start"), F.lit(RUN_ROWS)),
            "_block": F.pmod(
                F.hash(*output_columns, "_metadata.row_index", "_start"),
                F.lit(n_partitions * _BLOCKS_PER_PARTITION),
            ),
        }
    )
    sizes = dict(chunks.groupBy("_block").sum("_length").collect())

    # Base the task count on the output size. By default, Spark would base it on the much smaller input.
    n_tasks = max(
        1, min(n_partitions, math.ceil(sum(sizes.values()) / (10 * RUN_ROWS)))
    )
    offset = _block_row_offset(sizes) + _sum_preceding(
        "_length", ["_block"], [*output_columns, "_start"]
    )
    repartitioned = chunks.repartitionById(n_tasks, "_block").withColumn(
        "_before", offset
    )
    return repartitioned.select(
        F.expr("explode(sequence(_before + 1, _before + _length))").alias(name),
        *output_columns,
    )


def _has_multiple_blocks(blocks: DataFrame) -> bool:
    """Check for multiple blocks by file count. Each block is written by its own task, so one file means one block."""
    return len(blocks.inputFiles()) > 1


def _sum_preceding(weight: str, within: Sequence[str], order: SortOrder) -> Column:
    window = (
        Window.partitionBy(*within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight).over(window) - F.col(weight)


def _block_row_offset(sizes: Mapping[int, int]) -> Column:
    ordered_sizes = [sizes.get(block, 0) for block in range(max(sizes, default=0))]
    return typed_literal(list(accumulate(ordered_sizes, initial=0)), "array<bigint>")[
        F.col("_block")
    ]
