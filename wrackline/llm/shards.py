"""Shuffle large numbers of small records by packing them into blocks.

Shuffling a Spark row costs about 30 bytes and a microsecond, which is expensive at one record per word
of a corpus. Each task therefore sorts its records by *shard* and emits one row per shard. The shard count
scales with corpus size, so a shard fits in task memory regardless of the number of partitions.

Large blocks are compressed column by column. With many shards, blocks are too small to benefit, so they
are sliced and concatenated without a Python loop, and compression is left to Spark's own codec.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.llm.arrays import sizes_to_offsets, mix64, run_start_mask
from wrackline.llm.texts import to_binary_array, flatten_to_bytes
from wrackline.session import shuffle_partitions

BLOCK_SCHEMA = "shard int, is_compressed boolean, numbers binary, texts binary"
# A task buffers this many bytes of records before packing them into blocks.
BUFFER_BYTES = 24 << 20
MIN_COMPRESSED_BYTES = 4 << 10

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def estimate_shard_count(texts: DataFrame, shard_bytes: int) -> int:
    """Return the shard count for ``shard_bytes`` of ``text`` per shard, rounded up to a multiple of the partition count."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_partitions = shuffle_partitions(texts.sparkSession)
    return n_partitions * math.ceil(n_bytes / shard_bytes / n_partitions)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BUFFER_BYTES
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            buffer = [pa.concat_batches(buffer)]
            buffered_bytes = 0
            yield buffer.pop()
    if buffer:
        yield pa.concat_batches(buffer)


def pack_blocks(
    records: pa.RecordBatch, shard_keys: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Pack records into :data:`BLOCK_SCHEMA` rows, hash-partitioned by ``shard_keys``.

    All record columns must be int64, except for an optional last column named ``text``.
    """
    shards = (mix64(shard_keys) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shards, kind="stable")
    offsets = np.append(np.flatnonzero(run_start_mask(shards[order])), len(order))
    n_blocks = len(offsets) - 1
    is_compressed = records.nbytes > MIN_COMPRESSED_BYTES * n_blocks > 0
    if is_compressed:
        compressor = zstandard.ZstdCompressor(level=1)
        blocks = (
            _flatten_records(records.take(order[start:end]))
            for start, end in pairwise(offsets)
        )
        payloads = zip(
            *[
                (_compress(numbers, compressor), compressor.compress(text_bytes))
                for numbers, text_bytes, _ in blocks
            ]
        )
    else:
        numbers, text_bytes, text_offsets = _flatten_records(records.take(order))
        payloads = to_binary_array(
            numbers.T.tobytes(), 8 * len(numbers) * offsets
        ), to_binary_array(text_bytes, text_offsets[offsets])
    columns = [
        shards[order[offsets[:-1]]].astype(np.int32),
        np.full(n_blocks, is_compressed),
    ]
    columns += [pa.array(payload).cast(pa.binary()) for payload in payloads]
    return pa.record_batch(
        columns, names=["shard", "is_compressed", "numbers", "texts"]
    )


def unpack_blocks(
    blocks: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Unpack :data:`BLOCK_SCHEMA` rows into record batches with the given ``schema``."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in blocks:
        for block in batch.filter(batch["is_compressed"]).to_pylist():
            yield _unflatten_records(
                _decode_byte_planes(decompress(block["numbers"]), len(schema)),
                decompress(block["texts"]),
                schema,
            )
        uncompressed = batch.filter(pc.invert(batch["is_compressed"]))
        if len(uncompressed):
            numbers = np.frombuffer(
                flatten_to_bytes(uncompressed["numbers"])[0], np.int64
            ).reshape(-1, len(schema))
            yield _unflatten_records(
                numbers.T, flatten_to_bytes(uncompressed["texts"])[0], schema
            )


def map_texts(texts: DataFrame, partition_fn: BatchFunction) -> DataFrame:
    """Apply ``partition_fn`` to each partition's ``serial`` and ``text`` to produce :data:`BLOCK_SCHEMA` rows.

    Map-side deduplication depends on which texts share a buffer, so rows are sorted first to
    ensure that a retried task emits exactly the same blocks.
    """
    return (
        texts.select("serial", "text")
        .sortWithinPartitions("serial")
        .mapInArrow(partition_fn, BLOCK_SCHEMA)
    )


def map_shards(
    blocks: DataFrame, shard_fn: BatchFunction, schema: str, *sort_columns: str
) -> DataFrame:
    """Call ``shard_fn`` once per shard, streaming its rows ordered by ``sort_columns`` with nulls last."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, end - start)
            for batch in batches
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(batch["shard"].to_numpy())), len(batch)]
            )
        )
        for _, shard_batches in groupby(
            slices, lambda batch: batch["shard"][0].as_py()
        ):
            yield from shard_fn(shard_batches)

    partitioned = blocks.repartitionById(
        shuffle_partitions(blocks.sparkSession), "shard"
    )
    return partitioned.sortWithinPartitions(
        "shard", *map(F.asc_nulls_last, sort_columns)
    ).mapInArrow(process_partition, schema)


def _flatten_records(records: pa.RecordBatch) -> tuple[np.ndarray, bytes, np.ndarray]:
    """Return an integer matrix with one row per column (lengths for ``text``), the text bytes, and their offsets."""
    if "text" not in records.column_names:
        return np.stack(records.columns), b"", np.zeros(len(records) + 1, np.int64)
    text_bytes, offsets = flatten_to_bytes(records["text"])
    return np.stack([*records.columns[:-1], np.diff(offsets)]), text_bytes, offsets


def _unflatten_records(
    numbers: np.ndarray, text_bytes: bytes, schema: pa.Schema
) -> pa.RecordBatch:
    last_column = (
        to_binary_array(text_bytes, sizes_to_offsets(numbers[-1]))
        if "text" in schema.names
        else numbers[-1]
    )
    return pa.record_batch([*numbers[:-1], last_column], schema=schema)


def _compress(numbers: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """XOR-delta encode each column in place and compress its byte planes, which are mostly long runs of zeros."""
    numbers[:, 1:] ^= numbers[:, :-1]
    stream = compressor.compressobj(numbers.nbytes)
    chunks = []
    for column in numbers:
        chunks.append(stream.compress(column.view(np.uint8).reshape(-1, 8).T.ravel()))
        chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def _decode_byte_planes(planes: bytes, n_columns: int) -> np.ndarray:
    xor_deltas = np.stack(
        np.frombuffer(planes, np.uint8).reshape(n_columns, 8, -1).swapaxes(0, 1),
        axis=-1,
    )
    return np.bitwise_xor.accumulate(
        xor_deltas.reshape(n_columns, -1).view(np.int64), axis=1
    )
