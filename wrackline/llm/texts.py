"""Executor-side text utilities: size-bounded batching and vectorized word tokenization."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wrackline.llm.arrays import (
    sizes_to_offsets,
    list_sums,
    mix64,
    concat_ranges,
    run_start_mask,
)

# Words are delimited by ASCII whitespace, expressed as Spark regexes and as a lookup table of word bytes.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
# Word-byte lookup table that also splits on punctuation, for the output of :func:`normalize_texts`.
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

# Small enough for a batch's intermediate arrays to stay in the CPU cache.
TEXT_BATCH_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about :data:`TEXT_BATCH_BYTES` of text each. A single text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        split_points = np.flatnonzero(
            run_start_mask(sizes_to_offsets(sizes)[:-1] // TEXT_BATCH_BYTES)
        )
        for start, end in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, end - start)


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded batches. The first column must be the text."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        return pa.concat_arrays(
            [func(*chunk.columns) for chunk in split_batches([batch], "0")]
        )

    return F.arrow_udf(apply_in_batches, return_type)


def sanitize_text(column: Column | str) -> Column:
    """Replace invalid UTF-8 and convert nulls to empty strings, so that Python can decode the text."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII characters other than letters, marks and digits with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7F]", " "
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets."""
    _, offset_buffer, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of :func:`flatten_to_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts: each word's byte range in ``data``, with ``bounds`` delimiting the words of each text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
        """Tokenize texts into maximal runs of the bytes flagged in the ``word_bytes`` lookup table."""
        data, offsets = flatten_to_bytes(texts)
        in_word = np.frombuffer(data.translate(word_bytes), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading it in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(7), strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)

        long_words = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        tail_blocks = (
            blocks[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - offsets, 8)]
        )
        hashes[long_words] += list_sums(
            mix64(tail_blocks ^ mix64(offsets)), sizes_to_offsets(n_tail_blocks)
        ).view(np.uint64)
        return mix64(hashes)
