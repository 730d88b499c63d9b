"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document is split at pre-token boundaries into segments of a few hundred characters. A segment tree,
stored with the row, holds the character and token counts of every segment and subtree. An edit re-encodes
only the affected segments and updates their ancestors. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrackline.llm.texts import text_udf, sanitize_text
from wrackline.llm.vocabulary import Vocabulary

SEGMENT_CHARS = 256
EDITS_TYPE = "array<struct<start: int, end: int, replacement: string>>"
TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"

# A pre-token always starts at whitespace after non-whitespace, and at punctuation after a letter.
# Both rules depend on only two characters, so an edit can only invalidate a boundary that it touches.
_SEGMENT_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})\p{White_Space}|(?<=\p{L})\p{P}"
)

_METRIC_COLUMNS = ("n_tokens", "n_tokens_before", "n_chars_reencoded")
_RESULT_TYPE = f"struct<text: string, token_tree: {TREE_TYPE}, {', '.join(f'{name}: bigint' for name in _METRIC_COLUMNS)}>"


@dataclass
class SegmentTree:
    """An array-backed complete binary tree of sums. Node 1 is the root; the second half holds the segments."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, segments: list[tuple[int, int]]) -> SegmentTree:
        """Build a tree from per-segment (characters, tokens) counts, spacing empty leaves evenly to allow growth."""
        n_leaves = 1 << len(segments).bit_length()
        tree = cls([0] * 2 * n_leaves, [0] * 2 * n_leaves)
        for i, sizes in enumerate(segments):
            leaf = n_leaves + i * n_leaves // len(segments)
            tree.chars[leaf], tree.tokens[leaf] = sizes
        tree._sum_above(n_leaves, 2 * n_leaves - 1)
        return tree

    def edit(
        self, start: int, end: int, edited_text: str, vocabulary: Vocabulary
    ) -> int:
        """Update the tree for an edit from ``start`` to ``end`` and return the number of characters re-encoded."""
        first, offset = self._leaf_at(start - 1)
        last, last_offset = self._leaf_at(end)
        region = edited_text[
            offset : last_offset + self.chars[last] + len(edited_text) - self.chars[1]
        ]
        segments = list(_iter_segment_sizes(region, vocabulary))
        while last - first + 1 < len(segments) and self.chars[last + 1 : last + 2] == [
            0
        ]:
            last += 1
        if last - first + 1 < len(segments):
            nodes = list(zip(self.chars, self.tokens))
            leaves = nodes[len(nodes) // 2 : first] + segments + nodes[last + 1 :]
            rebuilt = self.over([leaf for leaf in leaves if leaf[0]])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
        else:
            for leaf, sizes in zip_longest(
                range(first, last + 1), segments, fillvalue=(0, 0)
            ):
                self.chars[leaf], self.tokens[leaf] = sizes
            self._sum_above(first, last)
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` and its start offset, clamping to the first or last leaf."""
        node, offset = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if position >= offset + self.chars[node]:
                node, offset = node + 1, offset + self.chars[node]
        return node, offset

    def _sum_above(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def count_tokens(
    documents: DataFrame,
    edits: Column | None = None,
    trees: Column | None = None,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Count the tokens in each text before and after applying ``edits``.

    ``edits`` has type :data:`EDITS_TYPE`, with zero-based, end-exclusive code point offsets. Edits apply
    sequentially, each to the previous result. Offsets are clamped to the text, an edit with a null offset
    is skipped, and a null replacement deletes the range. ``trees`` is the ``token_tree`` returned for
    this text by a previous call with the same vocabulary. If the tree is null or its character count
    does not match the text, the full text is encoded first.

    Adds ``text`` (edited; empty if null), ``token_tree``, ``n_tokens``, ``n_tokens_before`` and
    ``n_chars_reencoded``, overwriting any existing columns with those names. Rows are processed
    independently, so null or duplicate ids have no effect. Empty input produces empty output.
    """
    edits = F.lit(None).cast(EDITS_TYPE) if edits is None else edits
    trees = F.lit(None).cast(TREE_TYPE) if trees is None else trees
    result = text_udf(
        partial(_count_batch_tokens, vocabulary or Vocabulary()), _RESULT_TYPE
    )(sanitize_text("text"), edits, trees)
    return documents.withColumns(
        {name: result[name] for name in ("text", "token_tree", *_METRIC_COLUMNS)}
    )


def _iter_segment_sizes(text: str, vocabulary: Vocabulary) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(text):
        boundary = _SEGMENT_BOUNDARY.search(text, start + SEGMENT_CHARS)
        end = boundary.start() if boundary else len(text)
        yield end - start, vocabulary.count(text[start:end])
        start = end


def _count_text_tokens(
    vocabulary: Vocabulary,
    text: str,
    edits: list[dict | None] | None,
    stored: dict | None,
) -> tuple:
    if stored and stored["chars"] and stored["chars"][1] == len(text):
        tree = SegmentTree(**stored)
    else:
        tree = SegmentTree.over(list(_iter_segment_sizes(text, vocabulary)))
    n_tokens_before = tree.tokens[1]
    n_chars_reencoded = 0
    for edit in edits or ():
        if edit and None not in (edit["start"], edit["end"]):
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["end"], start), len(text))
            text = text[:start] + (edit["replacement"] or "") + text[end:]
            n_chars_reencoded += tree.edit(start, end, text, vocabulary)
    return text, vars(tree), tree.tokens[1], n_tokens_before, n_chars_reencoded


def _count_batch_tokens(vocabulary: Vocabulary, *columns: pa.Array) -> pa.Array:
    tree_type = pa.struct(dict.fromkeys(["chars", "tokens"], pa.list_(pa.int32())))
    result_type = pa.struct(
        {"text": pa.string(), "token_tree": tree_type}
        | dict.fromkeys(_METRIC_COLUMNS, pa.int64())
    )
    return pa.array(
        [
            _count_text_tokens(vocabulary, *row)
            for row in zip(*(column.to_pylist() for column in columns))
        ],
        result_type,
    )
