"""Build suffix automata and count phrases by cross-parsing other texts (Ziv and Merhav, 1993)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from wrackline.llm.arrays import sizes_to_offsets, list_sums

# Texts are split into lanes of this many bytes and parsed in lockstep, so the step count is independent of text length.
LANE_BYTES = 256


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Build the suffix automaton of ``text`` and return its (state, byte, next state) edges. The initial state is 0."""
    edges: list[dict[int, int]] = [{}]
    links, depths, last = [-1], [0], 0

    def add_state(depth: int, link: int, outgoing: dict[int, int]) -> int:
        depths.append(depth)
        links.append(link)
        edges.append(outgoing)
        return len(edges) - 1

    for byte in text:
        state, last = last, add_state(depths[last] + 1, 0, {})
        while state >= 0 and edges[state].setdefault(byte, last) == last:
            state = links[state]
        if state < 0:
            continue
        links[last] = target = edges[state][byte]
        if depths[target] > depths[state] + 1:
            links[last] = links[target] = add_state(
                depths[state] + 1, links[target], dict(edges[target])
            )
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte], state = links[last], links[state]
    return np.array(
        [
            (state, *edge)
            for state, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ],
        np.int32,
    )


class Lanes:
    """Texts split into zero-padded lanes. Each text starts a new lane and must not contain NUL bytes."""

    def __init__(self, texts: Sequence[bytes]):
        lane_counts = [-(-len(text) // LANE_BYTES) for text in texts]
        padded = b"".join(
            text.ljust(count * LANE_BYTES, b"\0")
            for text, count in zip(texts, lane_counts)
        )
        self.bounds = sizes_to_offsets(lane_counts)
        self.by_step = (
            np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.copy().tobytes()
        )


class PhraseParser:
    """Greedily parses texts into the longest phrases that an automaton matches.

    A byte outside the automaton's alphabet forms its own phrase, so no phrase spans one. The restart
    after a failed match is precomputed in the transition table, so parsing takes one lookup per byte.
    """

    _FILLER, _UNKNOWN = 0, 1

    def __init__(self, edges: np.ndarray):
        states, symbols, targets = edges.T
        alphabet = np.unique(symbols)
        columns = np.full(256, self._UNKNOWN, np.uint8)
        columns[0], columns[alphabet] = self._FILLER, np.arange(len(alphabet)) + 2
        width = len(alphabet) + 2
        n_states = targets.max() + 1

        # Each entry is twice the next state's row offset, plus 1 if the transition starts a phrase.
        restart = np.ones(width, np.int32)
        restart[columns[symbols[states == 0]]] += 2 * width * targets[states == 0]
        table = np.tile(restart, (n_states, 1))
        table[states, columns[symbols]] = 2 * width * targets + (states == 0)
        table[:, self._FILLER] = 2 * width * np.arange(n_states)
        self._columns = columns.tobytes()
        self._table = table.ravel()

    def count(self, lanes: Lanes) -> np.ndarray:
        """Return the number of phrases in each text."""
        steps = np.frombuffer(lanes.by_step.translate(self._columns), np.uint8).reshape(
            LANE_BYTES, -1
        )
        transitions, n_phrases = np.zeros((2, steps.shape[1]), np.int32)
        for columns in steps:
            transitions = self._table.take((transitions >> 1) + columns)
            n_phrases += transitions & 1
        return list_sums(n_phrases, lanes.bounds)
