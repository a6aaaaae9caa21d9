"""Word-level suffix automaton (Blumer et al., 1985) over a set of passages, stored as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _split(passages: pa.Array) -> tuple[pa.Array, np.ndarray]:
    word_lists = pc.split_pattern(passages, " ")
    return word_lists.flatten(), word_lists.offsets.to_numpy().astype(np.int64)


def _states(
    symbols: list[int], doc_ids: list[int]
) -> tuple[list[dict], list[int], list, list]:
    """Build states online, returning their transitions, suffix links, max lengths and first doc ids."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    first_ids = [0]
    last = 0
    for symbol, doc_id in zip(symbols, doc_ids):
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(lengths[state] + 1)
        first_ids.append(doc_id)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        first_ids.append(first_ids[target])
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]
        links[target] = links[last] = clone
    return transitions, links, lengths, first_ids


class SuffixAutomaton(NamedTuple):
    """Index of every contiguous word sequence in the passages and the smallest doc id containing it.

    For n words there are fewer than 2n states and 3n transitions. Each transition is keyed by
    ``state * len(vocabulary) + symbol``. Words are compared bytewise, so there are no false positives.
    """

    vocabulary: pa.Array
    move_keys: np.ndarray
    move_targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    first_ids: np.ndarray

    @classmethod
    def build(cls, passages: pa.Array, doc_ids: np.ndarray) -> SuffixAutomaton:
        """Build an automaton from one or more passages of words separated by single spaces."""
        order = np.argsort(doc_ids, kind="stable")
        words, offsets = _split(passages.take(order))
        words = words.dictionary_encode()
        # Terminate each passage with a sentinel symbol so that matches cannot cross passages.
        symbols = np.insert(words.indices.to_numpy(), offsets[1:], -1)
        symbol_doc_ids = np.repeat(doc_ids[order], np.diff(offsets) + 1)
        transitions, links, lengths, first_ids = _states(
            symbols.tolist(), symbol_doc_ids.tolist()
        )

        sources = np.repeat(
            np.arange(len(transitions)), [len(edges) for edges in transitions]
        )
        labels = np.array([symbol for edges in transitions for symbol in edges])
        targets = np.int32(
            [target for edges in transitions for target in edges.values()]
        )[labels >= 0]
        keys = (sources * len(words.dictionary) + labels)[labels >= 0]
        order = np.argsort(keys)
        state_arrays = np.int32(links), np.int32(lengths), np.int64(first_ids)
        return cls(words.dictionary, keys[order], targets[order], *state_arrays)

    def matching_statistics(
        self, passages: pa.Array, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match ending at each word, and the passages' word offsets.

        Only matches in documents with a smaller id count. The scan is vectorised across passages: at
        each step, a passage either consumes its next word or follows a suffix link to a shorter match.
        """
        words, offsets = _split(passages)
        symbols = pc.index_in(words, value_set=self.vocabulary).fill_null(-1).to_numpy()
        match_lengths = np.zeros(len(symbols), np.int64)
        positions, ends = offsets[:-1], offsets[1:]
        states = np.zeros_like(positions)
        current_lengths = np.zeros_like(positions)
        while len(positions):
            symbol = symbols[positions]
            keys = states * len(self.vocabulary) + symbol
            key_indices = np.minimum(
                np.searchsorted(self.move_keys, keys), len(self.move_keys) - 1
            )
            targets = self.move_targets[key_indices]
            can_extend = (symbol >= 0) & (self.move_keys[key_indices] == keys)
            can_extend &= self.first_ids[targets] < doc_ids
            needs_fallback = ~can_extend & (symbol >= 0) & (states > 0)
            states = np.where(
                can_extend, targets, self.links[states] * needs_fallback
            ).astype(np.int64)
            current_lengths = np.where(
                can_extend, current_lengths + 1, self.lengths[states]
            )
            match_lengths[positions] = current_lengths
            positions = positions + ~needs_fallback
            is_active = positions < ends
            positions = positions[is_active]
            ends = ends[is_active]
            doc_ids = doc_ids[is_active]
            states = states[is_active]
            current_lengths = current_lengths[is_active]
        return match_lengths, offsets

    def maximal_matches(
        self, passages: pa.Array, doc_ids: np.ndarray, min_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, start and end of each maximal match of ``min_words`` or more words."""
        match_lengths, offsets = self.matching_statistics(passages, doc_ids)
        last_positions = np.flatnonzero(
            (match_lengths >= min_words) & (np.diff(match_lengths, append=0) <= 0)
        )
        passage_indices = np.searchsorted(offsets, last_positions, "right") - 1
        ends = last_positions + 1 - offsets[passage_indices]
        return passage_indices, ends - match_lengths[last_positions], ends
