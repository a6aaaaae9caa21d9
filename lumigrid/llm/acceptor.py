"""The minimal acceptor of a word list, and its composition with a one-edit transducer."""

from collections.abc import Iterator, Sequence
from os.path import commonprefix

# Label of the end-of-word arc. It sorts before every letter.
END = ""
FINAL = 0

Arcs = dict[str, tuple[int, int]]


class Acceptor:
    """Minimal deterministic automaton that accepts exactly a sorted list of distinct words.

    States are merged incrementally as words are added (Daciuk et al., 2000). Each arc stores its
    target state and an offset: the number of words that leave its source state by earlier arcs.
    The offsets along a path sum to the word's index in the list (Lucchesi and Kowaltowski, 1993),
    so traversals never need to reconstruct a word.
    """

    def __init__(self, words: Sequence[str]) -> None:
        self.arcs: list[Arcs] = [{}]
        self._word_counts = [1]
        self._states: dict[tuple, int] = {}
        path, previous = [{}], ""
        for word in words:
            prefix_length = len(commonprefix([previous, word]))
            self._close(path, previous[prefix_length:])
            path.extend({} for _ in word[prefix_length:])
            path[-1][END], previous = FINAL, word
        self._close(path, previous)
        self.initial = self._state(path.pop())

    def _close(self, path: list[dict[str, int]], suffix: str) -> None:
        """Minimize the pending states along ``suffix``, which no later word can reach."""
        for letter in reversed(suffix):
            state = self._state(path.pop())
            path[-1][letter] = state

    def _state(self, targets: dict[str, int]) -> int:
        state = self._states.setdefault(tuple(targets.items()), len(self.arcs))
        if state == len(self.arcs):
            arcs, offset = {}, 0
            for letter, target in targets.items():
                arcs[letter] = target, offset
                offset += self._word_counts[target]
            self.arcs.append(arcs)
            self._word_counts.append(offset)
        return state

    def one_edit_pairs(self) -> Iterator[tuple[int, int, int]]:
        """Yield both word indices (shorter first) and the edit position of each one-edit pair.

        Pairs are the paths through the composition of this acceptor, a one-edit transducer and this
        acceptor again. The transducer copies a prefix, substitutes or inserts one letter, and
        copies the suffix. It edits at the first position where two words differ and substitutes
        only later letters, so each pair has exactly one path; a deletion is an insertion with the
        two words swapped.
        """
        stack = [(self.initial, 0, 0)]
        while stack:
            state, index, position = stack.pop()
            arcs = self.arcs[state]
            stack.extend(
                (target, index + offset, position + 1)
                for target, offset in arcs.values()
            )
            if len(arcs) > 1:
                for in_offset, out_offset in self._copy_to_end(list(self._edits(arcs))):
                    yield index + in_offset, index + out_offset, position

    def _edits(self, arcs: Arcs) -> Iterator[tuple[int, int, int, int]]:
        """Yield the input and output states reached by one edit, each with its index offset."""
        for out_letter, (out_state, out_offset) in arcs.items():
            for in_letter, in_arc in arcs.items():
                if END < in_letter < out_letter:
                    yield *in_arc, out_state, out_offset
                if in_letter != out_letter and (
                    next_arc := self.arcs[out_state].get(in_letter)
                ):
                    yield *in_arc, next_arc[0], out_offset + next_arc[1]

    def _copy_to_end(
        self, pairs: list[tuple[int, int, int, int]]
    ) -> Iterator[tuple[int, int]]:
        """Yield the final index offsets for every suffix that both states of a pair accept."""
        while pairs:
            in_state, in_offset, out_state, out_offset = pairs.pop()
            if in_state == FINAL:
                yield in_offset, out_offset
            in_arcs = self.arcs[in_state]
            out_arcs = self.arcs[out_state]
            for letter in in_arcs.keys() & out_arcs.keys():
                (in_next, in_delta), (out_next, out_delta) = (
                    in_arcs[letter],
                    out_arcs[letter],
                )
                pairs.append(
                    (in_next, in_offset + in_delta, out_next, out_offset + out_delta)
                )
