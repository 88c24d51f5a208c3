"""Cross-parsing (Ziv and Merhav, 1993): greedily split a text into substrings of a reference."""

from __future__ import annotations

import numpy as np

from comeback.llm.text import Ragged, sizes_to_bounds

# Window size in bytes. Parsing is vectorised across windows; the size does not affect the result.
WINDOW = 256

# Pads the last window of each text. This byte never occurs in UTF-8.
_PADDING = 0xFF


def build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return the suffix automaton's transitions. Paths from state 0 match the substrings."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, length = [-1], [0]
    last = 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][byte]
        if length[target] > length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            length.append(length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    return transitions


def build_window_matrix(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one column per window, and each text's column offsets."""
    window_counts = -(-texts.sizes // WINDOW)
    run_lengths = np.column_stack(
        [texts.sizes, window_counts * WINDOW - texts.sizes]
    ).ravel()
    padded = np.full(run_lengths.sum(), _PADDING, np.uint8)
    padded[np.repeat(np.tile([True, False], len(window_counts)), run_lengths)] = (
        texts.values
    )
    return np.ascontiguousarray(padded.reshape(-1, WINDOW).T), sizes_to_bounds(
        window_counts
    )


class CrossParser:
    """Phrase counter backed by the transition table of a reference's suffix automaton.

    A mismatch starts a new phrase, and each symbol has an extra phrase-start state. These states
    come first in the table, so the phrase count is the number of visits to states below the root.
    """

    def __init__(self, reference: bytes) -> None:
        alphabet = sorted(set(reference))
        unknown = len(alphabet)
        padding = len(alphabet) + 1
        width, root = padding + 1, padding
        self._symbols = np.full(256, unknown, np.int32)
        self._symbols[[*alphabet, _PADDING]] = [*range(unknown), padding]

        transitions = build_suffix_automaton(reference)
        edges = [
            (state, *edge)
            for state, out in enumerate(transitions)
            for edge in out.items()
        ]
        sources, edge_bytes, targets = np.array(edges).T
        table = np.tile(np.arange(width, dtype=np.int32), (root + len(transitions), 1))
        table[root + sources, self._symbols[edge_bytes]] = root + targets
        table[:unknown] = table[table[root, :unknown]]
        table[root] = np.arange(width)
        table *= width
        self._table = table.ravel()
        self._root = root * width

    def phrases(self, windows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Count the phrases in each text, given the output of ``build_window_matrix``.

        Each window is parsed independently, then corrected for the phrase carried over from the
        previous window, so the count matches a sequential parse of the whole text. A byte missing
        from the reference counts as one phrase.
        """
        end_states = np.full(windows.shape[1], self._root, np.int32)
        counts = np.zeros(windows.shape[1], np.int32)
        for row in windows:
            end_states = self._table.take(end_states + self._symbols.take(row))
            counts += end_states < self._root
        is_continuation = np.ones(len(end_states) + 1, bool)
        is_continuation[bounds] = False
        start_states = np.append(self._root, end_states)
        # On periodic text the two parses may never converge, leaving later start states stale.
        for idx in (
            self._mend(windows, np.flatnonzero(is_continuation), counts, end_states) + 1
        ):
            while is_continuation[idx] and start_states[idx] != end_states[idx - 1]:
                start_states[idx] = end_states[idx - 1]
                counts[idx], end_states[idx] = self._walk(
                    windows[:, idx], int(start_states[idx])
                )
                idx += 1
        return Ragged(counts, bounds).sums()

    def _mend(
        self,
        windows: np.ndarray,
        pending: np.ndarray,
        counts: np.ndarray,
        end_states: np.ndarray,
    ) -> np.ndarray:
        """Reparse each ``pending`` window from the previous window's end state.

        Updates ``counts`` and ``end_states`` in place. The new parse usually converges with the
        original quickly and is identical from then on. Returns the indices of unconverged windows.
        """
        original = np.full(len(pending), self._root, np.int32)
        resumed = end_states[pending - 1]
        for row in windows:
            if not len(pending):
                break
            symbols = self._symbols.take(row.take(pending))
            original = self._table.take(original + symbols)
            resumed = self._table.take(resumed + symbols)
            counts[pending] += np.subtract(
                resumed < self._root, original < self._root, dtype=np.int32
            )
            differs = original != resumed
            pending = pending[differs]
            original = original[differs]
            resumed = resumed[differs]
        end_states[pending] = resumed
        return pending

    def _walk(self, window: np.ndarray, state: int) -> tuple[int, int]:
        """Parse one window and return the number of phrases starting in it and its end state."""
        table, count = memoryview(self._table), 0
        for symbol in self._symbols.take(window).tolist():
            state = table[state + symbol]
            count += state < self._root
        return count, state
