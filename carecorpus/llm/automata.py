"""Vectorized execution of a deterministic finite automaton (DFA) over a long array of symbols."""

import numpy as np

_SYMBOLS_PER_LANE = 256


class Automaton:
    """A DFA defined by a transition table indexed by (state, symbol). The initial state is 0."""

    def __init__(self, transitions: np.ndarray):
        self._width = transitions.shape[1]
        # Store states as row offsets, so that a transition takes one addition and one lookup.
        self._table = (transitions.astype(np.int32) * self._width).ravel()

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol.

        The input is split into lanes that run speculatively in lockstep, all from state 0. Each
        lane is then rerun from the previous lane's final state until it converges with its first
        pass, which takes a few symbols for text. Any remaining errors are corrected sequentially.
        """
        padding = -len(symbols) % _SYMBOLS_PER_LANE
        symbol_matrix = (
            np.pad(symbols, (0, padding)).reshape(-1, _SYMBOLS_PER_LANE).T.copy()
        )
        states = np.empty(symbol_matrix.shape, np.int32)
        current = np.zeros(symbol_matrix.shape[1], np.int32)
        for step, row in enumerate(symbol_matrix):
            current = states[step] = self._table.take(current + row)

        active_lanes = np.arange(1, symbol_matrix.shape[1])
        current = current[:-1]
        for step, row in enumerate(symbol_matrix):
            current = self._table.take(current + row[active_lanes])
            mismatched = current != states[step, active_lanes]
            active_lanes = active_lanes[mismatched]
            current = current[mismatched]
            if not len(active_lanes):
                break
            states[step, active_lanes] = current

        state_path = states.T.ravel()[: len(symbols)]
        for lane in active_lanes.tolist():
            self._mend(
                memoryview(state_path),
                memoryview(symbols),
                (lane + 1) * _SYMBOLS_PER_LANE,
            )
        return state_path // self._width

    def _mend(self, state_path: memoryview, symbols: memoryview, start: int) -> None:
        table = memoryview(self._table)
        for position in range(start, len(symbols)):
            state = table[state_path[position - 1] + symbols[position]]
            if state == state_path[position]:
                return
            state_path[position] = state
