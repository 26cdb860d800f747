"""Pre-tokenize texts for byte-pair encoding (BPE) without a regular expression.

The pieces match those of the GPT-2 tokenizer: the contractions 's 't 're 've 'm 'll 'd; runs of letters,
numbers or other symbols, each with an optional leading space; and runs of whitespace, whose last
character is split off when more text follows.

A small finite automaton reads the character class of each code point. Each class defines a state transition
function, and function composition is associative, so all states are computed with a vectorised parallel
prefix scan (Hillis and Steele, 1986). A piece boundary then depends only on three adjacent states.
"""

import sys
from enum import IntEnum
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from escrutinio.llm.texts import code_points, unflatten_bytes, flatten_bytes

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# Character classes. The last four are the letters that occur in contractions.
Kind = IntEnum("Kind", "SIGN NUMBER SPACE BLANK APOSTROPHE LETTER STMD RV L E", start=0)
# The state after reading a character. EDGE marks a text boundary; the last four track contraction matching.
State = IntEnum(
    "State",
    "EDGE SIGN NUMBER SPACE BLANK LETTER OPENED NEEDS_E NEEDS_L CLOSED",
    start=0,
)

_CHARS_BY_KIND = {
    Kind.SPACE: " ",
    Kind.APOSTROPHE: "'",
    Kind.STMD: "stmd",
    Kind.RV: "rv",
    Kind.L: "l",
    Kind.E: "e",
}
_CONTRACTION_TRANSITIONS = {
    (State.OPENED, Kind.STMD): State.CLOSED,
    (State.OPENED, Kind.RV): State.NEEDS_E,
    (State.OPENED, Kind.L): State.NEEDS_L,
    (State.NEEDS_E, Kind.E): State.CLOSED,
    (State.NEEDS_L, Kind.L): State.CLOSED,
}


def _next_state(state: State, kind: Kind) -> State:
    if kind == Kind.APOSTROPHE:
        return (
            State.SIGN
            if state in (State.SIGN, State.SPACE, State.OPENED)
            else State.OPENED
        )
    return (
        State[kind.name]
        if kind < Kind.LETTER
        else _CONTRACTION_TRANSITIONS.get((state, kind), State.LETTER)
    )


def _starts_piece(prev_state: State, state: State, next_state: State) -> bool:
    whitespace = (State.SPACE, State.BLANK)
    if state in whitespace:
        return prev_state not in whitespace or next_state not in (
            *whitespace,
            State.EDGE,
        )
    if state in (State.NEEDS_E, State.NEEDS_L):
        return next_state != State.CLOSED
    if state in (State.OPENED, State.CLOSED):
        return state == State.OPENED
    fallback_states = {
        State.OPENED: State.SIGN,
        State.NEEDS_E: State.LETTER,
        State.NEEDS_L: State.LETTER,
    }
    return fallback_states.get(prev_state, prev_state) not in (state, State.SPACE)


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(data & 0xC0 != 0x80)


def _classify_code_points() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_chars.encode(), np.uint8)
    characters = unflatten_bytes(data, np.append(_character_starts(data), len(data)))
    kinds = np.full(len(characters), Kind.SIGN, np.uint8)
    kinds[pc.utf8_is_alpha(characters).to_numpy(False)] = Kind.LETTER
    kinds[pc.utf8_is_numeric(characters).to_numpy(False)] = Kind.NUMBER
    kinds[_WHITE_SPACE] = Kind.BLANK
    for kind, chars in _CHARS_BY_KIND.items():
        kinds[list(map(ord, chars))] = kind
    return kinds


def _transition_functions() -> tuple[np.ndarray, np.ndarray]:
    """Return the transition functions of all code point sequences, and their composition table.

    Function k is the transition for kind k, and function len(Kind) + k is that transition at the start of a text.
    """
    functions = [tuple(_next_state(state, kind) for state in State) for kind in Kind]
    functions += [(_next_state(State.EDGE, kind),) * len(State) for kind in Kind]
    while True:
        composed = [
            tuple(second[state] for state in first)
            for first, second in product(functions, repeat=2)
        ]
        if not (new_functions := sorted(set(composed) - set(functions))):
            table = np.array(
                [functions.index(function) for function in composed], np.uint16
            )
            return np.array(functions, np.uint16), table
        functions += new_functions


class Pretokenizer:
    """A table-driven pre-tokenizer. Its lookup tables take about 1 MB; build it once and send it to the tasks."""

    def __init__(self):
        self._kinds = _classify_code_points()
        functions, self._composed = _transition_functions()
        self._is_open = (functions != functions[:, :1]).any(axis=1)
        self._outcome = functions[:, State.EDGE]
        self._starts_piece = np.array(
            [_starts_piece(*states) for states in product(State, repeat=3)]
        )
        self._n_kinds = len(Kind)
        self._n_states = len(State)

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pieces, returned as zero-copy byte slices of the input buffer."""
        codepoints, offsets = code_points(texts)
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        states = self._scan(self._kinds.take(codepoints), text_starts)
        prev_states = np.roll(states, 1)
        next_states = np.roll(states, -1)
        prev_states[text_starts] = next_states[text_starts - 1] = 0
        starts = np.flatnonzero(
            self._starts_piece.take(
                (prev_states * self._n_states + states) * self._n_states + next_states
            )
        )
        data = flatten_bytes(texts)[0]
        pieces = unflatten_bytes(
            data, np.append(_character_starts(data)[starts], len(data)), pa.binary()
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), pieces)

    def _scan(self, kinds: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the state after each code point. Prefixes that reduce to a constant function skip later passes."""
        prefixes = kinds.astype(np.uint16)
        prefixes[text_starts] += self._n_kinds
        pending = np.flatnonzero(self._is_open.take(prefixes))
        stride = 1
        while len(pending):
            composed = self._composed.take(
                prefixes[pending - stride] * len(self._outcome) + prefixes[pending]
            )
            prefixes[pending] = composed
            pending = pending[self._is_open.take(composed)]
            stride = 2 * stride
        return self._outcome.take(prefixes)
