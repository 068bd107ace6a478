"""Cutting texts into pre-tokens with a finite-state machine, for many texts at once.

The machine reads classes of characters and cuts as this pattern does:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

The state in which a character is read depends on all characters before it, so a long text
would have to be read in one go. Instead it is laid out in chunks that are read side by
side from every possible state. That gives each chunk a map from the state before it to
the state after it. Maps compose, and a prefix scan over them gives the true state at the
start of each chunk in a logarithmic number of steps.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import regex

from bizlens.llm.words import Pieces, hashes, mix

CHUNK = 256
# Classes of characters: those that a contraction needs have one of their own.
SPACE, BLANK, LETTER, DIGIT, MARK, QUOTE, S_T_M_D, R_V, L, E, END = range(11)
# States: what the pre-token read last is, or may become.
START, WORD, NUMBER, MARKS, ONE_SPACE, ONE_BLANK, SPACES, BLANKS, QUOTED, QUOTED_R_V, QUOTED_L = range(11)
BEFORE, BEFORE_LAST = 1, 2  # a transition may cut before its character and before the one that came last


def _transition(state: int, kind: int) -> tuple[int, int]:
    """The next state, and where to cut."""
    if kind == END:
        return START, BEFORE | BEFORE_LAST * (state in (QUOTED_R_V, QUOTED_L))
    letter = kind in (LETTER, S_T_M_D, R_V, L, E)
    joined = WORD if letter else NUMBER if kind == DIGIT else MARKS
    fresh = {SPACE: ONE_SPACE, BLANK: ONE_BLANK, QUOTE: QUOTED}.get(kind, joined)
    if state in (QUOTED_R_V, QUOTED_L):
        if (state, kind) in ((QUOTED_R_V, E), (QUOTED_L, L)):
            return START, 0
        return (WORD, BEFORE_LAST) if letter else (fresh, BEFORE_LAST | BEFORE)
    if state == QUOTED and letter:
        return {S_T_M_D: (START, 0), R_V: (QUOTED_R_V, 0), L: (QUOTED_L, 0)}.get(kind, (WORD, BEFORE))
    if state in (ONE_SPACE, ONE_BLANK, SPACES, BLANKS):
        if kind in (SPACE, BLANK):
            return SPACES if kind == SPACE else BLANKS, 0
        if state == ONE_SPACE:
            return joined, 0
        return (joined, BEFORE_LAST) if state == SPACES else (fresh, BEFORE | BEFORE_LAST * (state == BLANKS))
    goes_on = {WORD: letter, NUMBER: kind == DIGIT, MARKS: kind in (MARK, QUOTE), QUOTED: kind in (MARK, QUOTE)}
    return (joined, 0) if goes_on.get(state) else (fresh, BEFORE)


@lru_cache(maxsize=1)
def _machine() -> tuple[np.ndarray, np.ndarray]:
    """Next states and cuts, by state and class."""
    table = np.array([[_transition(s, k) for k in range(END + 1)] for s in range(QUOTED_L + 1)], np.uint8)
    return table[..., 0].copy(), table[..., 1].copy()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of each code point."""
    every = "".join(map(chr, [*range(0xD800), *[0] * 0x800, *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, MARK, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (BLANK, r"\s+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start() : found.end()] = kind
    for kind, of in ((SPACE, " "), (QUOTE, "'"), (S_T_M_D, "stmd"), (R_V, "rv"), (L, "l"), (E, "e")):
        kinds[list(map(ord, of))] = kind
    return kinds


def states(kinds: np.ndarray) -> np.ndarray:
    """The state in which each class of ``kinds`` is read, from START on."""
    table, _ = _machine()
    n_states = len(table)
    chunks = -(-len(kinds) // CHUNK)
    laid = np.full(chunks * CHUNK, END, np.uint8)
    laid[: len(kinds)] = kinds
    laid = np.ascontiguousarray(laid.reshape(chunks, CHUNK).T).astype(np.int64)
    flat = np.ascontiguousarray(table.T).reshape(-1)  # by class, then state

    maps = np.repeat(np.arange(n_states, dtype=np.uint8)[:, None], chunks, axis=1)
    for row in laid:
        maps = flat.take(row * n_states + maps)
    reach = 1
    while reach < chunks:  # maps[:, i] becomes the map of all chunks up to i
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].astype(np.int64), axis=0)
        reach *= 2

    out = np.empty((CHUNK, chunks), np.uint8)
    out[0] = np.r_[START, maps[START, :-1]]
    for i in range(CHUNK - 1):
        out[i + 1] = flat.take(laid[i] * n_states + out[i])
    return out.T.reshape(-1)[: len(kinds)]


@lru_cache(maxsize=1)
def _character_values() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=np.uint64))


def pretokens(texts: list[str]) -> tuple[Pieces, str]:
    """The pre-tokens of ``texts``; their places are those of characters in the string that is returned too."""
    joined = "\0".join([*texts, ""])
    data = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    after = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    kinds = _classes()[data]
    kinds[after - 1] = END
    cuts = _machine()[1][states(kinds), kinds]
    begins = (cuts & BEFORE) > 0
    begins[:-1] |= (cuts[1:] & BEFORE_LAST) > 0
    start = np.flatnonzero(begins)
    end = np.r_[start[1:], len(data)][: len(start)]
    values = _character_values()[data]
    values[after - 1] = 0
    found = hashes(values, start)
    inside = kinds[start] != END
    start, end, found = start[inside], end[inside], found[inside]
    return Pieces(data, start, end, np.searchsorted(after, start, side="right"), found, len(texts)), joined


def distinct(pieces: Pieces, joined: str) -> tuple[list[str], np.ndarray]:
    """The distinct pre-tokens, and for each pre-token its place among them."""
    _, at, place = np.unique(pieces.hash, return_index=True, return_inverse=True)
    return [joined[a:b] for a, b in zip(pieces.start[at].tolist(), pieces.end[at].tolist())], place
