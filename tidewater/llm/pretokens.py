"""Splitting text into pre-tokens with array operations instead of a regular expression.

The split rule, as used by public byte-level BPE vocabularies:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every code point maps to a symbol: letter, number, blank before a non-blank, and so
on.  Each symbol is a function on the few states that a scan can be in (inside a
word, after a joining space, inside a contraction).  Composing functions is
associative, and all compositions together are a small closed set.  So the states
of a whole batch come from a blocked prefix scan over small numbers, and a
pre-token begins wherever a state says so.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

#: Code points of the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]

LETTER, NUMBER, OTHER, SPACE, BLANK, INNER, SHORT, LONG = range(8)
"""Symbols: the first three are classes; SPACE is U+0020 and BLANK another blank, each before
a non-blank; INNER is a blank before a blank or the end; SHORT and LONG are apostrophes before
one or two letters that form a contraction with them."""

START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINING, IN_BLANKS, ONE_MORE, TWO_MORE = range(8)
"""States after a code point: what its pre-token can go on with.  START: with nothing."""

ROWS = 64


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """State after a symbol, and whether a pre-token begins at it."""
    if state == TWO_MORE:
        return ONE_MORE, False
    if state == ONE_MORE:
        return START, False
    if symbol in (SHORT, LONG) and state not in (IN_OTHERS, JOINING):
        return (ONE_MORE if symbol == SHORT else TWO_MORE), True
    if symbol in (SHORT, LONG):
        symbol = OTHER
    if symbol in (LETTER, NUMBER, OTHER):
        inside = (IN_LETTERS, IN_NUMBERS, IN_OTHERS)[symbol]
        return inside, state not in (inside, JOINING)
    if symbol == INNER:
        return IN_BLANKS, state != IN_BLANKS
    return (JOINING if symbol == SPACE else START), True


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Functions per symbol, their compositions, their values, and where pre-tokens begin."""
    functions = [tuple(_step(s, x)[0] for s in range(8)) for x in range(8)]
    known = {f: i for i, f in enumerate(dict.fromkeys(functions))}
    queue = list(known)
    for f in queue:
        for g in list(dict.fromkeys(functions)):
            if (h := tuple(g[f[s]] for s in range(8))) not in known:
                known[h] = len(known)
                queue.append(h)
    every = np.array(list(known), np.uint8)
    then = np.array([[known[tuple(g[f].tolist())] for g in every] for f in every], np.uint16)
    begins = np.array([[_step(s, x)[1] for x in range(8)] for s in range(8)], bool)
    return np.array([known[f] for f in functions], np.uint16), then, every, begins


@cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or INNER (any blank) for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1
    )
    table[WHITE_SPACE] = INNER
    return table


def _scan(symbols: np.ndarray) -> np.ndarray:
    """State before every symbol; a scan starts in START."""
    of_symbol, then, values, _ = _tables()
    n = len(symbols)
    width = -(-n // ROWS)
    padded = np.zeros(ROWS * width, np.uint16)
    padded[:n] = of_symbol[symbols]
    steps = np.ascontiguousarray(padded.reshape(width, ROWS).T)
    for i in range(1, ROWS):
        steps[i] = then[steps[i - 1], steps[i]]
    ends = steps[-1].tolist()
    state, table = START, values.tolist()
    entering = bytearray(width)
    for i, f in enumerate(ends):
        entering[i] = state
        state = table[f][state]
    entered = np.frombuffer(entering, np.uint8)
    after = values[steps, entered[None, :]]
    before = np.empty_like(after)
    before[0] = entered
    before[1:] = after[:-1]
    return before.T.reshape(-1)[:n]


def pretoken_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in the code points of several texts put together.

    ``text_starts`` are the positions of the texts' first code points; every text starts anew,
    and empty texts add nothing.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    # a closing mark after each text keeps contractions, blanks and states from reaching the next one
    ends = np.append(text_starts[1:], n)
    gaps = np.arange(len(ends)) + ends
    spaced = np.full(n + len(ends), -1, np.int32)
    real = np.ones(len(spaced), bool)
    real[gaps] = False
    spaced[real] = points
    classes = np.append(_classes()[np.maximum(spaced, 0)], OTHER)
    classes[gaps] = INNER
    symbols = classes[:-1].copy()
    blank = classes == INNER
    last = np.flatnonzero(blank[:-1] & ~blank[1:])
    symbols[last] = np.where(spaced[last] == 32, SPACE, BLANK)
    symbols[gaps] = BLANK
    quotes = np.flatnonzero(spaced == 39)
    if len(quotes):
        follow = np.concatenate([spaced, [-1, -1]])
        a, b = follow[quotes + 1], follow[quotes + 2]
        single = np.isin(a, [ord(c) for c in "stmd"])
        double = np.isin(a * 256 + b, [ord(x) * 256 + ord(y) for x, y in ("re", "ve", "ll")])
        symbols[quotes[single]] = SHORT
        symbols[quotes[double]] = LONG
    states = _scan(symbols)
    starts = _tables()[3][states, symbols]
    return np.flatnonzero(starts[real])
