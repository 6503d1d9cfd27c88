"""Cheapest edits that bring sequences of turns into order, shared between sequences by a grammar.

A turn is a number: 0 to 3 for the roles system, user, assistant and any other, plus 4 if its text is cut
off, or DELETE if it has to go. Pairs of turns that occur often become rules (Re-Pair), pairs of rules
again, and what a rule costs from any state to any other is worked out once for all conversations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

DELETE = 8
_TURNS = 9
_COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
_CUT_OFF = 3  # for a turn that stays though its text is cut off
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (2, 2): 3, (3, 1): 2}
#: How many inserted turns lead from one state to another.
_INSERTS = {(0, 0): 0, (0, 2): 1, (0, 3): 2, (1, 1): 0, (1, 2): 1, (1, 3): 2, (2, 2): 0, (2, 3): 1, (3, 3): 0, (3, 2): 1}
_LAST = {0: 0, 1: 2, 2: 1, 3: 0}  # turns to insert at the end

Rope = str | tuple  # the initials of edits: a string, or two ropes after each other
Matrix = dict[tuple[int, int], tuple[int, Rope]]  # the cheapest edits from state to state


def grammar(sequences: list[bytes]) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Rules for pairs of symbols that come more than once, and the sequences written with them.

    Rule i is symbol ``_TURNS + i``. Every round replaces the most frequent pairs, none of which shares a
    symbol with another, until no pair is left that comes twice.
    """
    text = np.frombuffer(b"\xff".join(sequences), np.uint8).astype(np.int64)
    text[text == 255] = -1
    rules: list[tuple[int, int]] = []
    while len(text) > 1:
        size = _TURNS + len(rules)
        inside = np.flatnonzero((text[:-1] >= 0) & (text[1:] >= 0))
        pairs, counts = np.unique(text[inside] * size + text[inside + 1], return_counts=True)
        often = np.flatnonzero(counts > 1)
        used: set[int] = set()
        names = np.full(size, -1)  # by first symbol
        second = np.full(size, -1)
        for pair in pairs[often[np.argsort(-counts[often], kind="stable")]].tolist():
            a, b = divmod(pair, size)
            if a not in used and b not in used:
                used |= {a, b}
                names[a], second[a] = _TURNS + len(rules), b
                rules.append((a, b))
        if not used:
            break
        at = inside[second[text[inside]] == text[inside + 1]]
        same = text[at] == text[at + 1]  # in a run of one symbol, every other pair
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, at, 0))
        at = at[~same | ((at - run) % 2 == 0)]
        text[at] = names[text[at]]
        text = np.delete(text, at + 1)
    ends = np.flatnonzero(text < 0)
    return rules, [part[part >= 0].tolist() for part in np.split(text, ends)]


def letters(rope: Rope) -> Iterator[str]:
    """The strings that a rope is made of, in order."""
    stack = [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            yield top
        else:
            stack += top[::-1]


def _before(a: Rope, b: Rope) -> bool:
    """Whether ``a`` comes first in ASCII order. Equally cheap edits of the same turns never begin each other."""
    one, two = (iter(c for s in letters(x) for c in s) for x in (a, b))
    return next((x < y for x, y in zip(one, two) if x != y), False)


def _keep(out: Matrix, key: tuple[int, int], cost: int, rope: Rope) -> None:
    old = out.get(key)
    if old is None or cost < old[0] or cost == old[0] and _before(rope, old[1]):
        out[key] = cost, rope


def turn(symbol: int) -> Matrix:
    """Edits of one turn, with turns inserted before it."""
    out: Matrix = {}
    for (start, state), count in _INSERTS.items():
        before = count * _COSTS["I"]
        _keep(out, (start, state), before + _COSTS["D"], "I" * count + "D")
        for role in range(3) if symbol != DELETE else ():
            edit = "K" if role == symbol % 4 else "R" if role else ""  # no turn is made a system turn
            if edit and (state, role) in _NEXT:
                _keep(out, (start, _NEXT[state, role]), before + _COSTS[edit] + _CUT_OFF * (symbol // 4), "I" * count + edit)
    return out


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest edits of two stretches after each other: a matrix product of minimum and sum."""
    out: Matrix = {}
    for (i, k), (cost, rope) in first.items():
        for j in range(4):
            if (k, j) in second:
                _keep(out, (i, j), cost + second[k, j][0], (rope, second[k, j][1]))
    return out


def cheapest_edits(sequences: list[bytes]) -> list[tuple[int, str]]:
    """Cost and initials (Keep, Rerole, Delete, Insert) of the cheapest edits of each sequence.

    Afterwards it is empty, or user and assistant take turns, beginning with a user after at most one system
    turn and ending with an assistant. Of equally cheap edits, the first in ASCII order are taken.
    """
    if not sequences:
        return []
    rules, written = grammar(sequences)
    matrices = [turn(s) for s in range(_TURNS)]
    for a, b in rules:
        matrices.append(product(matrices[a], matrices[b]))
    out = []
    for symbols in written:
        total: Matrix = {(0, 0): (0, "")}
        for symbol in symbols:
            total = product(total, matrices[symbol])
        ends: Matrix = {}
        for (_, state), (cost, rope) in total.items():
            _keep(ends, (0, 0), cost + _COSTS["I"] * _LAST[state], (rope, "I" * _LAST[state]))
        cost, rope = ends[0, 0]
        out.append((cost, "".join(letters(rope))))
    return out
