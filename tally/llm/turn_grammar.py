"""Cheapest edits that bring sequences of turns into a legal order, by dynamic programming over a grammar.

A legal conversation is empty, or ``system`` (optional) and then one or more pairs of ``user`` and ``assistant``.  A turn can
be kept, given another role or deleted, and user or assistant turns can be inserted anywhere.

Repeated neighbours are replaced by new symbols, the most frequent first (Re-Pair), until every sequence is one symbol.
Each symbol has one matrix: for every state before and after it the least cost, how the edits rank in ASCII order among
those from the same state, and the state between its two halves.  A rule's matrix is the min-plus product of its halves'
matrices, computed once and shared by all sequences that hold the symbol.  The states between halves are the audit rope:
following them down gives the edits.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# A turn as one letter: its role's initial, ``o`` for other roles; upper case if truncated; ``x`` if it must be deleted.
TURN_LETTERS = "suaoSUAOx"
# States: nothing yet, after system, after user, after assistant.  An added turn is a user or an assistant, as the state asks.
ADDED = (2, 2, 3, 2)
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "o": {}}
# Inserted turns that complete a conversation which ends in a state.
TO_COMPLETE = np.array([0, 2, 1, 0])
STATES, NEVER = 4, 1 << 40


def _turn_matrices() -> tuple[np.ndarray, np.ndarray, list[dict[tuple[int, int], str]]]:
    """Costs, ranks and edits of every single turn; insertions go before the edit of the turn."""
    costs = np.full((len(TURN_LETTERS), STATES, STATES), NEVER)
    ranks = np.zeros_like(costs)
    edits: list[dict[tuple[int, int], str]] = []
    for t, letter in enumerate(TURN_LETTERS):
        best: dict[tuple[int, int], tuple[int, str]] = {}
        for before in range(STATES):
            state = before
            for added in range(3):
                ways = [(state, DELETE_COST, DELETE)]
                if letter != "x":
                    flaw = TRUNCATED_COST if letter.isupper() else 0
                    ways.append((ADDED[state], REROLE_COST + flaw, REROLE))
                    if state in KEPT[letter.lower()]:
                        ways.append((KEPT[letter.lower()][state], flaw, KEEP))
                for after, cost, edit in ways:
                    way = (cost + added * INSERT_COST, INSERT * added + edit)
                    best[before, after] = min(best.get((before, after), way), way)
                state = ADDED[state]
            order = sorted((way[1], after) for (start, after), way in best.items() if start == before)
            for rank, (_, after) in enumerate(order):
                ranks[t, before, after] = rank
        for place, (cost, _) in best.items():
            costs[(t, *place)] = cost
        edits.append({place: edit for place, (_, edit) in best.items()})
    return costs, ranks, edits


class _Grammar:
    """Symbols, the halves of each rule, and their matrices."""

    def __init__(self) -> None:
        self.costs, self.ranks, self.edits = _turn_matrices()
        self.halves = np.full((len(TURN_LETTERS), 2), -1)
        self.between = np.zeros_like(self.costs)

    def add(self, halves: np.ndarray) -> None:
        """Add a rule per row of ``halves``.

        Edits from one state to different states differ, and none begins another, as all end with the edit of the same
        turn.  So the first halves' ranks decide between sums of equal cost, and the second halves' only among equal first ones.
        """
        first, second = halves.T
        cost = self.costs[first][:, :, :, None] + self.costs[second][:, None, :, :]
        between = (np.minimum(cost, NEVER) * STATES + self.ranks[first][:, :, :, None]).argmin(axis=2)
        rule, before, after = np.ogrid[: len(halves), :STATES, :STATES]
        order = self.ranks[first][rule, before, between] * STATES + self.ranks[second][rule, between, after]
        cost = np.minimum(cost[rule, before, between, after], NEVER)
        order = np.where(cost < NEVER, order, STATES * STATES)
        self.costs = np.concatenate([self.costs, cost])
        self.ranks = np.concatenate([self.ranks, order.argsort(axis=2, kind="stable").argsort(axis=2, kind="stable")])
        self.between = np.concatenate([self.between, between])
        self.halves = np.concatenate([self.halves, halves])

    def audit(self, symbol: int, after: int) -> str:
        """The edits that lead from the start through a symbol to a state."""
        edits, open_parts = [], [(symbol, 0, after)]
        while open_parts:
            symbol, before, after = open_parts.pop()
            first, second = self.halves[symbol]
            if first < 0:
                edits.append(self.edits[symbol][before, after])
            else:
                between = self.between[symbol, before, after]
                open_parts += [(second, between, after), (first, before, between)]
        return "".join(edits)


def _frequent_pairs(symbols: np.ndarray, whole: np.ndarray, size: int) -> np.ndarray:
    """Pairs that occur twice or more, the most frequent first, without those that share a symbol with an earlier one."""
    pairs, counts = np.unique((symbols[:-1] * size + symbols[1:])[whole], return_counts=True)
    taken, chosen = set(), []
    for k in np.argsort(-counts, kind="stable"):
        if counts[k] < 2:
            break
        both = set(divmod(int(pairs[k]), size))
        if not both & taken:
            taken |= both
            chosen.append(pairs[k])
    return np.sort(np.array(chosen, dtype=np.int64))


def _replaced(symbols: np.ndarray, owner: np.ndarray, at: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put ``new`` symbols for the pairs that begin at ``at``, which don't overlap."""
    symbols[at] = new
    kept = np.ones(len(symbols), dtype=bool)
    kept[at + 1] = False
    return symbols[kept], owner[kept]


def cheapest_edits(sequences: Sequence[str]) -> list[tuple[int, str]]:
    """Cost and edits per sequence of :data:`TURN_LETTERS`; of equally cheap edits, the first in ASCII order."""
    lengths = np.array([len(s) for s in sequences], dtype=np.int64)
    letters = np.frombuffer("".join(sequences).encode("ascii"), dtype=np.uint8)
    table = np.zeros(128, dtype=np.int64)
    table[[ord(letter) for letter in TURN_LETTERS]] = np.arange(len(TURN_LETTERS))
    symbols, owner = table[letters], np.repeat(np.arange(len(sequences)), lengths)
    grammar, frequent = _Grammar(), True
    while len(symbols) > len(np.unique(owner)):
        size = len(grammar.halves)
        whole = owner[:-1] == owner[1:]
        pairs = symbols[:-1] * size + symbols[1:]
        chosen = _frequent_pairs(symbols, whole, size) if frequent else np.zeros(0, np.int64)
        if len(chosen):
            at = np.flatnonzero(whole & np.isin(pairs, chosen))
        else:
            # Nothing repeats any more: join the rest two by two.
            frequent = False
            first = np.searchsorted(owner, owner[:-1])
            at = np.flatnonzero(whole & ((np.arange(len(whole)) - first) % 2 == 0))
            chosen = np.unique(pairs[at])
        # In a run of one symbol, every other pair counts.
        run = np.concatenate([[True], np.diff(at) > 1]) if len(at) else np.zeros(0, bool)
        start = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - start) % 2 == 0]
        rules = size + np.searchsorted(chosen, pairs[at])
        grammar.add(np.stack(np.divmod(chosen, size), axis=1))
        symbols, owner = _replaced(symbols, owner, at, rules)
    results = [(0, "")] * len(sequences)
    for symbol, sequence in zip(symbols.tolist(), owner.tolist()):
        total = grammar.costs[symbol, 0] + TO_COMPLETE * INSERT_COST
        after = int((total * STATES + grammar.ranks[symbol, 0]).argmin())
        results[sequence] = (int(total[after]), grammar.audit(symbol, after) + INSERT * int(TO_COMPLETE[after]))
    return results
