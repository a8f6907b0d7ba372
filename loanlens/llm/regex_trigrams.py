"""Which three-letter strings a text must hold for a regular expression to match it.

A query is a list of clauses, all of which must hold; a clause is a list of alternatives, one of which
must; an alternative is a set of trigrams that all occur. An expression without a mandatory trigram has
no clauses, and every text is a candidate for it.
"""

from __future__ import annotations

from re import _constants as ops
from re import _parser as parser

#: Beyond this many spellings a part of an expression counts as unknown text.
MAX_SPELLINGS = 64
Clause = list[frozenset[str]]


def _spellings(item: tuple) -> set[str] | None:
    """Every string that one part of a parsed expression can match, lower-cased, or None if there are too many."""
    kind, value = item
    if kind is ops.LITERAL:
        return {chr(value).lower()}
    if kind is ops.IN and all(k is ops.LITERAL for k, _ in value):
        return {chr(c).lower() for _, c in value}
    if kind is ops.SUBPATTERN:
        return _sequence(value[3])
    if kind is ops.BRANCH:
        found = [_sequence(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind is ops.MAX_REPEAT and value[1] == 1:
        once = _sequence(value[2])
        return once if once is None or value[0] else once | {""}
    return None


def _sequence(items) -> set[str] | None:
    found = {""}
    for item in items:
        nxt = _spellings(item)
        if nxt is None or len(found) * len(nxt) > MAX_SPELLINGS:
            return None
        found = {a + b for a in found for b in nxt}
    return found


def trigram_query(pattern: str) -> list[Clause]:
    """The query of one regular expression, for lower-cased text."""
    clauses: list[Clause] = []

    def close(run: set[str]) -> None:
        if run and all(len(x) >= 3 for x in run):
            clauses.append(sorted({frozenset(x[i:i + 3] for i in range(len(x) - 2)) for x in run}, key=sorted))

    def walk(items) -> None:
        run = {""}
        for item in items:
            nxt = _spellings(item)
            # Optional marks between words would only multiply the spellings, so a run ends at them.
            if nxt is None or "" in nxt or len(run) * len(nxt) > MAX_SPELLINGS:
                close(run)
                run = {""}
                if item[0] is ops.SUBPATTERN and nxt is None:
                    walk(item[1][3])
            else:
                run = {a + b for a in run for b in nxt}
        close(run)

    walk(parser.parse(pattern))
    return clauses
