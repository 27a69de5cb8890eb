"""Reading fitted decision trees as conjunctive rules."""

from __future__ import annotations

import re
from typing import NamedTuple

_TEST = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")
_LEAF = re.compile(r"^( *)Predict: (\S+)$")


class Condition(NamedTuple):
    """``feature <= bound`` when ``low``, else ``feature > bound``."""

    feature: int
    low: bool
    bound: float


def paths(tree) -> list[tuple[tuple[Condition, ...], float]]:
    """Every path from the root to a leaf with the leaf's prediction, from a fitted Spark ML tree."""
    found, open_tests = [], []
    for line in tree.toDebugString.splitlines()[1:]:
        if test := _TEST.match(line):
            depth = len(test[1])
            open_tests = [t for t in open_tests if t[0] < depth]
            open_tests.append((depth, Condition(int(test[2]), test[3] == "<=", float(test[4]))))
        elif leaf := _LEAF.match(line):
            found.append((tuple(c for d, c in open_tests if d < len(leaf[1])), float(leaf[2])))
    return found
