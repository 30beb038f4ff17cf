"""Minimum-cost path search with an audit trail of edits. Ties are broken by lexicographic order of the audit trails.

Copying the audit trail into every dynamic programming cell would take quadratic time and memory. Instead, each trail
is a node that points to its prefix, so cells share common prefixes and two trails are compared in logarithmic time.
"""

from collections.abc import Iterable
from typing import NamedTuple

# Base and modulus (a Mersenne prime) of the polynomial rolling hash.
HASH_BASE = 1_000_003
HASH_MODULUS = (1 << 61) - 1


class Audit:
    """Immutable sequence of one-letter edit codes. ``ancestors[k]`` is the prefix without the last ``2**k`` edits."""

    __slots__ = ("ancestors", "digest", "edit", "length")

    def __init__(self, prefix: "Audit | None" = None, edit: str = ""):
        self.edit = edit
        self.length = 0
        self.digest = 0
        self.ancestors = []
        if prefix is not None:
            self.length = prefix.length + 1
            self.digest = (prefix.digest * HASH_BASE + ord(edit)) % HASH_MODULUS
            self.ancestors.append(prefix)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def extended(self, edits: str) -> "Audit":
        """Return an audit trail with ``edits`` appended."""
        audit = self
        for edit in edits:
            audit = Audit(audit, edit)
        return audit

    def prefix(self, length: int) -> "Audit":
        """Return the first ``length`` edits, or the whole audit trail if it is shorter."""
        audit = self
        while audit.length > length:
            audit = audit.ancestors[(audit.length - length).bit_length() - 1]
        return audit

    def __str__(self) -> str:
        edits, audit = [], self
        while audit.length:
            edits.append(audit.edit)
            audit = audit.ancestors[0]
        return "".join(reversed(edits))

    def __lt__(self, other: "Audit") -> bool:
        """Compare lexicographically. Find the longest common prefix by hash, then verify it against the edits."""
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].digest != right.ancestors[level].digest
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]

        # A hash collision could hide an earlier difference, so compare edits back to the lowest common ancestor.
        is_less = self.length < other.length
        while left is not right and left.length:
            if left.edit != right.edit:
                is_less = left.edit < right.edit
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less


class Transition(NamedTuple):
    """A state transition from ``source`` to ``target``, with its cost and edits."""

    source: int
    target: int
    cost: int
    edits: str


class Path(NamedTuple):
    """Cumulative cost and audit trail of a sequence of transitions. Ordered by cost, then by audit trail."""

    cost: int
    audit: Audit


def find_min_cost_paths(
    steps: Iterable[Iterable[Transition]], start: int
) -> dict[int, Path]:
    """Return the minimum-cost path to each state reachable by taking one transition per step.

    When two paths to a state have equal cost, neither audit trail may be a proper prefix of the other. This
    guarantees that later edits cannot change their sort order.
    """
    paths = {start: Path(0, Audit())}
    for transitions in steps:
        next_paths: dict[int, Path] = {}
        for source, target, cost, edits in transitions:
            if (source_path := paths.get(source)) is None:
                continue
            best_path = next_paths.get(target)
            if best_path is None or source_path.cost + cost <= best_path.cost:
                path = Path(source_path.cost + cost, source_path.audit.extended(edits))
                next_paths[target] = path if best_path is None else min(best_path, path)
        paths = next_paths
    return paths
