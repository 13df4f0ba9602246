"""An append-only Merkle tree that incrementally builds the witness (inclusion proof) of every leaf.

Each level keeps only its open run: the completed subtrees still waiting for siblings. Adding a subtree to a run
appends one step to the witnesses of all its leaves, with the left siblings already known. Each sibling completed
later extends the right side of that step. A full run is hashed and added to the next level up in the same way.
"""

from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple


@dataclass(slots=True)
class WitnessStep:
    """The concatenated digests of a node's ``left`` and ``right`` siblings."""

    left: str
    right: str = ""


# The proof steps from leaf to root. All leaves under a node share that node's step.
Witness = list[WitnessStep]


class _Subtree(NamedTuple):
    digest: str
    step: WitnessStep
    witnesses: list[Witness]


class WitnessTree:
    """A Merkle tree where each parent is the SHA-256 of ``arity`` concatenated hex digests, or fewer at the end of a level."""

    def __init__(self, arity: int):
        self._arity = arity
        self._open_runs: list[list[_Subtree]] = []

    def append(self, digest: str) -> Witness:
        """Add a leaf and return its witness, which is incomplete until :meth:`close` is called."""
        witness = []
        self._join(0, digest, [witness])
        return witness

    def close(self, min_height: int = 0) -> str:
        """Finalize the open runs bottom-up and return the root digest. A single leaf is its own root.

        Use ``min_height`` to hash the last block of a larger tree up to the height of the other blocks, even if it has few leaves.
        """
        level = 0
        while (
            level < max(min_height, len(self._open_runs) - 1)
            or len(self._open_runs[level]) > 1
        ):
            if self._open_runs[level]:
                self._finish(level)
            level += 1
        [root] = self._open_runs[level]
        # The root has no siblings, so drop its empty step from every witness.
        for witness in root.witnesses:
            witness.pop()
        return root.digest

    def _join(self, level: int, digest: str, witnesses: list[Witness]) -> None:
        if level == len(self._open_runs):
            self._open_runs.append([])
        siblings = self._open_runs[level]
        step = WitnessStep("".join(sibling.digest for sibling in siblings))
        for witness in witnesses:
            witness.append(step)
        for sibling in siblings:
            sibling.step.right += digest
        siblings.append(_Subtree(digest, step, witnesses))
        if len(siblings) == self._arity:
            self._finish(level)

    def _finish(self, level: int) -> None:
        children, self._open_runs[level] = self._open_runs[level], []
        digest = sha256(
            "".join(child.digest for child in children).encode()
        ).hexdigest()
        self._join(
            level + 1,
            digest,
            [witness for child in children for witness in child.witnesses],
        )
