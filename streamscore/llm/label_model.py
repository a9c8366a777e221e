"""Labels from many weak voters, without trusting any of them.

Each voter says 1, 0 or nothing (-1) about a document. A generative model gives
every voter an accuracy, the chance that it is right when it speaks, and
expectation-maximisation fits these to the votes alone. Silence says nothing,
since heuristics look for different faults. Voters that agree more than the
labels explain, such as two spellings of one pattern, are correlated; their
evidence is shared out, so it does not count twice.
"""

from __future__ import annotations

import numpy as np

# A voter counts as right this often, in as many imagined votes, before it is
# seen: what makes the label that most voters favour the one they mean.
EXPECTED, IMAGINED = 0.8, 5.0


class LabelModel:
    """``accuracy`` per voter, ``correlation`` between voters given the label
    and ``weight`` per voter (1 if independent of the others). Before any vote
    both labels are equally likely, so that a rare label can be found at all."""

    def __init__(self, votes: np.ndarray, start: np.ndarray, turns: int = 30):
        """Fit to ``votes`` (documents x voters), from first guesses ``start``
        of the chance that each document has label 1."""
        chance = np.clip(start, 0.02, 0.98)
        for _ in range(turns):
            self._fit(votes, chance)
            before, chance = chance, self.chances(votes)
            if np.abs(chance - before).max(initial=0) < 1e-4:
                break

    def _fit(self, votes: np.ndarray, chance: np.ndarray) -> None:
        said, denied = (votes == 1).astype(np.float32), (votes == 0).astype(np.float32)
        right = chance @ said + (1 - chance) @ denied
        spoken = said.sum(axis=0) + denied.sum(axis=0)
        self.accuracy = (right + EXPECTED * IMAGINED) / (spoken + IMAGINED)
        # How far voters give the same answer together, once the label is known.
        spread = np.zeros((votes.shape[1],) * 2)
        for answer in (said, denied):
            for side in (chance, 1 - chance):
                off = answer - side @ answer / max(side.sum(), 1e-9)
                spread += (off * side[:, None]).T @ off
        scale = np.sqrt(np.maximum(np.diag(spread), 1e-9))
        self.correlation = spread / np.outer(scale, scale)
        np.fill_diagonal(self.correlation, 1)
        # k voters that are one in truth count as the root of k.
        self.weight = (np.maximum(self.correlation, 0) ** 2).sum(axis=1) ** -0.5

    def chances(self, votes: np.ndarray) -> np.ndarray:
        """The chance of label 1 per document."""
        trust = self.weight * np.log(self.accuracy / (1 - self.accuracy))
        odds = ((votes == 1).astype(np.int8) - (votes == 0).astype(np.int8)) @ trust
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
