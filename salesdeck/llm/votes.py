"""A label model: what many unreliable voters say together.

A row's true class is unknown.  Each voter says yes, no or nothing.  How often it is
right in each class, and which other voter it agrees with beyond that, is estimated
from all votes alone by expectation maximisation.  Dependent voters form a tree: a
vote is judged given the vote of its parent, so voters that echo each other count
once.  A known label is a vote too, with an error rate that is given.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NOTHING, NO, YES = "-", "0", "1"
LABEL_ERROR = 0.01  # of known labels
ROUNDS = 40


def _tree(both: np.ndarray) -> dict[int, int]:
    """Each voter's parent (-1 for the first), parents first: the tree with the most
    information that two votes hold about each other within a class.  ``both`` counts
    votes by class, voter, vote, other voter and its vote."""
    share = both / both.sum(axis=(2, 4), keepdims=True)
    apart = share.sum(axis=4, keepdims=True) * share.sum(axis=2, keepdims=True)
    told = (both * np.log(share / apart)).sum(axis=(0, 2, 4))
    parents = {0: -1}
    while len(parents) < len(told):
        _, child, parent = max((told[c, p], c, p) for c in range(len(told)) if c not in parents for p in parents)
        parents[child] = parent
    return parents


@dataclass
class LabelModel:
    """Probabilities by class (no, yes)."""

    share: np.ndarray  # of each class
    alone: np.ndarray  # [class, voter, vote]
    given: np.ndarray  # [class, voter, vote, the parent's vote]
    parents: dict[int, int]

    def probability(self, votes: list[str]) -> np.ndarray:
        """That each row of votes is a yes.  A row's last sign is its known label."""
        said, label = _said(votes)
        chances = []  # of the votes, by class
        for alone, given in zip(self.alone, self.given):
            # a silent voter may have meant either; the sum over both starts at the leaves
            fits = np.where(said.any(axis=2, keepdims=True), said, 1.0)
            for voter, parent in reversed(self.parents.items()):
                if parent >= 0:
                    fits[:, parent] *= fits[:, voter] @ given[voter]
            chances.append(np.log(fits[:, 0] @ alone[0]))
        known = np.where(np.isnan(label), 0, np.sign(label - 0.5)) * np.log(1 / LABEL_ERROR - 1)
        odds = np.log(self.share[1] / self.share[0]) + chances[1] - chances[0] + known
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _said(votes: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which [row, voter, vote] were cast, and each row's known label or NaN."""
    signs = np.array([list(row) for row in votes]).reshape(len(votes), -1)
    label = np.where(signs[:, -1:] == YES, 1.0, np.where(signs[:, -1:] == NO, 0.0, np.nan))
    return np.stack([signs[:, :-1] == NO, signs[:, :-1] == YES], axis=2).astype(float), label.ravel()


def fit_label_model(votes: list[str], counts: np.ndarray) -> LabelModel:
    """A model of rows with the same ``votes``, of which there are ``counts``.

    It starts from the majority of each row, in which voters that mostly agree share
    a voice and those that always say the same have none.  Voters that say nothing are
    passed over, so how often they speak does not matter."""
    said, label = _said(votes)
    sides, spoke = said[:, :, 1] - said[:, :, 0], said.sum(axis=2)
    apart = sides - spoke * (counts @ sides / np.maximum(counts @ spoke, 1))
    scale = np.sqrt(counts @ apart**2 / np.maximum(counts @ spoke, 1)) + 1e-9
    alike = (apart / scale * counts[:, None]).T @ (apart / scale) / np.maximum((spoke * counts[:, None]).T @ spoke, 1)
    lead = 2 * sides @ ((scale > 0.01) / np.maximum((alike**2).sum(axis=0), 1))
    yes = np.where(np.isnan(label), 1 / (1 + np.exp(-lead)), np.clip(label, LABEL_ERROR, 1 - LABEL_ERROR))
    for _ in range(ROUNDS):
        weight = np.stack([counts * (1 - yes), counts * yes])
        both = np.einsum("cr,rva,rwb->cvawb", weight, said, said, optimize=True) + 0.5
        parents = _tree(both)
        alone = np.einsum("cr,rva->cva", weight, said) + 1
        given = np.stack([both[:, v, :, parents[v], :] for v in range(said.shape[1])], axis=1)
        share = weight.sum(axis=1) + 1
        model = LabelModel(share / share.sum(), alone / alone.sum(axis=2, keepdims=True), given / given.sum(axis=2, keepdims=True), parents)
        yes = model.probability(votes)
    return model
