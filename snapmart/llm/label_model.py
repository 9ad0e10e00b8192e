"""A generative model of voters whose accuracies are not known.

Every voter says yes or no about a row; the truth is hidden, or known for a few
rows.  Expectation maximisation finds how often each voter says yes on either
kind of row.  Voters that agree more than their accuracies explain repeat each
other, so each one's weight falls with its correlations.  Rows with equal votes
are counted together, which bounds the work by the number of vote patterns.
"""

from __future__ import annotations

import numpy as np


def posteriors(votes: np.ndarray, unknown: np.ndarray, known_yes: np.ndarray, known_no: np.ndarray,
               rounds: int = 50) -> np.ndarray:
    """Probability of a yes for each vote pattern.

    ``votes`` is a (patterns, voters) array of 0 and 1; the other arguments count
    the rows of each pattern whose truth is unknown, yes and no.
    """
    votes = votes.astype(float)
    belief = (known_yes + 0.5 * (votes.sum(axis=1) > 0)) / (known_yes + known_no + 1)
    for _ in range(rounds):
        yes, no = known_yes + unknown * belief, known_no + unknown * (1 - belief)
        says = [(side @ votes + 0.1) / (side.sum() + 1) for side in (yes, no)]
        weight = 1 / (1 + _excess(votes, yes, no, says).sum(axis=1))
        gain = [np.log(says[0] / says[1]), np.log((1 - says[0]) / (1 - says[1]))]
        odds = np.log((yes.sum() + 1) / (no.sum() + 1)) + votes @ (weight * gain[0]) + (
            1 - votes) @ (weight * gain[1])
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def _excess(votes: np.ndarray, yes: np.ndarray, no: np.ndarray, says: list[np.ndarray]) -> np.ndarray:
    """Correlation of each two voters within the kinds of rows, where it is positive."""
    total = np.zeros((votes.shape[1],) * 2)
    for side, mean in zip((yes, no), says, strict=True):
        apart = votes - mean
        joint = (apart * side[:, None]).T @ apart / (side.sum() + 1)
        spread = np.sqrt(mean * (1 - mean))
        total += side.sum() * joint / np.outer(spread, spread)
    total = np.clip(total / (yes.sum() + no.sum() + 1), 0, 1)
    np.fill_diagonal(total, 0)
    return total
