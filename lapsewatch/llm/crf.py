"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

An item is a list of feature names. The score of a label sequence is the sum of the feature weights of
all items labelled 1, plus a transition weight for each pair of adjacent labels.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lapsewatch.llm.descent import optimize_adam


@dataclass(frozen=True)
class LinearChainCrf:
    """A fitted CRF, with a weight for each known feature and a ``transitions[previous][next]`` matrix."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, items: Sequence[Sequence[str]]) -> list[bool]:
        """Return the best label sequence by Viterbi decoding. Ties resolve to 1; unknown features are ignored."""
        (t00, t01), (t10, t11) = self.transitions
        get_weight = self.weights.get
        backpointers = []
        score0 = 0.0
        score1 = 0.0
        for position, features in enumerate(items):
            if position:
                backpointers.append(
                    (score1 + t10 >= score0 + t00, score1 + t11 >= score0 + t01)
                )
                score0, score1 = max(score0 + t00, score1 + t10), max(
                    score0 + t01, score1 + t11
                )
            score1 += sum([get_weight(name, 0.0) for name in features])
        labels = [score1 >= score0] if items else []
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[::-1]


def fit_crf(
    chains: Sequence[Sequence[Sequence[str]]],
    labels: Sequence[Sequence[bool]],
    penalty: float = 1.0,
    steps: int = 150,
) -> LinearChainCrf:
    """Fit a CRF by maximum likelihood, with an L2 term of ``penalty / 2`` times the squared weights.

    Features that occur in only one chain are dropped. If there are no items, all weights are 0.
    """
    chain_freq = Counter(
        name for chain in chains for name in {name for item in chain for name in item}
    )
    feature_index = {
        name: i
        for i, name in enumerate(
            sorted(name for name in chain_freq if chain_freq[name] > 1)
        )
    }
    items = [
        [feature_index[name] for name in item if name in feature_index]
        for chain in chains
        for item in chain
    ]
    rows = np.repeat(
        np.arange(len(items)), np.array([len(item) for item in items], np.int64)
    )
    features = np.array([i for item in items for i in item], np.int64)
    y_true = np.array([label for chain in labels for label in chain], np.int64)
    positions = np.array(
        [position for chain in chains for position in range(len(chain))], np.int64
    )
    non_initial = np.flatnonzero(positions)
    observed = np.bincount(
        2 * y_true[non_initial - 1] + y_true[non_initial], minlength=4
    ).reshape(2, 2)
    weights = np.zeros(len(feature_index))
    transitions = np.zeros((2, 2))

    def compute_gradients() -> list[np.ndarray]:
        probs, expected = compute_marginals(
            np.bincount(rows, weights[features], len(items)), positions, transitions
        )
        feature_grad = np.bincount(features, (probs - y_true)[rows], len(weights))
        return [
            feature_grad + penalty * weights,
            expected - observed + penalty * transitions,
        ]

    if items:
        optimize_adam([weights, transitions], compute_gradients, steps, rate=0.2)
    return LinearChainCrf(
        dict(zip(feature_index, weights.tolist())), transitions.tolist()
    )


def compute_marginals(
    scores: np.ndarray, positions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of label 1, and the expected count of each transition.

    The chains are concatenated, with ``positions`` restarting at 0 in each, and the forward-backward
    algorithm is vectorized across all of them.
    """
    emissions = np.column_stack([np.zeros_like(scores), scores])
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    timesteps = np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
    )[1:-1]
    for idx in timesteps:
        forward[idx] += np.logaddexp.reduce(
            forward[idx - 1, :, None] + transitions, axis=1
        )
    for idx in reversed(timesteps):
        backward[idx - 1] = np.logaddexp.reduce(
            transitions + (emissions[idx] + backward[idx])[:, None, :], axis=2
        )
    log_z = np.logaddexp.reduce(forward + backward, axis=1)
    idx = np.flatnonzero(positions)
    pair_logp = (
        forward[idx - 1, :, None]
        + transitions
        + (emissions + backward)[idx, None, :]
        - log_z[idx, None, None]
    )
    return np.exp(forward[:, 1] + backward[:, 1] - log_z), np.exp(pair_logp).sum(axis=0)
