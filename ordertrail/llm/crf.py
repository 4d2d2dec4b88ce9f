"""A binary linear-chain conditional random field (Lafferty et al., 2001).

The score of a label sequence is the sum of the feature weights at positions labelled true, plus a
coupling (transition weight) for each pair of adjacent positions with the same label. The coupling
depends on the type of link between the two positions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ordertrail.llm.factorization import Adam, sigmoid


class Chain(NamedTuple):
    """A training sequence with features, an incoming link type and a label for each position."""

    features: Sequence[Sequence[str]]
    links: Sequence[int]
    labels: Sequence[bool]
    weight: float = 1.0


@dataclass(frozen=True)
class ChainModel:
    weights: dict[str, float]
    couplings: list[float]

    def decode(
        self, features: Sequence[Sequence[str]], links: Sequence[int]
    ) -> list[bool]:
        """Return the highest-scoring labels using Viterbi decoding. Ties resolve to false."""
        score_false = score_true = 0.0
        backpointers = []
        for names, link in zip(features, links):
            coupling = self.couplings[link] if backpointers else 0.0
            backpointers.append(
                (
                    score_true > score_false + coupling,
                    score_true + coupling > score_false,
                )
            )
            unary = sum([self.weights.get(name, 0.0) for name in names])
            score_false, score_true = (
                max(score_false + coupling, score_true),
                max(score_false, score_true + coupling) + unary,
            )
        label, labels = score_true > score_false, []
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


def fit_crf(
    chains: Sequence[Chain], link_kinds: int, l2_penalty: float = 0.05, steps: int = 150
) -> ChainModel:
    """Fit a CRF by maximizing the weighted conditional log-likelihood with L2 regularization."""
    vocab: dict[str, int] = {}
    shape = (max(len(chain.labels) for chain in chains), len(chains))
    labels = np.zeros(shape)
    links = np.zeros(shape, int)
    sample_weight = np.zeros(shape)
    flat_indices, features = [], []
    for column, chain in enumerate(chains):
        idx = (slice(len(chain.labels)), column)
        labels[idx], links[idx], sample_weight[idx] = (
            chain.labels,
            chain.links,
            chain.weight,
        )
        for row, names in enumerate(chain.features):
            flat_indices += [row * len(chains) + column] * len(names)
            features += [vocab.setdefault(name, len(vocab)) for name in names]
    flat_indices = np.array(flat_indices)
    features = np.array(features)

    weights = np.zeros(len(vocab))
    couplings = np.zeros(link_kinds)
    weight_opt = Adam(weights, 0.3)
    coupling_opt = Adam(couplings, 0.3)
    for step in range(steps):
        unary = np.bincount(flat_indices, weights[features], labels.size).reshape(shape)
        p_true, p_same = marginals(unary, couplings[links] * (sample_weight > 0))
        errors = sample_weight * (p_true - labels)
        link_errors = sample_weight[1:] * (p_same - (labels[1:] == labels[:-1]))
        weight_grad = np.bincount(features, errors.ravel()[flat_indices], len(vocab))
        coupling_grad = np.bincount(links[1:].ravel(), link_errors.ravel(), link_kinds)
        weight_opt.descend(weight_grad + l2_penalty * weights, pace=1 - step / steps)
        coupling_opt.descend(
            coupling_grad + l2_penalty * couplings, pace=1 - step / steps
        )
    return ChainModel(dict(zip(vocab, weights.tolist())), couplings.tolist())


def marginals(unary: np.ndarray, coupling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on each column to get P(label is true) and P(label equals the next)."""

    def message(log_odds: np.ndarray, strength: np.ndarray) -> np.ndarray:
        return np.logaddexp(0, log_odds + strength) - np.logaddexp(strength, log_odds)

    forward, backward = unary.copy(), unary.copy()
    for row in range(1, len(unary)):
        forward[row] += message(forward[row - 1], coupling[row])
        backward[-row - 1] += message(backward[-row], coupling[-row])
    left, right = forward[:-1], backward[1:]
    same_log_odds = (
        coupling[1:] + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    )
    return sigmoid(forward + backward - unary), sigmoid(same_log_odds)
