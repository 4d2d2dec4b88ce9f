"""A factorization machine for binary labels (Rendle, "Factorization Machines", 2010)."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np

from ordertrail.llm.batches import bounded_ranges

# Steps between full feature scans that refresh the active set, and entries per scan batch.
_STEPS_BETWEEN_SCANS = 50
_SCAN_ENTRIES = 1 << 20

# Upper bound on the multiplier applied to the weight penalties at the start of training.
_INITIAL_PENALTY_SCALE = 100

# While the weight penalties are annealed, factors are unpenalized for this many steps after a scan.
_WARMUP_STEPS = 10


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as ``bias`` plus present features' weights and pairwise factor products."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def in_use(self) -> np.ndarray:
        """Return a mask of features with a nonzero weight or factor. The rest have no effect."""
        return (self.weights != 0) | self.factors.any(axis=0)

    def only(self, features: np.ndarray) -> "FactorizationMachine":
        """Return a model restricted to the given features, reindexed from zero."""
        return FactorizationMachine(
            self.bias, self.weights[features], self.factors.take(features, axis=1)
        )

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Return P(label = 1) for each row, given distinct (row, feature) entries sorted by row."""
        return self.forward(rows, features, n_rows)[0]

    def forward(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the probabilities and the per-row factor sums used for pairwise interactions."""
        row_offsets = np.searchsorted(rows, np.arange(n_rows + 1))
        nonempty = np.flatnonzero(np.diff(row_offsets))

        def sum_by_row(values: np.ndarray) -> np.ndarray:
            totals = np.zeros(n_rows)
            totals[nonempty] = np.add.reduceat(
                values.take(features), row_offsets[nonempty]
            )
            return totals

        factor_sums = list(map(sum_by_row, self.factors))
        adjusted_weights = self.weights - 0.5 * (self.factors**2).sum(axis=0)
        interactions = 0.5 * sum(total**2 for total in factor_sums)
        return (
            sigmoid(self.bias + sum_by_row(adjusted_weights) + interactions),
            factor_sums,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_factorization_machine(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    dropout: float = 0.0,
    steps: int = 1000,
    batch_size: int = 256,
    learning_rate: float = 0.1,
) -> FactorizationMachine:
    """Fit a model by minimizing log loss with Adam and a per-feature L1 penalty.

    Each example is an array of distinct feature indices. The penalty is applied as a proximal step,
    so uninformative features get a weight of exactly zero. Each step drops a ``dropout`` fraction
    of the entries to reduce feature co-adaptation. ``rank`` 0 gives logistic regression.

    Training uses an active set of unbounded size. A feature at zero stays inactive as long as its
    examples' contribution to the mean absolute error does not exceed its penalty.

    A feature's main effect says nothing about its interactions, so all factors use the maximum
    penalty. Weight penalties are annealed to their given values over the first half of training, so
    that strong features and interactions are learnt before rare features can overfit.
    """
    rng = np.random.default_rng(0)
    params = np.zeros((1 + rank, len(penalties)), np.float32)
    model = FactorizationMachine(np.zeros(1), params[0], params[1:])
    learning_rates = np.array(
        [[learning_rate]] + [[learning_rate / 10]] * rank, np.float32
    )
    bias_opt = Adam(model.bias, learning_rate)
    param_opt = Adam(params, learning_rates)
    factor_l1 = penalties.max(initial=0)
    for start in range(0, steps, _STEPS_BETWEEN_SCANS):
        progress = min(1, 2 * (start + _STEPS_BETWEEN_SCANS) / steps)
        weight_l1 = penalties * _INITIAL_PENALTY_SCALE ** (1 - progress)
        is_active = model.in_use() | (
            _absolute_errors(model, examples, labels) > weight_l1
        )
        index_map = _compact_indices(is_active)
        active_l1 = np.tile(weight_l1[is_active].astype(np.float32), (1 + rank, 1))
        with param_opt.columns(np.flatnonzero(is_active), active_l1) as (
            active_params,
            active_opt,
        ):
            submodel = FactorizationMachine(
                model.bias, active_params[0], active_params[1:]
            )
            # A pair of zero factors has zero gradient, so initialize them with small random values.
            is_zero, init_std = (
                ~submodel.factors.any(axis=0),
                0.1 * (1 - start / steps) ** 2,
            )
            submodel.factors[:, is_zero] = rng.normal(
                0, init_std, (rank, is_zero.sum())
            )
            for step in range(start, min(start + _STEPS_BETWEEN_SCANS, steps)):
                batch = rng.integers(len(examples), size=batch_size)
                rows, features = _entries([examples[row] for row in batch], index_map)
                keep = np.flatnonzero(rng.random(len(rows)) >= dropout)
                bias_grad, grad = _gradients(
                    submodel, rows[keep], features[keep], labels[batch]
                )
                active_l1[1:] = (
                    0 if progress < 1 and step - start < _WARMUP_STEPS else factor_l1
                )
                bias_opt.descend(bias_grad, pace=1 - step / steps)
                active_opt.descend(grad, pace=1 - step / steps)
    return model


def _compact_indices(mask: np.ndarray) -> np.ndarray:
    """Map the features selected by ``mask`` to consecutive indices, and all others to -1."""
    return np.where(mask, np.cumsum(mask, dtype=np.int32) - 1, -1)


def _entries(
    examples: Sequence[np.ndarray], index_map: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row and remapped feature indices, skipping unmapped features."""
    features = index_map.take(np.concatenate(examples))
    rows = np.repeat(np.arange(len(examples)), list(map(len, examples)))
    valid = np.flatnonzero(features >= 0)
    return rows[valid], features[valid].astype(np.intp)


def _absolute_errors(
    model: FactorizationMachine, examples: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return, for each feature, its examples' contribution to the mean absolute error.

    This bounds the gradient of the feature's weight and of any interaction involving it.
    """
    in_use = model.in_use()
    submodel = model.only(np.flatnonzero(in_use))
    index_map = _compact_indices(in_use)
    sizes = np.array(list(map(len, examples)))
    totals = np.zeros(len(in_use))
    for idx in bounded_ranges(sizes, _SCAN_ENTRIES):
        batch = examples[idx]
        errors = np.abs(
            submodel.probabilities(*_entries(batch, index_map), len(batch))
            - labels[idx]
        )
        np.add.at(totals, np.concatenate(batch), np.repeat(errors, sizes[idx]))
    return totals / len(examples)


def _gradients(
    model: FactorizationMachine,
    rows: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return mean log loss gradients for the bias and the stacked weights (row 0) and factors."""
    nonzero = np.flatnonzero(model.in_use()[features])
    probabilities, factor_sums = model.forward(
        rows[nonzero], features[nonzero], len(labels)
    )
    errors = (probabilities - labels) / len(labels)
    sizes = np.diff(np.searchsorted(rows, np.arange(len(labels) + 1)))
    gradient = np.zeros((1 + len(factor_sums), len(model.weights)), np.float32)
    for grad_row, total in zip(gradient, [1, *factor_sums]):
        np.add.at(
            grad_row, features, np.repeat((errors * total).astype(np.float32), sizes)
        )
    gradient[1:] -= gradient[0] * model.factors
    return errors.sum(), gradient


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) with L1 soft-thresholding after each step."""

    def __init__(
        self,
        values: np.ndarray,
        learning_rate: np.ndarray | float,
        penalty: np.ndarray | float = 0,
    ):
        self._values = values
        self._learning_rate = learning_rate
        self._penalty = penalty
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)
        self._steps = 0

    @contextmanager
    def columns(
        self, indices: np.ndarray, penalty: np.ndarray
    ) -> Iterator[tuple[np.ndarray, "Adam"]]:
        """Yield a compact copy of the given columns and its optimizer; write both back on exit."""
        arrays = self._values, self._mean, self._square
        values, mean, square = subsets = [
            array.take(indices, axis=1) for array in arrays
        ]
        optimizer = Adam(values, self._learning_rate, penalty)
        optimizer._mean, optimizer._square, optimizer._steps = mean, square, self._steps
        yield values, optimizer
        self._steps = optimizer._steps
        for array, subset in zip(arrays, subsets):
            array[:, indices] = subset

    def descend(self, gradient: np.ndarray, pace: float = 1.0) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        rms = np.sqrt(self._square / (1 - 0.99**self._steps))
        step_size = pace * self._learning_rate / (rms + 1e-8)
        updated = self._values - step_size * self._mean / (1 - 0.9**self._steps)
        self._values[:] = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * self._penalty, 0
        )
