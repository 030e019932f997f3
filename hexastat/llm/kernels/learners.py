"""Linear models trained on a bounded list of sparse examples, each a pair of feature indices and values."""

from collections.abc import Sequence

import numpy as np

Example = tuple[np.ndarray, np.ndarray]


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class FollowTheRegularizedLeader:
    """Multinomial logistic regression using FTRL-Proximal with elastic net regularization (McMahan et al., 2013)."""

    def __init__(
        self,
        features: int,
        classes: int,
        rate: float,
        l1: float,
        l2: float,
        smoothing: float = 0.1,
    ):
        self._rate = rate
        self._l1 = l1
        self._l2 = l2
        self._smoothing = smoothing
        self._pull = np.zeros((features, classes), dtype=np.float32)
        self._gradient_norms = np.zeros((features, classes), dtype=np.float32)

    def learn(self, example: Example, label: int) -> None:
        """Update the model with a single example."""
        indices, values = example
        z = self._pull.take(indices, axis=0)
        norms = self._gradient_norms.take(indices, axis=0)
        weights = self._solve(z, norms)
        error = np.exp(log_softmax(values @ weights))
        error[label] -= 1
        gradient = np.outer(values, error)
        new_norms = np.sqrt(norms * norms + gradient * gradient)
        self._pull[indices] = z + gradient - (new_norms - norms) / self._rate * weights
        self._gradient_norms[indices] = new_norms

    def weights(self) -> np.ndarray:
        """Return the feature-by-class weight matrix. The L1 penalty leaves most weights at exactly 0."""
        return self._solve(self._pull, self._gradient_norms)

    def _solve(self, z: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return (z.clip(-self._l1, self._l1) - z) / (
            (self._smoothing + norms) / self._rate + self._l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimizes cross-entropy on held-out examples, or 1 if there are none.

    Targets are smoothed with one uniform pseudo-observation to avoid overconfidence on a perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    num_examples, num_classes = logits.shape
    targets = (np.eye(num_classes)[labels] * num_examples + 1 / num_classes) / (
        num_examples + 1
    )
    return float(
        max(
            np.geomspace(0.02, 50, 160),
            key=lambda t: (targets * log_softmax(logits / t)).sum(),
        )
    )


def fit_hinge(
    examples: Sequence[Example],
    signs: np.ndarray,
    features: int,
    cost: float,
    epochs: int,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent and return its weights and bias (Hsieh et al., 2008).

    Training stops early once no projected gradient exceeds 0.05. The bias is the weight of a constant feature.
    """
    weights = np.zeros(features)
    bias = 0.0
    duals = [0.0] * len(examples)
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    signs = signs.tolist()
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        max_gradient = 0.0
        for row in rng.permutation(len(examples)).tolist():
            indices, values = examples[row]
            gradient = signs[row] * (float(weights.take(indices) @ values) + bias) - 1
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if step := (dual - duals[row]) * signs[row]:
                weights[indices] += step * values
                bias, duals[row], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < 0.05:
            break
    return weights, bias


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map held-out margins to probabilities (Platt, 1999)."""
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    targets = np.where(
        is_positive, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coefs)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + 1e-3 * np.eye(
            2
        )
        coefs -= np.linalg.solve(hessian, design.T @ (probs - targets) + 1e-3 * coefs)
    return float(coefs[0]), float(coefs[1])
