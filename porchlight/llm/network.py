"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 121)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardized inputs, one ReLU hidden layer and a sigmoid output.

    Attributes:
        layers: The weights and biases of the hidden layer, followed by those of the output layer.
        temperature: The divisor applied to the logits before the sigmoid.
    """

    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return _forward(self.layers, (features - self.centre) / self.spread)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _logistic(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden: int, steps: int, seed: int
) -> Network:
    """Train on 80% of the rows, which should already be shuffled, and calibrate on the rest.

    Labels must be between 0 and 1. If they are all equal, training is skipped and the network always predicts the
    smoothed positive rate, which is 0.5 for empty input.
    """
    n_features = features.shape[1]
    if len(np.unique(labels)) < 2:
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        layers = (np.zeros((n_features, 1)), np.zeros(1), np.zeros(1), np.log([odds]))
        return Network(np.zeros(n_features), np.ones(n_features), layers)
    # Stratify the split so the first examples of a rare class stay in the training set.
    is_holdout = np.zeros(len(labels), bool)
    for class_indices in (np.flatnonzero(labels < 0.5), np.flatnonzero(labels >= 0.5)):
        is_holdout[class_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True
    mean = features[~is_holdout].mean(axis=0)
    std = features[~is_holdout].std(axis=0) + 1e-3
    layers = _train_with_adam(
        (features[~is_holdout] - mean) / std,
        labels[~is_holdout],
        hidden,
        steps,
        np.random.default_rng(seed),
    )
    network = Network(mean, std, layers)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes log loss (Guo et al., "On calibration of modern neural networks").

    Labels are smoothed with one pseudo-count per class, since a small error-free sample does not imply certainty.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    losses = [
        np.mean(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(
    layers: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_biases, output_weights, output_bias = layers
    activations = np.maximum(inputs @ hidden_weights + hidden_biases, 0)
    return activations, activations @ output_weights + output_bias


def _train_with_adam(
    inputs: np.ndarray,
    labels: np.ndarray,
    hidden: int,
    steps: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, ...]:
    """Minimize log loss with Adam, decaying the learning rate linearly to zero."""
    n_features = inputs.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, hidden))
    output_weights = rng.normal(0, 0.1, hidden)
    layers = (hidden_weights, np.zeros(hidden), output_weights, np.zeros(1))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in layers] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(inputs), size=_BATCH_SIZE)
        activations, logits = _forward(layers, inputs[batch_indices])
        logit_gradients = (_logistic(logits) - labels[batch_indices]) / _BATCH_SIZE
        hidden_gradients = np.outer(logit_gradients, output_weights) * (activations > 0)
        gradients = (
            inputs[batch_indices].T @ hidden_gradients + _WEIGHT_DECAY * hidden_weights,
            hidden_gradients.sum(axis=0),
            activations.T @ logit_gradients + _WEIGHT_DECAY * output_weights,
            logit_gradients.sum(),
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for param, gradient, m, v in zip(
            layers, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= (
                learning_rate
                * (m / (1 - 0.9**step))
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
    return layers
