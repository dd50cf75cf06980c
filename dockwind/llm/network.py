"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS, BATCH_ROWS = 2000, 256
LEARNING_RATE, WEIGHT_DECAY = 0.01, 0.001
# Hold out every Nth example of each class for calibration.
CALIBRATE_EVERY = 5


@dataclass(frozen=True)
class Network:
    """A binary classifier. `layers` holds the hidden weights and bias, then those of the output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train a network and calibrate it on a holdout set. The result is deterministic.

    If either class is missing, the network predicts the smoothed positive rate for every input.
    """
    num_features = features.shape[1]
    if len(set(labels)) < 2:
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        layers = (np.zeros((num_features, 1)), np.zeros(1), np.zeros(1), np.log([odds]))
        return Network(np.zeros(num_features), np.ones(num_features), layers)

    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(labels == label)[CALIBRATE_EVERY - 1 :: CALIBRATE_EVERY]
        ] = True
    mean = features[~is_holdout].mean(axis=0)
    std = features[~is_holdout].std(axis=0)
    scale = np.where(std > 1e-9, std, 1)
    layers = _train((features[~is_holdout] - mean) / scale, labels[~is_holdout], seed)
    network = Network(mean, scale, layers)
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss.

    Labels are smoothed as in Platt scaling; otherwise a perfectly classified sample would drive
    the temperature to zero.
    """
    if not len(labels):
        return 1.0
    num_pos = labels.sum()
    targets = np.where(
        labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (len(labels) - num_pos + 2)
    )

    def log_loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).sum()

    return float(min(np.geomspace(0.05, 50, 301), key=log_loss))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _forward(
    layers: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _train(inputs: np.ndarray, labels: np.ndarray, seed: int) -> tuple[np.ndarray, ...]:
    """Minimise log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    layers = (
        rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    )
    first_moments = [np.zeros_like(layer) for layer in layers]
    second_moments = [np.zeros_like(layer) for layer in layers]
    for step in range(1, STEPS + 1):
        batch = rng.integers(len(labels), size=BATCH_ROWS)
        hidden, logits = _forward(layers, inputs[batch])
        logit_grads = (_sigmoid(logits) - labels[batch]) / BATCH_ROWS
        hidden_grads = np.outer(logit_grads, layers[2]) * (hidden > 0)
        gradients = (
            inputs[batch].T @ hidden_grads + WEIGHT_DECAY * layers[0],
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads + WEIGHT_DECAY * layers[2],
            logit_grads.sum(),
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for layer, m, v, gradient in zip(
            layers, first_moments, second_moments, gradients
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            layer -= step_size * m / (np.sqrt(v) + 1e-8)
    return layers
