"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 2000
_BATCH = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.001
_MOMENTUM, _SQUARED_MOMENTUM = 0.9, 0.999
_TEMPERATURES = np.geomspace(0.1, 20, 241)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Apply Platt's label smoothing: a class with n examples gets confidence (n + 1) / (n + 2)."""
    n_positive = labels.sum()
    return np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )


def log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the binary cross-entropy summed over all examples."""
    return float(np.sum(np.logaddexp(0, logits) - targets * logits))


@dataclass(frozen=True)
class MLPClassifier:
    """A multilayer perceptron with one ReLU hidden layer and a single sigmoid output."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, hidden: int, seed: int = 0
    ) -> MLPClassifier:
        """Train with Adam. If either class is missing, the model predicts the smoothed prior."""
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        n_positive = labels.sum()
        parameters = [
            rng.normal(0, n_features**-0.5, (n_features, hidden)),
            np.zeros(hidden),
            np.zeros(hidden),
            np.log([(n_positive + 1) / (len(labels) - n_positive + 1)]),
        ]
        model = cls(*parameters)
        if not 0 < n_positive < len(labels):
            return model

        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
        for step in range(1, _STEPS + 1):
            batch = rng.integers(len(labels), size=_BATCH)
            gradients = model._gradients(features[batch], labels[batch])
            bias_correction = np.sqrt(1 - _SQUARED_MOMENTUM**step) / (
                1 - _MOMENTUM**step
            )
            step_size = _LEARNING_RATE * (1 - step / _STEPS) * bias_correction
            for param, gradient, (first_moment, second_moment) in zip(
                parameters, gradients, moments
            ):
                first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - _SQUARED_MOMENTUM) * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return model

    def _forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)
        return hidden, hidden @ self.output_weights + self.output_bias

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        hidden, logits = self._forward(features)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, self.output_weights) * (hidden > 0)
        return [
            features.T @ grad_hidden + _WEIGHT_DECAY * self.hidden_weights,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits + _WEIGHT_DECAY * self.output_weights,
            grad_logits.sum(keepdims=True),
        ]

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> MLPClassifier:
        """Return the model with the temperature that minimises log loss on held-out examples."""
        if not 0 < labels.sum() < len(labels):
            return self
        logits = self._forward(features)[1]
        targets = smooth_labels(labels)
        best_temperature = min(
            _TEMPERATURES,
            key=lambda temperature: log_loss(logits / temperature, targets),
        )
        return replace(self, temperature=float(best_temperature))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        return sigmoid(self._forward(features)[1] / self.temperature)
