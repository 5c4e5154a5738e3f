"""Shared utilities for the small NumPy models: the sigmoid function and the Adam optimiser."""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


class Adam:
    """Adam (Kingma and Ba, 2015) with decoupled weight decay and linear learning rate decay to 0."""

    def __init__(
        self, weights: Weights, rate: float, steps: int, decay: float = 0.0
    ) -> None:
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._decay = decay
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._taken = 0

    def step(self, gradients: Weights) -> None:
        """Apply one optimisation step, updating the weights in place."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - 0.9**self._taken)
            second_moment = self._squares[name] / (1 - 0.99**self._taken)
            weight = self._weights[name]
            weight -= learning_rate * (
                first_moment / (np.sqrt(second_moment) + 1e-8) + self._decay * weight
            )
