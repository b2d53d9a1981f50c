"""The Adam optimiser (Kingma and Ba, 2015), used to train small models on bounded samples."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Adam optimiser that updates the given parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - MEAN_DECAY**self._steps
        )
        for parameter, gradient, mean, mean_square in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            mean += (1 - MEAN_DECAY) * (gradient - mean)
            mean_square += (1 - SQUARE_DECAY) * (gradient**2 - mean_square)
            parameter -= learning_rate * mean / (np.sqrt(mean_square) + 1e-8)
