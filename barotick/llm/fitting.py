"""Fit small logistic models by gradient descent on a bounded number of examples."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

TRAINING_STEPS = 400
# Decay rates for Adam's first and second moment estimates.
_ADAM_BETAS = 0.9, 0.99


def draw(df: DataFrame, sample_size: int, *keys: str) -> DataFrame:
    """Sample the ``sample_size`` rows with the smallest hash of ``keys``. Materialize ``df`` first: it is read twice.

    A hash threshold limits the final sort to about twice the sample size, regardless of the input size.
    """
    key_hash = xxhash64(*keys)
    candidates = df.where(
        (key_hash / 2.0**64 + 0.5) * df.count() <= 2 * sample_size + 100
    )
    return candidates.orderBy(key_hash, *df.columns).limit(sample_size)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def descend(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Optimize the parameters with Adam and a linearly decaying learning rate, using ``floor`` as a lower bound."""
    params = initial_params.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, TRAINING_STEPS + 1):
        gradient = gradient_fn(params)
        first_moment = _ADAM_BETAS[0] * first_moment + (1 - _ADAM_BETAS[0]) * gradient
        second_moment = (
            _ADAM_BETAS[1] * second_moment + (1 - _ADAM_BETAS[1]) * gradient**2
        )
        direction = (
            first_moment
            / (1 - _ADAM_BETAS[0] ** step)
            / (np.sqrt(second_moment / (1 - _ADAM_BETAS[1] ** step)) + 1e-8)
        )
        params = np.maximum(
            params - rate * (1 - step / TRAINING_STEPS) * direction, floor
        )
    return params
