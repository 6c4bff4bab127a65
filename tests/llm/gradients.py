"""Check analytic gradients against finite differences."""

from collections.abc import Callable

import numpy as np
import pytest

from ordermill.llm.learning import SparseGradient


def assert_gradients(
    weights: dict, gradients: dict, loss_fn: Callable[[], float]
) -> None:
    assert gradients.keys() == weights.keys()
    for name, grad in gradients.items():
        dense_grad = grad
        if isinstance(grad, SparseGradient):
            dense_grad = np.zeros_like(weights[name])
            dense_grad[grad.rows] = grad.values
        for index in np.argsort(-np.abs(dense_grad).ravel())[:6]:
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                weights[name].ravel()[index] += step
                losses.append(loss_fn())
            numerical_grad = (losses[0] - losses[1]) / 2e-6
            assert dense_grad.ravel()[index] == pytest.approx(
                numerical_grad, rel=1e-3, abs=1e-8
            ), name
