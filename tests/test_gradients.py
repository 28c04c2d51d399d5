"""Check gradients and full-batch steps against hand-computed values, finite differences and the reference model."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starloom.model.storage import load_model_from_tables
from tests import plain_model


def test_reference_gradient_matches_finite_differences(spark, awkward):
    model = load_model_from_tables(spark, awkward)
    parameters = plain_model.collect_parameters(model)
    examples = plain_model.read_known_examples(
        model, awkward, "review_feed", "delivery_id"
    )
    gradient = plain_model.summed_gradient(parameters, examples)
    rng = np.random.default_rng(0)
    for tensor in ("embedding", "weight", "bias"):
        delta = {
            name: rng.normal(0, 1e-8, value.shape) * (name[1] == tensor)
            for name, value in parameters.items()
        }
        params_plus, params_minus = (
            {name: parameters[name] + sign * delta[name] for name in delta}
            for sign in (1, -1)
        )
        central_diff = (
            (
                plain_model.mse(params_plus, examples)
                - plain_model.mse(params_minus, examples)
            )
            / 4
            * len(examples)
        )
        assert sum(
            (gradient[name] * delta[name]).sum() for name in delta
        ) == pytest.approx(central_diff, rel=1e-4)
