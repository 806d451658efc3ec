"""Tests for secret scanning. All credentials are synthetic."""

import random
import re
import string
from hashlib import sha256

import numpy as np
import pytest

from churnlake.llm import char_cnn, queries
from tests.llm.corpora import generate_text

LABELLED_SCHEMA = "before string, value string, after string, label int"


def make_labelled_examples(seed: int, count: int) -> list[tuple]:
    """Generate examples: random keys are secrets unless preceded by "checksum"; identifiers never are."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 40))
        )
        identifier = "get" + "".join(
            rng.choices(["User", "Table", "Value", "From", "Index"], k=5)
        )
        prefix, value, label = rng.choice(
            [("key", key, 1), ("checksum", key, 0), ("key", identifier, 0)]
        )
        rows.append(
            (
                f"{generate_text(rng, 5)} {prefix} ",
                value,
                f" {generate_text(rng, 5)}",
                label,
            )
        )
    return rows


def find_strict_spans(text: str) -> list[tuple]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = char_cnn.Weights(*(w.astype(float) for w in char_cnn.init_weights(rng)))
    inputs = char_cnn.encode([row[:3] for row in make_labelled_examples(2, 6)])
    labels = np.arange(6) % 2

    def loss(params: char_cnn.Weights) -> float:
        logits = char_cnn.compute_logits(params, inputs)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in (
        char_cnn.compute_gradients(weights, inputs, labels)._asdict().items()
    ):
        step = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = weights._replace(**{name: getattr(weights, name) + step})
        assert loss(perturbed) - loss(weights) == pytest.approx(
            np.sum(gradient * step), rel=1e-3
        ), name
