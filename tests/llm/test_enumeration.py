"""Language chains and the drawing of documents against enumeration of every case."""

import itertools

import numpy as np
import pytest

from fincairn.llm import language, quality


def test_word_probabilities_equal_sums_over_all_labellings():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(0, 2, (10, 3)), rng.normal(0, 1, (3, 3))
    starts, lengths = np.array([4, 0, 9]), np.array([5, 4, 1])  # longest first
    found, steps = language.forward_backward(scores, moves, starts, lengths)
    expected, expected_steps = np.zeros_like(scores), np.zeros_like(moves)
    for start, length in zip(starts, lengths, strict=True):
        ways = list(itertools.product(range(3), repeat=int(length)))
        weights = np.exp([sum(scores[start + n, x] for n, x in enumerate(way)) + sum(moves[p] for p in itertools.pairwise(way)) for way in ways])
        for way, share in zip(ways, weights / weights.sum(), strict=True):
            expected[start + np.arange(length), way] += share
            for pair in itertools.pairwise(way):
                expected_steps[pair] += share
    assert found == pytest.approx(expected) and steps == pytest.approx(expected_steps)


def test_the_kth_largest_key_is_exact(spark):
    values = np.random.default_rng(4).normal(size=3000).round(2).tolist() + [1e9, -1e9]
    scores = spark.createDataFrame([(v,) for v in values], "key double")
    ordered = sorted(values, reverse=True)
    for k in (1, 2, 700, 3001, 3002, 5000):
        assert quality.kth_largest(scores, k) == ordered[min(k, len(ordered)) - 1]
    assert quality.kth_largest(scores, 0) == quality.kth_largest(scores.where("false"), 3) == float("inf")
