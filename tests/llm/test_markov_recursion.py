"""The vectorised recursions of the language model against plain ones that sum over all state sequences."""

from itertools import product
from math import log10

import numpy as np

from tidemark.llm.hidden_markov import Batch, Model


def plain(model, sequence):
    """Probability of a sequence with every path of states, as (path, probability)."""
    for path in product(range(len(model.first)), repeat=len(sequence)):
        p = float(model.first[path[0]])
        for t, s in enumerate(path):
            p *= float(model.emit[sequence[t], s]) * (float(model.after[path[t - 1], s]) if t else 1)
        yield path, p


def test_likelihoods_and_counts_equal_sums_over_all_paths():
    draw = np.random.default_rng(3)
    part = lambda *shape: draw.dirichlet(np.ones(shape[-1]), shape[:-1]).astype(np.float32)
    model = Model(part(1, 3)[0], part(3, 3), part(3, 5).T.copy())
    sequences = [draw.integers(0, 5, n) for n in (1, 6, 3, 6, 2)]
    batch = Batch(sequences)
    found = model.forward(batch)[0]
    first, moves, emitted = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for sequence, score in zip(sequences, found):
        paths = list(plain(model, sequence))
        total = sum(p for _, p in paths)
        assert abs(score - log10(total)) < 1e-5
        for path, p in paths:
            first[path[0]] += p / total
            for t, s in enumerate(path):
                emitted[sequence[t], s] += p / total
                if t:
                    moves[path[t - 1], s] += p / total
    for got, expected in zip(model.counts(batch), (first, moves, emitted)):
        np.testing.assert_allclose(got, expected, atol=1e-4)
