"""How many sequences the packing search needs, against plain best fit and packings known to be perfect."""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.packing import best_fit, complete_bins


def piece_by_piece(lengths, capacity):
    """Sequences that best-fit decreasing needs."""
    rooms, opened = [], 0
    for x in sorted(lengths, reverse=True):
        at = bisect_left(rooms, x)
        opened += at == len(rooms)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - x)
    return opened


def sequences(packing, lengths, capacity):
    """How many sequences a packing has, once it is sure that it holds every piece and none too many."""
    used = Counter()
    for filling, n in packing:
        assert n > 0 and sum(filling) <= capacity
        for x in filling:
            used[x] += n
    assert used == Counter(lengths)
    return sum(n for _, n in packing)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_grouped_best_fit_equals_best_fit_by_piece(lengths):
    assert sequences(best_fit(Counter(lengths), 50), lengths, 50) == piece_by_piece(lengths, 50)
    assert sequences(complete_bins(Counter(lengths), 50), lengths, 50) <= piece_by_piece(lengths, 50)


@pytest.mark.parametrize("seed", range(3))
def test_lengths_of_a_fifth_to_a_half_need_fewer_than_best_fit(seed):
    lengths = np.random.default_rng(seed).integers(820, 2048, 3000).tolist()
    assert sequences(complete_bins(Counter(lengths)), lengths, 4096) < 0.98 * piece_by_piece(lengths, 4096)


def test_pieces_that_fit_exactly_come_within_a_hundredth_of_the_optimum():
    first = np.random.default_rng(5).dirichlet([8, 8, 8], 2000)[:, :2]
    cut = np.maximum(1, (first * 4096).astype(int))
    lengths = np.column_stack([cut, 4096 - cut.sum(1)]).ravel().tolist()
    assert sequences(complete_bins(Counter(lengths)), lengths, 4096) <= 2020
