"""Bin-packing planner based on linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan is built from a histogram of piece lengths, and sequences with the same layout are
processed together. Its size and cost depend on the sequence length, not on the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-7
PIVOTS_PER_SIZE = 50


class Layout(NamedTuple):
    """A packing pattern shared by a number of ``sequences``.

    ``slots`` holds ``(length, copies)`` pairs, and ``room`` is the unused capacity per sequence.
    """

    room: int
    slots: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, copies: int, sequences: int) -> Layout:
        return Layout(
            self.room - length * copies, (*self.slots, (length, copies)), sequences
        )


def _take_longest(
    length_counts: Counter[int], n_pieces: int
) -> Iterator[tuple[int, int]]:
    """Remove up to ``n_pieces`` of the longest pieces, yielding ``(length, count)`` pairs."""
    while n_pieces and length_counts:
        length = max(length_counts)
        count = min(n_pieces, length_counts[length])
        n_pieces -= count
        length_counts[length] -= count
        if not length_counts[length]:
            del length_counts[length]
        yield length, count


def group_lengths(
    length_counts: Mapping[int, int], n_groups: int
) -> dict[int, Counter[int]]:
    """Split the sorted pieces into groups of equal cardinality, keyed by their maximum length."""
    remaining_counts = Counter(length_counts)
    cardinality = -(-remaining_counts.total() // n_groups)
    grouped: dict[int, Counter[int]] = defaultdict(Counter)
    while remaining_counts:
        max_length = max(remaining_counts)
        grouped[max_length].update(dict(_take_longest(remaining_counts, cardinality)))
    return grouped


def _build_knapsack_solver(
    sizes: np.ndarray, capacity: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an unbounded knapsack solver that maps per-size values to an optimal configuration."""
    levels, capacities = [], np.array([capacity])
    while (remaining := capacities[:, None] - sizes).max() >= 0:
        capacities = np.unique(remaining[remaining >= 0])
        levels.append((remaining >= 0, np.searchsorted(capacities, remaining)))

    def solve(values: np.ndarray) -> np.ndarray:
        best_values = np.zeros(len(capacities))
        choices = []
        for fits, next_state in reversed(levels):
            candidate_values = np.where(
                fits & (values > 0), values + best_values[next_state], 0
            )
            best_values = candidate_values.max(axis=1)
            choices.append((candidate_values.argmax(axis=1), best_values, next_state))
        configuration, state = np.zeros(len(sizes)), 0
        for choice, best_values, next_state in reversed(choices):
            if best_values[state] <= 0:
                break
            configuration[choice[state]] += 1
            state = next_state[state, choice[state]]
        return configuration

    return solve


def solve_configuration_lp(
    demands: Mapping[int, int], capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Solve the configuration LP by column generation (Gilmore and Gomory, 1961).

    Yields each configuration as a ``{size: copies}`` mapping, with its usage count rounded down.
    """
    sizes = np.array(list(demands))
    demand_vector = np.array(list(demands.values()), float)
    solve_knapsack = _build_knapsack_solver(sizes, capacity)
    basis = np.diag(capacity // sizes).astype(float)
    basis_inverse = np.diag(1 / basis.diagonal())
    # Every basis is a valid packing, so the iteration limit only guards against cycling on ties.
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = solve_knapsack(dual_prices)
        if dual_prices @ entering <= 1 + TOLERANCE:
            break
        usage = basis_inverse @ demand_vector
        direction = basis_inverse @ entering
        eligible_rows = np.flatnonzero(direction > TOLERANCE)
        leaving = eligible_rows[
            np.argmin(usage[eligible_rows] / direction[eligible_rows])
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], basis[:, leaving] = pivot_row, entering
    for column, usage in zip(basis.T, basis_inverse @ demand_vector, strict=True):
        if usage + TOLERANCE >= 1:
            yield {int(s): int(n) for s, n in zip(sizes, column) if n}, int(
                usage + TOLERANCE
            )


def _fill_configurations(
    grouped: dict[int, Counter[int]], capacity: int
) -> Iterator[Layout]:
    """Fill the LP configurations with actual lengths, leaving unassigned pieces in ``grouped``."""
    demands = {size: length_counts.total() for size, length_counts in grouped.items()}
    for configuration, usage in (
        solve_configuration_lp(demands, capacity) if demands else ()
    ):
        usage = min(
            usage, *(grouped[size].total() // n for size, n in configuration.items())
        )
        layouts = [Layout(capacity, (), usage)]
        for size in Counter(configuration).elements():
            layouts = [
                layout.extended(length, 1, count)
                for layout in layouts
                for length, count in _take_longest(grouped[size], layout.sequences)
            ]
        yield from layouts


def best_fit_decreasing(
    layouts: list[Layout], length_counts: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Assign each piece, longest first, to the fullest sequence with enough remaining capacity."""
    layouts = sorted(layouts)
    for length, n_remaining in sorted(length_counts.items(), reverse=True):
        while n_remaining:
            best_fit_idx = bisect_left(layouts, (length,))
            is_new = best_fit_idx == len(layouts)
            layout = (
                Layout(capacity, (), n_remaining)
                if is_new
                else layouts.pop(best_fit_idx)
            )
            copies = min(layout.room // length, n_remaining)
            n_used = min(layout.sequences, n_remaining // copies)
            n_remaining -= n_used * copies
            insort(layouts, layout.extended(length, copies, n_used))
            if n_used < layout.sequences and not is_new:
                insort(layouts, layout._replace(sequences=layout.sequences - n_used))
    return layouts


def plan_sequences(
    length_counts: Mapping[int, int],
    capacity: int,
    n_groups: int,
    small_piece_ratio: float,
) -> list[Layout]:
    """Return layouts that together hold exactly ``length_counts[length]`` pieces of each length."""
    large_counts = {
        n: count
        for n, count in length_counts.items()
        if small_piece_ratio * capacity < n < capacity
    }
    grouped = group_lengths(large_counts, n_groups)
    layouts = list(_fill_configurations(grouped, capacity))
    remaining = sum(
        grouped.values(),
        Counter({n: c for n, c in length_counts.items() if n not in large_counts}),
    )
    return best_fit_decreasing(layouts, remaining, capacity)
