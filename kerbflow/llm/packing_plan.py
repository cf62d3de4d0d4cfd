"""Plan packing patterns and repeat counts from a length histogram (based on Krell et al., 2021).

The cost depends only on the window size, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

# Maps each piece length to the number of pieces of that length in one sequence.
Pattern = Counter[int]


def plan_sequences(histogram: np.ndarray, depth: int) -> list[tuple[Pattern, int]]:
    """Return (pattern, repeats) pairs that use exactly ``histogram[length]`` pieces of each length.

    The window size is the histogram's last index. Non-negative least squares gives the repeat
    counts for patterns of up to ``depth`` pieces that fill the window exactly. Pieces remaining
    after rounding are packed greedily.
    """
    window = len(histogram) - 1
    patterns = [
        Counter(lengths) for lengths in exact_fit_combinations(window, depth, window)
    ]
    packing_matrix = np.zeros((len(histogram), len(patterns)))
    for column, pattern in enumerate(patterns):
        packing_matrix[list(pattern), column] = list(pattern.values())
    solution = non_negative_least_squares(packing_matrix, histogram.astype(float))

    remaining, plan = histogram.copy(), []

    def add_pattern(pattern: Pattern, max_repeats: float) -> None:
        repeats = int(
            min(max_repeats, *(remaining[length] // n for length, n in pattern.items()))
        )
        if repeats:
            plan.append((pattern, repeats))
            remaining[list(pattern)] -= repeats * np.array(list(pattern.values()))

    for column in np.argsort(-solution, kind="stable")[: np.count_nonzero(solution)]:
        add_pattern(patterns[column], np.rint(solution[column]))
    while remaining.any():
        add_pattern(_pack_longest_first(remaining, window), np.inf)
    return plan


def exact_fit_combinations(
    capacity: int, depth: int, max_length: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of lengths that sum to ``capacity``.

    Each tuple has at most ``depth`` lengths, none greater than ``max_length``.
    """
    if capacity == 0:
        yield ()
    elif depth:
        for length in range(min(capacity, max_length), (capacity - 1) // depth, -1):
            for rest in exact_fit_combinations(capacity - length, depth - 1, length):
                yield (length, *rest)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` minimizing ``||matrix @ x - target||``, using Lawson-Hanson.

    The solution has at most one nonzero entry per matrix row, so little is lost to rounding.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, np.intp)
    tolerance = 1e-9 * max(1.0, np.abs(target).max())
    # The algorithm converges on its own; the cap only guards against cycling from rounding errors.
    for _ in range(30 * len(target)):
        negative_gradient = (
            target - matrix[:, passive_set] @ solution[passive_set]
        ) @ matrix
        negative_gradient[passive_set] = 0
        if negative_gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, negative_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            unconstrained = np.linalg.solve(columns.T @ columns, columns.T @ target)
            infeasible = np.flatnonzero(unconstrained < 0)
            if not len(infeasible):
                solution[passive_set] = unconstrained
                break
            step_sizes = current[infeasible] / (
                current[infeasible] - unconstrained[infeasible]
            )
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (unconstrained - current), 0
            )
            leaving_index = infeasible[step_sizes.argmin()]
            solution[passive_set[leaving_index]], passive_set = 0, np.delete(
                passive_set, leaving_index
            )
    return solution


def _pack_longest_first(remaining: np.ndarray, capacity: int) -> Pattern:
    pattern = Pattern()
    for length in np.flatnonzero(remaining)[::-1].tolist():
        if n_pieces := min(int(remaining[length]), capacity // length):
            pattern[length] = n_pieces
            capacity -= n_pieces * length
    return pattern
