"""Plan packing patterns, and the number of sequences that use each, from a length histogram.

Implements non-negative least squares histogram packing (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). The cost depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

MAX_PIECES = 8
PATTERNS_PER_SIZE = 20_000
ITERATIONS = 100

# Run-length encoded layout of a sequence: ordered (piece length, piece count) pairs.
Pattern = tuple[tuple[int, int], ...]


def plan_patterns(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Return ``(pattern, repeats)`` pairs that hold exactly ``histogram[n]`` pieces of each length ``n``.

    The capacity is the histogram's last index. Short patterns that fill a sequence exactly are fitted
    to the histogram and their repeat counts rounded. The residual is packed with best-fit decreasing.
    """
    candidates = generate_full_patterns(histogram)
    fitted, residual = round_repeats(
        candidates, fit_repeats(candidates, histogram), histogram
    )
    return fitted + pack_best_fit(residual)


def generate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Generate candidate patterns as zero-padded rows of observed lengths that sum to the capacity.

    Each pattern size is enumerated exhaustively if it has at most `PATTERNS_PER_SIZE` candidates.
    Otherwise that many are sampled with a fixed seed, weighted by length frequency, since any
    sufficiently diverse set fits equally well.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    rng, candidates = np.random.default_rng(0), []
    for prefix_size in range(MAX_PIECES):
        if len(lengths) ** prefix_size <= PATTERNS_PER_SIZE:
            prefixes = lengths[
                np.indices([len(lengths)] * prefix_size)
                .reshape(prefix_size, len(lengths) ** prefix_size)
                .T
            ]
        else:
            prefixes = rng.choice(
                lengths,
                (PATTERNS_PER_SIZE, prefix_size),
                p=histogram[lengths] / histogram.sum(),
            )
        last_lengths = np.maximum(capacity - prefixes.sum(axis=1), 0)
        patterns = np.column_stack((prefixes, last_lengths))[
            histogram[last_lengths] > 0
        ]
        candidates.append(np.pad(patterns, ((0, 0), (0, MAX_PIECES - prefix_size - 1))))
    return -np.unique(np.sort(-np.concatenate(candidates), axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts ``x >= 0`` that minimise the sum over lengths of ``(allocated(x) - count)**2 / count``.

    The matrix is far too large and sparse for an active-set solver. These multiplicative updates
    (Daube-Witherspoon and Muehllehner, 1986) preserve non-negativity and reduce the error at every step.
    """
    pattern_ids, positions = np.nonzero(patterns)
    lengths = patterns[pattern_ids, positions]
    pattern_sizes = np.count_nonzero(patterns, axis=1)
    repeats = np.ones(len(patterns))
    for _ in range(ITERATIONS):
        allocation_ratio = np.bincount(
            lengths, repeats[pattern_ids], len(histogram)
        ) / np.maximum(histogram, 1)
        repeats *= pattern_sizes / np.bincount(
            pattern_ids, allocation_ratio[lengths], len(patterns)
        )
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[tuple[Pattern, int]], list[int]]:
    """Round repeat counts, capped by the available pieces, and return the plan and the residual histogram.

    Each pattern's rounding error is carried to the next so that small counts do not all round to zero.
    """
    rounded = np.diff(np.rint(np.cumsum(repeats)), prepend=0).astype(np.int64)
    residual, plan = histogram.tolist(), []
    for row, target_repeats in zip(
        patterns[rounded > 0].tolist(), rounded[rounded > 0].tolist()
    ):
        pattern = tuple(
            (length, row.count(length)) for length in dict.fromkeys(row) if length
        )
        if count := min(
            target_repeats,
            *(residual[length] // run_size for length, run_size in pattern),
        ):
            plan.append((pattern, count))
            for length, run_size in pattern:
                residual[length] -= count * run_size
    return plan, residual


def pack_best_fit(histogram: list[int]) -> list[tuple[Pattern, int]]:
    """Run best-fit decreasing bin packing on ``(free_space, repeats, pattern)`` groups of identical sequences."""
    capacity = len(histogram) - 1
    groups: list[tuple[int, int, Pattern]] = [(capacity, sum(histogram), ())]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, repeats, pattern = groups.pop(bisect_left(groups, (length,)))
            run_size = min(free_space // length, remaining)
            num_sequences = min(repeats, remaining // run_size)
            insort(
                groups,
                (
                    free_space - run_size * length,
                    num_sequences,
                    (*pattern, (length, run_size)),
                ),
            )
            if num_sequences < repeats:
                insort(groups, (free_space, repeats - num_sequences, pattern))
            remaining -= num_sequences * run_size
    return [(pattern, repeats) for _, repeats, pattern in groups if pattern]
