"""Balanced sampling with the cube method (Deville and Tillé, 2004).

The inclusion probabilities form a point in the unit cube, and a sample is one of its vertices. The
*flight phase* is a random walk towards a vertex. Each step has zero mean and lies in the null
space of two constraints, the expected unit count and the expected total size, so it preserves both
totals and every unit's inclusion probability. The flight ends when at most two units are still
fractional, and the *landing phase* rounds them. If the error in total size would be too large, as
can happen with few units or highly skewed sizes, the unit count constraint is relaxed, which
biases the inclusion probabilities accordingly.
"""

from __future__ import annotations

from itertools import count, product

import numpy as np

CONSTRAINTS = 2
_SETTLED = 1e-9
# Number of steps that update every unit. Each takes linear time and rounds about one unit.
_STEPS_AGAINST_ALL = 256
# Each step makes one move per this many fractional units, so small problems run sequentially.
_UNITS_PER_MOVE = 16
# If a landing is out of tolerance, search all vertices over _LANDING_UNITS units, then retry with
# up to _FLIGHTS flights.
_LANDING_UNITS = 14
_FLIGHTS = 16


def is_fractional(chances: np.ndarray) -> np.ndarray:
    """Return a mask of the probabilities strictly between 0 and 1."""
    return (chances > 0) & (chances < 1)


def draw(
    chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, slack: float
) -> np.ndarray:
    """Draw a sample within ``slack`` of the expected total size, or else the closest one found."""

    def size_error(sample: np.ndarray) -> float:
        return abs((sample - chances) @ sizes)

    start_probs, samples = chances, []
    for _ in range(_FLIGHTS):
        flight_probs = run_flight_phase(start_probs, sizes, rng)
        samples.append(run_landing_phase(flight_probs, sizes))
        if size_error(samples[-1]) > slack:
            samples.append(
                _run_extended_landing(samples[-1], chances, sizes, rng, slack)
            )
        is_optimal = (
            is_fractional(chances).sum() <= _LANDING_UNITS
            or not is_fractional(flight_probs).any()
        )
        if size_error(samples[-1]) <= slack or is_optimal:
            break
        start_probs = _round_unit_and_rebalance(
            start_probs,
            sizes,
            np.argmax((sizes + 1) * is_fractional(flight_probs)),
            rng,
        )
    return min(samples, key=size_error)


def run_flight_phase(
    chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but at most two probabilities to 0 or 1, preserving both totals.

    The largest units are rounded first, one at a time, while the others can still compensate.
    After that, disjoint triples are updated together, since any three units have a null direction.
    Each triple has two large units and a small one, so that small units remain for the landing.
    """
    chances = chances.astype(float)
    pending = np.argsort(-sizes, kind="stable")
    for step in count():
        pending = pending[is_fractional(chances[pending])]
        if len(pending) <= CONSTRAINTS:
            return chances
        if step < _STEPS_AGAINST_ALL:
            units = pending[None]
            directions = _find_null_direction(chances[pending], sizes[pending])[None]
        else:
            num_triples = max(1, len(pending) // _UNITS_PER_MOVE)
            units = np.column_stack(
                [pending[: 2 * num_triples].reshape(-1, 2), pending[-num_triples:]]
            )
            directions = np.cross(sizes[units], np.ones(3))
            directions[~directions.any(axis=1)] = (1, -1, 0)
        chances[units] = _take_random_step(chances[units], directions, rng)


def run_landing_phase(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining fractional units, minimizing the error in total size, then in count."""
    remaining = np.flatnonzero(is_fractional(chances))

    def imbalance(vertex: tuple[int, ...]) -> tuple[float, float]:
        delta = np.array(vertex) - chances[remaining]
        return abs(delta @ sizes[remaining]), abs(delta.sum())

    sample = chances.copy()
    sample[remaining] = min(product((0, 1), repeat=len(remaining)), key=imbalance)
    return sample


def _run_extended_landing(
    sample: np.ndarray,
    chances: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    slack: float,
) -> np.ndarray:
    """Search all roundings of a few units for the smallest change that meets the size tolerance."""
    units = rng.permutation(np.flatnonzero(is_fractional(chances)))[:_LANDING_UNITS]
    deltas = (
        np.arange(2 ** len(units))[:, None] >> np.arange(len(units)) & 1
    ) - sample[units]
    size_errors = np.abs((sample - chances) @ sizes + deltas @ sizes[units])
    count_errors = np.abs((sample - chances).sum() + deltas.sum(axis=1))
    best = np.lexsort(
        (np.abs(deltas).sum(axis=1), np.floor(count_errors), size_errors.clip(slack))
    )[0]
    return sample + np.bincount(units, deltas[best], len(sample))


def _round_unit_and_rebalance(
    chances: np.ndarray, sizes: np.ndarray, unit: int, rng: np.random.Generator
) -> np.ndarray:
    """Round one unit to 0 or 1 and adjust the others proportionally to compensate for its size."""
    others = is_fractional(chances) & (np.arange(len(chances)) != unit)
    expected_size = chances[others] @ sizes[others]
    max_size = sizes[others].sum()
    target_sizes = expected_size + (chances[unit] - np.arange(2)) * sizes[unit]
    shortfalls = np.abs(target_sizes - target_sizes.clip(0, max_size))
    outcome = (
        shortfalls.argmin() if shortfalls.any() else int(rng.random() < chances[unit])
    )
    delta = target_sizes.clip(0, max_size)[outcome] - expected_size
    headroom = 1 - chances[others] if delta > 0 else chances[others]
    rebalanced = chances.copy()
    rebalanced[unit] = outcome
    rebalanced[others] += headroom * delta / max(headroom @ sizes[others], _SETTLED)
    return _snap_to_bounds(rebalanced)


def _snap_to_bounds(chances: np.ndarray) -> np.ndarray:
    return np.where(abs(chances - chances.round()) < _SETTLED, chances.round(), chances)


def _find_null_direction(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Find the null direction that increases the first unit with the least change to the others.

    Units near 0 or 1 move less. If all other units have the same size, two of them move in
    opposite directions instead.
    """
    if np.ptp(sizes[1:]) == 0:
        return np.pad([0.0, 1.0, -1.0], (0, len(sizes) - 3))
    weights = chances[1:] * (1 - chances[1:])
    weights /= weights.sum()
    # Centre the sizes in two steps for numerical stability when one unit has nearly all the weight.
    centred = sizes - sizes[1:][weights.argmax()]
    centred = centred - weights @ centred[1:]
    slope = centred[0] / (weights @ centred[1:] ** 2)
    return np.append(1, -weights * (1 + slope * centred[1:]))


def _take_random_step(
    points: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each point forwards or backwards to a face of the cube, using a zero-mean step."""
    max_forward = _max_step_sizes(points, directions)
    max_backward = _max_step_sizes(points, -directions)
    steps = np.where(
        rng.random(len(points)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    return _snap_to_bounds(points + steps[:, None] * directions)


def _max_step_sizes(points: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return the largest step each point can take in its direction without leaving the cube."""
    headroom = np.where(directions > 0, 1 - points, points)
    unbounded = np.full(points.shape, np.inf)
    return np.divide(
        headroom, abs(directions), out=unbounded, where=directions != 0
    ).min(axis=1)
