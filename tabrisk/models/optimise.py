"""Limited-memory quasi-Newton minimisation of many smooth functions at once.

All functions are evaluated together, so that one pass over distributed data serves
every fit of a grid.  Each moves on by itself: while one shortens a step that was too long,
the others take their next.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MEMORY = 10
_SMALLEST_STEP = 2.0**-30


def _directions(slope: np.ndarray, moves: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """Minus the gradients, turned and scaled by the curvature seen in the last steps, the
    newest of which come last.  Steps not taken yet are zero."""
    def along(a, b):
        return np.einsum("ij,ij->i", a, b)[:, None]

    def ratio(a, b):
        return np.divide(a, b, out=np.zeros_like(a), where=b > 0)

    way, used = -slope, []
    for move, turn in zip(moves[::-1], turns[::-1]):
        share = ratio(along(move, way), along(move, turn))
        way = way - share * turn
        used.append(share)
    known = ratio(along(moves[-1], turns[-1]), along(turns[-1], turns[-1]))
    way = way * np.where(known > 0, known, 1 / np.maximum(1, np.abs(slope).max(1))[:, None])
    for move, turn, share in zip(moves, turns, reversed(used)):
        way = way + (share - ratio(along(turn, way), along(move, turn))) * move
    return way


def minimise(evaluate: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], start: np.ndarray,
             tolerance: float = 1e-6, most_steps: int = 200) -> np.ndarray:
    """The minima of convex functions, one for each row of ``start``.

    ``evaluate`` gets one point for each function and returns their values and gradients.
    A function is finished when no part of its gradient exceeds ``tolerance``, when it has
    taken ``most_steps`` steps or when no step lowers it any more."""
    point = np.array(start, float)
    value, slope = (np.array(x, float) for x in evaluate(point))
    moves, turns = np.zeros((2, _MEMORY, *point.shape))
    way = _directions(slope, moves, turns)
    step, taken = np.ones(len(point)), np.zeros(len(point), int)
    while True:
        active = (np.abs(slope).max(1) > tolerance) & (taken < most_steps) & (step > _SMALLEST_STEP)
        if not active.any():
            return point
        there = point + np.where(active, step, 0)[:, None] * way
        new_value, new_slope = evaluate(there)
        fall = np.einsum("ij,ij->i", slope, way)
        good = active & (new_value <= value + 1e-4 * step * fall + 1e-14 * np.abs(value))
        moved, turned = there - point, new_slope - slope
        bent = good & (np.einsum("ij,ij->i", moved, turned) > 0)
        for seen, newest in ((moves, moved), (turns, turned)):
            seen[:-1, bent] = seen[1:, bent]
            seen[-1, bent] = newest[bent]
        point[good], value[good], slope[good] = there[good], new_value[good], new_slope[good]
        way[good] = _directions(slope[good], moves[:, good], turns[:, good])
        step = np.where(good, 1.0, step / 4)
        taken += good
