"""Grid axes and distance expressions for ``struct<q, s>`` points and their bounding boxes."""

from typing import NamedTuple

from gatelens.functions.numbers import double

BOUNDING_BOX = (
    "struct(min(q) AS q_low, max(q) AS q_high, min(s) AS s_low, max(s) AS s_high)"
)


class Axis(NamedTuple):
    """A grid axis of ``steps`` evenly spaced values from ``low`` to ``high``, inclusive."""

    low: float
    high: float
    steps: int

    def at(self, index: str) -> str:
        """Return the axis value at a zero-based index."""
        return f"({double(self.high - self.low)} * {index} / {self.steps - 1} + {double(self.low)})"


def squared_distance(a: str, b: str) -> str:
    """Return the squared Euclidean distance between two points."""
    return _sum_of_squares(*(f"{a}.{axis} - {b}.{axis}" for axis in "qs"))


def min_squared_distance(a: str, b: str) -> str:
    """Return a lower bound on the squared distance between points in two bounding boxes."""
    return _sum_of_squares(
        *(
            f"greatest({a}.{x}_low - {b}.{x}_high, {b}.{x}_low - {a}.{x}_high, 0)"
            for x in "qs"
        )
    )


def max_squared_distance(a: str, b: str) -> str:
    """Return an upper bound on the squared distance between points in two bounding boxes."""
    return _sum_of_squares(
        *(
            f"greatest({a}.{x}_high - {b}.{x}_low, {b}.{x}_high - {a}.{x}_low)"
            for x in "qs"
        )
    )


def _sum_of_squares(delta_q: str, delta_s: str) -> str:
    return f"(pow({delta_q}, 2) + pow({delta_s}, 2))"
