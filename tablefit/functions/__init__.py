"""Column expressions shared by the operators."""

from tablefit.functions.numbers import DECIMAL_PATTERN
from tablefit.functions.vectors import (
    all_finite,
    argmax,
    argmin,
    dot,
    seeded_uniform,
    sigmoid,
    squared_distance,
)

__all__ = [
    "DECIMAL_PATTERN",
    "all_finite",
    "argmax",
    "argmin",
    "dot",
    "seeded_uniform",
    "sigmoid",
    "squared_distance",
]
