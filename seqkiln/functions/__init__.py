"""Column expressions shared by the operators."""

from seqkiln.functions.days import parse_day, round_step, is_finite
from seqkiln.functions.draws import uniform_draw
from seqkiln.functions.ranking import with_dense_position

__all__ = [
    "parse_day",
    "round_step",
    "is_finite",
    "uniform_draw",
    "with_dense_position",
]
