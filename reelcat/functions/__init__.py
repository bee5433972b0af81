"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from reelcat.functions.columns import (
    exact_mean,
    fold,
    full_name,
    lenient_float,
    lenient_int,
    mean_rating,
    norm_op,
    rating_dec,
    rating_sum,
    round2,
    strip_ws,
)

__all__ = [
    "exact_mean",
    "fold",
    "full_name",
    "lenient_float",
    "lenient_int",
    "mean_rating",
    "norm_op",
    "rating_dec",
    "rating_sum",
    "round2",
    "strip_ws",
]
