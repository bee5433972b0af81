"""Scalar column expressions.

The loader's number rules: integer text is an optional sign and decimal digits
only, anything else reads as 0 and out-of-range values clamp to the 64-bit
limits; float text is a decimal or hexadecimal float with optional sign and
exponent, or inf/infinity in any case, anything else reads as 0.0, NaN reads as
null and overflow reads as infinity. Spark's own casts are looser (they trim
spaces and accept a ``d`` suffix), so each cast sits behind an anchored pattern.

Means of ratings are computed exactly: ratings are summed as decimals and the
quotient is taken at 18 decimals before rounding, so a half-cent tie rounds away
from zero as it would on paper, and no two engines disagree on the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MAX = 9223372036854775807
LONG_MIN = -9223372036854775808

# Anchored with \A and \z: `$` would let a trailing newline through.
INT_TEXT = r"\A[+-]?[0-9]+\z"
DEC_FLOAT_TEXT = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
HEX_FLOAT_TEXT = r"\A([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)\z"
INF_TEXT = r"\A(?i)([+-]?)(?:inf|infinity)\z"
NAN_TEXT = r"\A(?i)nan\z"

# Ratings and their sums are exact below 1e20.
RATING_DEC = "decimal(30,10)"
SUM_DEC = "decimal(30,10)"
COUNT_DEC = "decimal(13,0)"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c) -> Column:
    """Text to bigint by the integer rule."""
    c = _c(c)
    as_long = c.try_cast("bigint")
    return (
        F.when(c.isNull() | ~c.rlike(INT_TEXT), F.lit(0).cast("bigint"))
        .when(as_long.isNotNull(), as_long)
        .when(c.startswith("-"), F.lit(LONG_MIN).cast("bigint"))
        .otherwise(F.lit(LONG_MAX).cast("bigint"))
    )


def _hex_float(c: Column) -> Column:
    sign = F.regexp_extract(c, HEX_FLOAT_TEXT, 1)
    whole = F.regexp_extract(c, HEX_FLOAT_TEXT, 2)
    frac = F.regexp_extract(c, HEX_FLOAT_TEXT, 3)
    exp = F.regexp_extract(c, HEX_FLOAT_TEXT, 4)
    # Any exponent this long gives infinity or zero.
    exp = F.coalesce(exp.try_cast("int"), F.when(exp.startswith("-"), -1_000_000).otherwise(1_000_000)).cast("bigint")
    digits = F.regexp_replace(F.concat(whole, frac), r"^0+", "")
    # 15 significant hex digits are more than a double holds; the cast rounds them. Of further digits it
    # only matters whether any is not 0, which a 16th digit records.
    more = F.when(F.length(digits) > 15, F.when(F.substring(digits, 16, 1_000_000_000).rlike("[^0]"), "1").otherwise("0")).otherwise("")
    kept = F.concat(F.substring(digits, 1, 15), more)
    dropped = F.greatest(F.length(digits) - 16, F.lit(0))
    mant = F.coalesce(F.conv(F.when(kept == "", "0").otherwise(kept), 16, 10).try_cast("double"), F.lit(0.0))
    scale = exp - 4 * F.length(frac) + 4 * dropped
    # Two factors, as one alone can be too small for a double where the product is not.
    half = F.floor(scale / 2)
    val = F.when(mant == 0.0, F.lit(0.0)).otherwise(mant * F.pow(F.lit(2.0), half.cast("double")) * F.pow(F.lit(2.0), (scale - half).cast("double")))
    return F.when(sign == "-", -val).otherwise(val)


def lenient_float(c) -> Column:
    """Text to double by the float rule."""
    c = _c(c)
    has_hex_digit = F.regexp_extract(c, HEX_FLOAT_TEXT, 2).rlike("[0-9a-fA-F]") | F.regexp_extract(
        c, HEX_FLOAT_TEXT, 3
    ).rlike("[0-9a-fA-F]")
    return (
        F.when(c.isNull(), F.lit(0.0))
        .when(c.rlike(DEC_FLOAT_TEXT), c.try_cast("double"))
        .when(c.rlike(HEX_FLOAT_TEXT) & has_hex_digit, _hex_float(c))
        .when(
            c.rlike(INF_TEXT),
            F.when(F.regexp_extract(c, INF_TEXT, 1) == "-", F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
        .when(c.rlike(NAN_TEXT), F.lit(None).cast("double"))
        .otherwise(F.lit(0.0))
    )


def full_name(first="first_name", last="last_name") -> Column:
    """First name, one space, last name, untrimmed; null when either part is null."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Unicode aware), keep inner runs."""
    return F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", "")


def fold(c) -> Column:
    """Trim surrounding white space and lower-case: the comparison form of labels."""
    return F.lower(strip_ws(c))


def norm_op(c="op") -> Column:
    """Edit operation read trimmed and case-folded."""
    return fold(c)


def rating_dec(c="rank") -> Column:
    """A rating as an exact decimal; null for null, infinity and what a decimal cannot hold."""
    return _c(c).try_cast(RATING_DEC)


def rating_sum(c="rank") -> Column:
    """Exact sum of ratings, as an aggregate expression."""
    return F.sum(rating_dec(c)).try_cast(SUM_DEC)


def exact_mean(total: Column, n: Column) -> Column:
    """total / n as a decimal with 18 decimals; null when n is 0."""
    return F.when(n > 0, total.cast(SUM_DEC) / n.cast(COUNT_DEC))


def round2(mean_dec: Column) -> Column:
    """Round an exact decimal mean to 2 decimals, half away from zero, as double."""
    return F.round(mean_dec, 2).cast("double")


def all_exact(c="rank") -> Column:
    """Aggregate: whether every non-null rating is an exact decimal."""
    return F.count(rating_dec(c)) == F.count(_c(c))


def total_rating(c="rank") -> Column:
    """Aggregate: sum of the ratings as a double, exact unless one is infinite or huge."""
    return F.coalesce(F.when(all_exact(c), rating_sum(c)).cast("double"), F.sum(_c(c)))


def mean_rating(c="rank", digits: int | None = None) -> Column:
    """Aggregate: mean of the non-null ratings as a double, exact unless one is infinite or huge.

    With ``digits`` it is rounded, half away from zero.
    """
    exact, plain = F.when(all_exact(c), exact_mean(rating_sum(c), F.count(_c(c)))), F.avg(_c(c))
    if digits is not None:
        exact, plain = F.round(exact, digits), F.round(plain, digits)
    return F.coalesce(exact.cast("double"), plain)
