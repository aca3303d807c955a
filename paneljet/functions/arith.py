"""Arithmetic with the semantics of the analysis: IEEE division, half-even
rounding, midpoints and the complementary error function."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ieee_divide(num: Column | str, den: Column | str) -> Column:
    """Division in doubles with IEEE results instead of errors.

    x / 0 is +infinity or -infinity by the sign of x; 0 / 0 and inf / inf,
    which IEEE makes NaN, are null; a null operand gives null. Spark's own
    division raises (ANSI) or returns null on a zero divisor, so the zero case
    is handled explicitly.
    """
    n, d = _c(num).cast("double"), _c(den).cast("double")
    quotient = n / d
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == 0, F.when(n > 0, F.lit(POS_INF)).when(n < 0, F.lit(NEG_INF)))
        .when(F.isnan(quotient), F.lit(None).cast("double"))
        .otherwise(quotient)
    )


def is_finite(col: Column | str) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(POS_INF))


def finite_or_zero(col: Column | str) -> Column:
    """The value as double, with null, NaN and +/-infinity replaced by 0."""
    c = _c(col).cast("double")
    return F.when(is_finite(c), c).otherwise(F.lit(0.0))


def midpoint(lo: Column | str, hi: Column | str) -> Column:
    """Mean of a minimum and a maximum; null when either is null."""
    return (_c(lo) + _c(hi)) / 2.0


def round_half_even(col: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with ties to the even digit.

    Spark's ``bround`` works on the decimal value of the double, so a value
    such as 0.125 is a true tie and rounds to 0.12, as NumPy does.
    """
    return F.bround(_c(col).cast("double"), digits)


def round_percent(part: Column | str, whole: Column | str, digits: int = 2) -> Column:
    """``part`` in percent of ``whole``, rounded half to even; null when ``whole`` is 0.

    The part is multiplied first: 23 of 160 is then exactly 14.375, a tie.
    """
    whole = _c(whole).cast("double")
    return round_half_even(100.0 * _c(part) / F.when(whole != 0, whole), digits)


def erfc(col: Column | str) -> Column:
    """Complementary error function, evaluated on the JVM by commons-math3
    (null in, null out: the reflective call itself rejects a null argument)."""
    x = _c(col).cast("double")
    text = F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), x)
    return F.when(x.isNotNull() & ~F.isnan(x), text.cast("double"))


def chi_square_p_value(chi2: Column | str) -> Column:
    """Upper tail probability of a chi-square statistic with one degree of freedom."""
    return erfc(F.sqrt(_c(chi2) / 2.0))


# --- the same rules as DuckDB SQL, for exact cross-checks of the Spark plans ---


def ieee_divide_sql(num: str, den: str) -> str:
    """SQL of :func:`ieee_divide`."""
    return (
        f"(CASE WHEN ({num}) IS NULL OR ({den}) IS NULL THEN NULL "
        f"WHEN ({den}) = 0 THEN CASE WHEN ({num}) > 0 THEN 'inf'::DOUBLE WHEN ({num}) < 0 THEN '-inf'::DOUBLE END "
        f"WHEN isnan(({num}) / ({den})) THEN NULL ELSE ({num}) / ({den}) END)"
    )


def erfc_sql(x: str) -> str:
    """Complementary error function for DuckDB, which has none.

    Chebyshev fit of Press et al., Numerical Recipes (erfcc), fractional error
    below 1.2e-7 everywhere; good for comparisons with a relative tolerance.
    """
    # Coefficients of the published fit, in order.
    coefs = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
             0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    t = f"(1.0 / (1.0 + 0.5 * abs({x})))"
    poly = f"{coefs[-1]}"
    for c in reversed(coefs[1:-1]):
        poly = f"({c} + {t} * {poly})"
    ans = f"({t} * exp(-abs({x}) * abs({x}) + {coefs[0]} + {t} * {poly}))"
    return f"(CASE WHEN ({x}) >= 0 THEN {ans} ELSE 2.0 - {ans} END)"
