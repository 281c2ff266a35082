"""Column expressions: missing values, typed-number parsing, label text,
the standard normal quantile and seeded hashing.

Everything here builds a ``Column`` from built-in functions, so it stays in
whole-stage code generation and works the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enginesense.schema import BREAKDOWN_TEXT, NORMAL_TEXT


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """Cast to double and treat NaN as missing (NULL)."""
    x = _col(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def finite_or_null(c) -> Column:
    """NULL for NaN and infinite values, the value otherwise."""
    x = _col(c).cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")),
                  F.lit(None).cast("double")).otherwise(x)


def decode_label(c) -> Column:
    """1 gives 'Breakdown', any other non-NULL value 'Not breakdown'."""
    x = _col(c)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(x == 1, F.lit(BREAKDOWN_TEXT))
            .otherwise(F.lit(NORMAL_TEXT)))


# White space removed around typed numbers: ASCII controls and the Unicode
# separator classes (which include the no-break space).
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
# A decimal or exponent number with an optional sign, ASCII digits only.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The not-a-number spelling accepted as a missing value, in any case.
_NAN = r"^(?i)nan$"


def strip_white_space(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def parse_number(c, stripped: Column | None = None) -> tuple[Column, Column]:
    """Parse typed text into a double; ``stripped`` is the text without outer white space, if at hand.

    Returns ``(value, state)`` where state is ``'missing'`` for NULL or the
    empty string, ``'invalid'`` for text that is not a finite number, and
    ``'ok'`` otherwise. ``nan`` in any case is accepted as a missing value
    (value NULL, state ok).
    """
    raw = _col(c)
    text = strip_white_space(raw) if stripped is None else stripped
    is_nan = text.rlike(_NAN)
    looks_numeric = text.rlike(_NUMBER)
    number = F.when(looks_numeric, text.try_cast("double"))
    finite = number.isNotNull() & (F.abs(number) != float("inf"))
    state = (F.when(raw.isNull() | (raw == ""), F.lit("missing"))
             .when(is_nan, F.lit("ok"))
             .when(finite, F.lit("ok"))
             .otherwise(F.lit("invalid")))
    value = F.when(finite & ~is_nan, number).otherwise(F.lit(None).cast("double"))
    return value, state


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of the columns and a seed; independent of partitioning."""
    return F.xxhash64(F.lit(int(seed)), *[_col(c) for c in cols])


# Coefficients of the rational approximations in Wichura's algorithm AS 241
# (PPND16, Applied Statistics 37, 1988), accurate to about 1e-16.
_AS241_A = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
            13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
            33430.575583588128105, 2509.0809287301226727]
_AS241_B = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
            21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
            5226.495278852545925]
_AS241_C = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
            3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
            0.0227238449892691845833, 7.7454501427834140764e-4]
_AS241_D = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
            0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
            1.05075007164441684324e-9]
_AS241_E = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
            0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
            2.71155556874348757815e-5, 2.01033439929228813265e-7]
_AS241_F = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
            7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
            2.04426310338993978564e-15]


def _poly(coefs: list[float], x: Column) -> Column:
    """Horner evaluation of sum(coefs[i] * x**i)."""
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p) -> Column:
    """Standard normal quantile function (inverse CDF) of a probability column.

    NULL outside the open interval (0, 1).
    """
    p = _col(p).cast("double")
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_AS241_A, r_central) / _poly(_AS241_B, r_central)
    tail_p = F.when(q < 0, p).otherwise(F.lit(1.0) - p)
    r = F.sqrt(-F.log(tail_p))
    near = _poly(_AS241_C, r - F.lit(1.6)) / _poly(_AS241_D, r - F.lit(1.6))
    far = _poly(_AS241_E, r - F.lit(5.0)) / _poly(_AS241_F, r - F.lit(5.0))
    tail = F.when(r <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return (F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
            .when(F.abs(q) <= 0.425, central)
            .otherwise(tail))
