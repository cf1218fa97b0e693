"""Number helpers that stay inside Spark's generated code.

``round4`` rounds a double to four decimals the way Python's ``round(x, 4)``
does: to nearest, ties to even, judged on the exact binary value of ``x``.
Spark's own ``round``/``bround`` decide ties on the shortest decimal form of the
double and ``format_number`` misjudges some small values, so none of them
reproduces that rule. Here ``x * 10^4`` is formed without rounding error as the
sum of two exact products (Veltkamp split of ``x``), the sum is rounded with
``rint`` and the exact rounding error of that sum (Knuth's TwoSum) breaks the
ties that the rounded sum cannot see.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^27 + 1: the Veltkamp splitting constant for IEEE doubles.
_SPLITTER = 134217729.0
# Above this magnitude x * 10^4 no longer has a fractional part worth rounding.
_EXACT_LIMIT = 4.0e11


def _as_col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda over a bound variable).

    Keeps expressions that reuse an intermediate many times from growing
    exponentially when Spark inlines them into later projections.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def round_to(x: Column | str, scale_power: float) -> Column:
    """Round ``x`` to ``1/scale_power`` units, ties to even on the exact binary value."""
    sp = F.lit(scale_power)

    def split(v: Column) -> Column:
        # Veltkamp split: hi has at most 26 significant bits, lo = v - hi the rest,
        # so hi * sp and lo * sp are exact products.
        return let(
            v * F.lit(_SPLITTER),
            lambda c: let(
                c - (c - v),
                lambda hi: F.struct((hi * sp).alias("a"), ((v - hi) * sp).alias("b")),
            ),
        )

    def rounded(p: Column) -> Column:
        a, b = p["a"], p["b"]
        return let(
            a + b,
            lambda s: let(
                s - a,
                lambda bv: let(
                    F.struct(((a - (s - bv)) + (b - bv)).alias("err"), F.rint(s).alias("r")),
                    lambda q: let(
                        s - q["r"],
                        lambda d: F.when((d == F.lit(0.5)) & (q["err"] > 0), q["r"] + 1)
                        .when((d == F.lit(-0.5)) & (q["err"] < 0), q["r"] - 1)
                        .otherwise(q["r"]),
                    ),
                ),
            ),
        )

    def body(v: Column) -> Column:
        return (
            F.when(v.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), v)
            .when(F.abs(v) >= F.lit(_EXACT_LIMIT), v)
            .otherwise(let(split(v), rounded) / sp)
        )

    return let(_as_col(x).cast("double"), body)


def round4(x: Column | str) -> Column:
    """Round to 4 decimals exactly as Python's ``round(x, 4)``."""
    return round_to(x, 10000.0)


def percent_text(rate: Column | str, decimals: int) -> Column:
    """``rate`` as a percentage with ``decimals`` decimals and a ``%`` sign, e.g. ``6.2%``."""
    return F.concat(F.format_number(_as_col(rate) * 100, decimals), F.lit("%"))


def plain_fixed(x: Column | str, decimals: int) -> Column:
    """Fixed-point text without thousands separators, e.g. ``-12.50``."""
    return F.regexp_replace(F.format_number(_as_col(x), decimals), ",", "")


def plain_number(x: Column | str) -> Column:
    """A double as plain decimal text (``10000000.0`` rather than ``1.0E7``).

    Spark prints doubles outside [1e-3, 1e7) in scientific notation; those are
    re-expressed through an exact decimal of the same shortest digits.
    """
    x = _as_col(x).cast("double")
    short = x.cast("string")
    big = F.regexp_replace(
        F.regexp_replace(x.cast("decimal(38,6)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    small = F.regexp_replace(
        F.regexp_replace(short.cast("decimal(38,37)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), short)
        .when(~short.contains("E"), short)
        .when((F.abs(x) >= 1) & (F.abs(x) < F.lit(1e31)), big)
        .when((F.abs(x) < 1) & (F.abs(x) >= F.lit(1e-30)), small)
        .otherwise(short)
    )
