"""Exact rounding and number parsing.

Averages are kept exact by summing measures as whole cents and what is left
of them in millionths of a cent (longs), and rounding the mean with integer
arithmetic, so the result does not depend on the order in which partial sums
are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point, or a
# point followed by digits, then an optional exponent.  Spark's decimal and
# double casts parse exactly this grammar once the text is known to hold only
# these characters, which a character-set check proves far more cheaply than
# a regular expression.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
NUMBER_CHARS = "0123456789+-.eE"
# White space removed from both ends of number text.
WHITESPACE = " \t\n\r\f\u000b"

CENT_DECIMAL = "decimal(18,2)"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(text, F.lit(WHITESPACE))


def number_text(text: Column) -> Column:
    """The trimmed text when it is made of number characters only, else NULL.

    Text that passes but is still malformed (``'1e'``, ``'+-1'``, ``'.'``)
    fails the cast that follows and becomes NULL there.
    """
    trimmed = strip_space(text)
    return F.when(F.translate(trimmed, NUMBER_CHARS, "") == F.lit(""), trimmed)


def parse_number(text: Column) -> Column:
    """Text read as a double; anything that is not a number gives NULL."""
    return number_text(text).try_cast("double")


def text_to_cents(text: Column) -> Column:
    """Text read as a number of whole cents (long), NULL when not a number.

    The text is parsed as a decimal, so cents are exact for any number of
    decimals (rounded half away from zero).
    """
    return (number_text(text).try_cast(CENT_DECIMAL) * 100).cast("long")


def to_cents(value: Column) -> Column:
    """A double as whole cents (long), rounded half away from zero.

    Exact for values stored with at most two decimals, whose product with
    100 lies within rounding error of a whole number.
    """
    magnitude = F.floor(F.abs(value) * 100 + 0.5)
    return F.when(value < 0, -magnitude).otherwise(magnitude)


CENT_PARTS = 1_000_000


def cent_rest(value: Column, cents: Column) -> Column:
    """What ``to_cents`` rounded off or added, in millionths of a cent (long).

    From ten million on, doubles are too coarse to tell and it is 0.
    """
    rest = F.when(F.abs(value) < 1e7, F.rint((value * 100 - cents) * CENT_PARTS).cast("long"))
    return F.when(cents.isNotNull(), F.coalesce(rest, F.lit(0)))


def rounded_mean(total_cents: Column, count: Column, total_rest: Column | None = None) -> Column:
    """Exact mean of values summing to ``total_cents`` (and ``total_rest``
    millionths of a cent) over ``count`` values, rounded half away from zero to
    cents, as a double; NULL when count is 0.

    ``round(|S| / n)`` is computed as ``(2|S| + n) div 2n`` in integers.
    """
    total, each = total_cents, count
    if total_rest is not None:
        whole = lambda column: column.cast("decimal(27,0)")
        total, each = whole(total_cents) * CENT_PARTS + F.coalesce(total_rest, F.lit(0)), whole(count) * CENT_PARTS
    quotient = F.call_function("div", F.abs(total) * 2 + each, each * 2)
    signed = F.when(total < 0, -quotient).otherwise(quotient)
    return F.when(count > 0, signed / F.lit(100.0))


def round_half_away(value: Column, digits: int = 2) -> Column:
    """Round a double half away from zero, in double arithmetic."""
    scale = float(10**digits)
    magnitude = F.floor(F.abs(value) * scale + 0.5) / scale
    return F.when(value < 0, -magnitude).otherwise(magnitude)


def rounded_ratio(numerator_cents: Column, denominator_cents: Column) -> Column:
    """numerator / denominator (both in cents, non-negative) in cents,
    rounded half away from zero with integer arithmetic; NULL when the
    denominator is 0 or NULL."""
    quotient = F.call_function(
        "div", numerator_cents * 200 + denominator_cents, denominator_cents * 2
    )
    return F.when(denominator_cents > 0, quotient / F.lit(100.0))
