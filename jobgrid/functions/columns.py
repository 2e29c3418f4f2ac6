"""Column expressions that type and clean the raw job-market text.

Every function maps ``Column -> Column``, stays inside Spark's JVM
expressions (no Python UDF), and returns NULL for NULL input.  Casts run
under ANSI mode, so text that does not parse fails the job instead of
silently turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start of Unix time as a zone-free wall-clock value.  Adding an epoch
# offset to it gives UTC wall-clock time whatever the session time zone.
EPOCH_NTZ_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Opening and closing brackets whose spans are removed from titles:
# round, square and curly.  A span runs from an opener to the first
# closer of the same kind; nesting is not tracked.
BRACKET_SPANS = r"\([^)]*\)|\[[^\]]*\]|\{[^}]*\}"

# Multipliers that turn a salary quoted per pay period into a yearly
# amount: 1 year, 12 months, 26 fortnights, 52 weeks, 2080 working hours.
ANNUAL_FACTORS = {
    "YEARLY": 1,
    "MONTHLY": 12,
    "BIWEEKLY": 26,
    "WEEKLY": 52,
    "HOURLY": 2080,
}

# Words are maximal runs of Unicode letters or decimal digits.
WORD_CLASS = r"\p{L}\p{Nd}"
WORD_PATTERN = f"[{WORD_CLASS}]+"


def to_integer(c: Column | str) -> Column:
    """Decimal text (sign, fraction, exponent allowed) to bigint.

    Goes through ``decimal(38,0)`` so halves round away from zero
    ("22.5" -> 23, "-22.5" -> -23, "85000.0" -> 85000).  Also accepts
    numeric columns.
    """
    return _col(c).cast("decimal(38,0)").cast("long")


def to_epoch_number(c: Column | str) -> Column:
    """Epoch text such as "1700000000000.0" or "1.7E+12" as a whole number."""
    return to_integer(c)


def epoch_to_timestamp(c: Column | str, unit: str = "MILLISECOND") -> Column:
    """Epoch text in ``unit`` (MILLISECOND or SECOND) as UTC wall-clock time.

    The result is ``timestamp_ntz``; it does not move with the session
    time zone.
    """
    return F.timestamp_add(unit, to_epoch_number(c), F.expr(EPOCH_NTZ_SQL))


def numeric_flag(c: Column | str) -> Column:
    """True when the text is a number equal to 1 ("1", "1.0"), else false."""
    return _col(c).cast("double") == F.lit(1.0)


def to_boolean(c: Column | str) -> Column:
    """Boolean spellings true/t/yes/y/1 and false/f/no/n/0, any case."""
    return _col(c).cast("boolean")


def strip_brackets(c: Column | str) -> Column:
    """Delete every bracketed span, scanning left to right.

    An unclosed opener stays and surrounding spaces are kept.
    """
    return F.regexp_replace(_col(c), BRACKET_SPANS, "")


def clean_title(c: Column | str) -> Column:
    """Title as the cleaned postings carry it: spans removed, upper case, untrimmed."""
    return F.upper(strip_brackets(c))


def null_placeholder(c: Column | str, placeholder: str = "0") -> Column:
    """NULL when the text is exactly the placeholder, else the text."""
    return F.nullif(_col(c), F.lit(placeholder))


def label_key(c: Column | str) -> Column:
    """Label trimmed of spaces and upper-cased, so variants compare equal."""
    return F.upper(F.trim(_col(c)))


def annual_factor(pay_period: Column | str) -> Column:
    """Number of pay periods per year, NULL for an unknown period."""
    expr = None
    for period, factor in ANNUAL_FACTORS.items():
        cond = _col(pay_period) == F.lit(period)
        expr = F.when(cond, F.lit(factor)) if expr is None else expr.when(cond, F.lit(factor))
    return expr


def annual_salary(amount: Column | str, pay_period: Column | str) -> Column:
    """Yearly-equivalent amount (bigint) for a known pay period, else NULL."""
    return _col(amount) * annual_factor(pay_period).cast("long")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two timestamps in days, as a double."""
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return micros.cast("double") / F.lit(86_400_000_000.0)


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def words(text: Column | str) -> Column:
    """Lower-cased words of a text as an array, in order.

    Words are found before lower-casing, which turns some letters into a
    letter and a mark (``İ``) and would cut the word there.
    """
    return F.transform(F.regexp_extract_all(_col(text), F.lit(f"({WORD_PATTERN})"), 1), F.lower)


def is_decimal_text(c: Column | str) -> Column:
    """True when the text parses as a decimal number (sign, fraction, exponent)."""
    return _col(c).try_cast("decimal(38,0)").isNotNull()


def is_boolean_text(c: Column | str) -> Column:
    """True when the text is one of the accepted boolean spellings."""
    return _col(c).try_cast("boolean").isNotNull()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
