"""Column expressions that turn typed pay into US dollars.

Every function maps Columns to a Column built from Spark's own expressions, so the work stays
in the JVM under whole-stage code generation; there is no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pay amounts that parse: optional sign, digits with an optional point (or a point and
# digits), an optional exponent in either case, and only spaces around.
AMOUNT_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"

# Whitespace that separates the currency code from its name: space, tab, line feed,
# carriage return, vertical tab and form feed.
CODE_PATTERN = "[^ \\t\\n\\r\\x0B\\f]+"

# Pay is rounded to cents only below this magnitude; beyond it, cents no longer exist in a
# double and `floor` would leave the 64-bit range.
ROUNDING_LIMIT = 1e13

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(_INF))


def pay_null_guard(currency: Column | str, amount: Column | str,
                   missing: str = "NA", none: str = "None") -> Column:
    """True when pay must be NULL before parsing: no currency or amount, or their sentinels.

    Comparisons are exact, so `na`, ` NA` and `NONE` are ordinary text. Never NULL.
    """
    cur, amt = _col(currency), _col(amount)
    return cur.isNull() | (cur == F.lit(missing)) | amt.isNull() | (amt == F.lit(none))


def currency_code(currency: Column | str) -> Column:
    """First whitespace-separated token of a currency label, case kept; NULL when none."""
    token = F.regexp_extract(_col(currency), CODE_PATTERN, 0)
    return F.when(token != F.lit(""), token)


def amount_parse(amount: Column | str) -> Column:
    """Typed amount as a double truncated toward zero; NULL when unparseable or infinite."""
    text = _col(amount)
    value = F.when(text.rlike(AMOUNT_PATTERN), F.trim(text).try_cast("double"))
    # `v - v % 1` drops the fraction exactly (fmod is exact) and keeps the sign.
    return F.when(is_finite(value), value - value % F.lit(1.0))


def usd_divide_round(amount: Column | str, rate: Column | str) -> Column:
    """amount / rate rounded to whole cents, halves upward; NULL when not finite."""
    q = F.try_divide(_col(amount), _col(rate))
    rounded = F.floor(q * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)
    return F.when(is_finite(q), F.when(F.abs(q) < F.lit(ROUNDING_LIMIT), rounded).otherwise(q))


def cents(usd: Column | str) -> Column:
    """Whole cents of a dollar value, for exact sums of pay; NULL beyond 38 digits."""
    exact = _col(usd) * F.lit(100.0) + F.lit(0.5)
    # Doubles this large are whole numbers already, and too large for a bigint.
    return F.when(F.abs(exact) < 9e18, F.floor(exact).cast("decimal(38,0)")).otherwise(exact.try_cast("decimal(38,0)"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the per-row pay functions over the ``responses`` table, used by tests.

_SQL_CODE = r"nullif(regexp_extract(Currency, '[^ \t\n\r\x0B\f]+', 0), '')"
_SQL_AMOUNT = (r"CASE WHEN regexp_matches(CompTotal, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') "
               r"AND isfinite(TRY_CAST(trim(CompTotal, ' ') AS DOUBLE)) THEN trunc(TRY_CAST(trim(CompTotal, ' ') AS DOUBLE)) END")

PAY_NULL_GUARD_SQL = ("SELECT ResponseId, source_file, (Currency IS NULL OR Currency = 'NA' OR CompTotal IS NULL "
                      "OR CompTotal = 'None') AS guarded FROM responses")
CURRENCY_CODE_SQL = f"SELECT ResponseId, source_file, Currency, {_SQL_CODE} AS code FROM responses"
AMOUNT_PARSE_SQL = f"SELECT ResponseId, source_file, CompTotal, {_SQL_AMOUNT} AS amount FROM responses"
