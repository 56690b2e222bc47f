"""Column expressions for multi-select answers and numeric text answers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-number text with an optional fraction and only spaces around; anything else
# (free text, exponents, commas) is not a number of years.
INTEGER_TEXT_PATTERN = r"^ *[+-]?[0-9]+([.][0-9]*)? *$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _regex_literal(delimiter: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)


def multiselect_split(cell: Column | str, delimiter: str = ";") -> Column:
    """Split a cell at every delimiter, keeping empty items and spacing; NULL stays NULL."""
    return F.split(_col(cell), _regex_literal(delimiter), -1)


def multiselect_count(cell: Column | str, ignored: Iterable[str] = ("", "NA"),
                      delimiter: str = ";") -> Column:
    """Number of items that are not exactly one of ``ignored``; NULL for a NULL cell.

    Items are neither trimmed nor deduplicated nor checked against a vocabulary.
    """
    ignored = list(ignored)
    items = multiselect_split(cell, delimiter)
    kept = F.filter(items, lambda x: ~x.isin(ignored)) if ignored else items
    return F.array_size(kept)


def item_trim(item: Column | str) -> Column:
    """Strip U+0020 spaces from both ends; tabs, no-break spaces and inner spaces stay."""
    return F.btrim(_col(item), F.lit(" "))


def sentinel_to_int(text: Column | str) -> Column:
    """Signed integer part of whole-number text; NULL for sentinels, free text or overflow."""
    t = _col(text)
    whole = F.substring_index(F.trim(t), ".", 1)
    return F.when(t.rlike(INTEGER_TEXT_PATTERN), whole.try_cast("int"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the per-row list and number functions over ``responses``, for tests.

def _sql_int(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '^ *[+-]?[0-9]+([.][0-9]*)? *$') "
            f"THEN TRY_CAST(split_part(trim({col}, ' '), '.', 1) AS INTEGER) END")


SENTINEL_TO_INT_SQL = (f"SELECT ResponseId, source_file, {_sql_int('YearsCode')} AS YearsCode, "
                       f"{_sql_int('WorkExp')} AS WorkExp FROM responses")
MULTISELECT_SPLIT_SQL = "SELECT ResponseId, source_file, string_split(LanguageHaveWorkedWith, ';') AS items FROM responses"
MULTISELECT_EXPLODE_SQL = (
    "SELECT ResponseId, source_file, CAST(pos AS INTEGER) AS pos, item FROM ("
    "SELECT ResponseId, source_file, unnest(string_split(LanguageHaveWorkedWith, ';')) AS item, "
    "generate_subscripts(string_split(LanguageHaveWorkedWith, ';'), 1) - 1 AS pos FROM responses "
    "WHERE LanguageHaveWorkedWith IS NOT NULL)")
ITEM_TRIM_SQL = f"SELECT *, trim(item, ' ') AS trimmed FROM ({MULTISELECT_EXPLODE_SQL})"
FILTER_EMPTY_ITEMS_SQL = f"SELECT ResponseId, source_file, pos, trimmed FROM ({ITEM_TRIM_SQL}) WHERE trimmed <> ''"


def _multiselect_count_sql() -> str:
    from surveystar.spec import DEVELOPER_SURVEY
    counts = ", ".join(
        f"CAST(len(list_filter(string_split({b.column}, ';'), lambda x: x <> '' AND x <> 'NA')) AS INTEGER) "
        f"AS {b.count_column}" for b in DEVELOPER_SURVEY.counted_bridges)
    return f"SELECT ResponseId, source_file, {counts} FROM responses"


MULTISELECT_COUNT_SQL = _multiselect_count_sql()
