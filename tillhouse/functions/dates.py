"""Feed date parsing and calendar attributes for the date dimension."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed date formats in priority order. Ambiguous dates are parsed month-first.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "M/d/yyyy",
    "d/M/yyyy",
    "d-MMM-yyyy",
)

# Date assigned to sales whose date cannot be parsed.
FALLBACK_DATE = date(2017, 1, 1)

_ISO_FORMAT = "yyyy-MM-dd"
"""Parsed with a cast, which is much faster than the general date parser."""

_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "[A-Za-z]{3}",
    "M": "(?:0?[1-9]|1[0-2])",
    "d": "[0-9]{1,2}",
    **dict.fromkeys(("MM", "dd", "HH", "mm", "ss"), "[0-9]{2}"),
}


def _format_to_regex(date_format: str) -> str:
    """Build a regex that matches every string in a date format. Unrecognised fields match anything."""

    def token_to_regex(token: str) -> str:
        is_literal = token in "-/:., " or re.fullmatch("'[^']+'", token)
        return (
            re.escape(token.strip("'"))
            if is_literal
            else _FIELD_PATTERNS.get(token, ".*")
        )

    return "".join(
        map(token_to_regex, re.findall(r"(?:'[^']*')+|[A-Za-z]+|.", date_format))
    )


def _build_parse_exprs(column: str, formats: Sequence[str]) -> list[str]:
    """Build one SQL expression per format that parses the entire trimmed string, or returns null.

    A failed parse throws a costly JVM exception, so each attempt is guarded by a regex check.
    """
    text = f"trim({column})"

    def build_parse_expr(date_format: str) -> str:
        parsed = (
            f"try_cast({text} AS date)"
            if date_format == _ISO_FORMAT
            else f'try_to_date({text}, r"{date_format}")'
        )
        return (
            rf"IF({text} RLIKE r'\A{_format_to_regex(date_format)}\z', {parsed}, NULL)"
        )

    return list(map(build_parse_expr, formats))


def parse_date(column: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first matching format, or return null if none matches."""
    return F.expr(f"coalesce({', '.join(_build_parse_exprs(column, formats))})")


def matching_format_index(column: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the 1-based index of the first matching format, or 0 if none matches."""
    cases = (
        f"WHEN {expr} IS NOT NULL THEN {index}"
        for index, expr in enumerate(_build_parse_exprs(column, formats), 1)
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 0 END")


def calendar_attributes(date_col: str) -> dict[str, Column]:
    """Return the date dimension attributes. Weeks start on Sunday; days before the first Sunday are week 0."""
    attributes = {
        "day_of_month": f"dayofmonth({date_col})",
        "month_no": f"month({date_col})",
        "month_name": f"date_format({date_col}, 'MMMM')",
        "quarter_no": f"quarter({date_col})",
        "year_no": f"year({date_col})",
        "week_no": f"CAST((dayofyear({date_col}) + 7 - dayofweek({date_col})) DIV 7 AS int)",
        "day_name": f"date_format({date_col}, 'EEEE')",
        "season": f"elt(CAST(month({date_col}) % 12 DIV 3 AS int) + 1, 'Winter', 'Spring', 'Summer', 'Fall')",
    }
    return {name: F.expr(expression) for name, expression in attributes.items()}


def day_type(day_name_col: str) -> Column:
    """Return ``Weekend`` for Saturday and Sunday, otherwise ``Weekday``."""
    return F.expr(f"IF({day_name_col} IN ('Saturday', 'Sunday'), 'Weekend', 'Weekday')")
