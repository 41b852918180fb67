"""Week labels and delivery-date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A recorded week label must look exactly like this: four digits, "-W", two digits.
WEEK_LABEL_PATTERN = r"^\d{4}-W\d{2}\z"

# Delivery dates arrive as text in one of these two layouts, tried in this order,
# each with the separator its text must contain. "yy" resolves to the years 2000-2099.
DATE_FORMATS = (("yyyy-MM-dd", "-"), ("M/d/yy", "/"))


def iso_week_label(date_col: Column) -> Column:
    """Label a date with its ISO week-year and zero-padded ISO week, e.g. ``2026-W01``.

    The week-year differs from the calendar year around New Year:
    2025-12-29 is ``2026-W01`` and 2027-01-01 is ``2026-W53``.
    """
    return F.format_string(
        "%d-W%02d", F.extract(F.lit("YEAROFWEEK"), date_col), F.weekofyear(date_col)
    )


def is_week_label(week_col: Column) -> Column:
    """True when the text is a well-formed upper-case ISO week label."""
    return F.coalesce(week_col.rlike(WEEK_LABEL_PATTERN), F.lit(False))


def parse_delivery_date(text_col: Column) -> Column:
    """Read delivery-date text as ``yyyy-MM-dd``, else ``M/d/yy``; null when neither is a real date.

    A layout is only tried on text containing its separator: it cannot match
    anything else, and skipping it avoids a failed parse per row.
    """
    return F.coalesce(
        *[
            F.when(F.instr(text_col, sep) > 0, F.try_to_date(text_col, fmt))
            for fmt, sep in DATE_FORMATS
        ]
    )
