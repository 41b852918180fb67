"""Run stamps embedded in extract file names, e.g. ``demand_data_20260301_062230.csv``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The run stamp: yyyyMMdd_HHmmss, the first such digit group in the name.
STAMP_REGEX = r"(\d{8}_\d{6})"
STAMP_FORMAT = "yyyyMMdd_HHmmss"


def stamp_of(file_name: Column) -> Column:
    """The yyyyMMdd_HHmmss stamp of a file name, or null when it has none."""
    s = F.regexp_extract(file_name, STAMP_REGEX, 1)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def stamp_timestamp(stamp: Column) -> Column:
    """The stamp read as a timestamp without time zone."""
    return F.to_timestamp_ntz(stamp, F.lit(STAMP_FORMAT))


def stamp_text(name: str) -> str | None:
    """Driver-side stamp of one file name (used for folder names and ordering)."""
    m = re.search(STAMP_REGEX, name)
    return m.group(1) if m else None
