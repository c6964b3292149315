"""Strict parsing of strings into dates and numbers.

Spark's casts accept values that are invalid in a feed, such as `1e3`, `+5` or `2025-1-2T`. These
expressions validate the format first and return null on a mismatch, regardless of ANSI mode.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

from loanloom.functions.text import is_full_match

ISO_DATE = "yyyy-MM-dd"

_INTEGER = "-?[0-9]+"
_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"


def parse_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse a date using a format of yyyy, MM and dd. Return null if invalid or before year 1."""
    pattern = re.sub("[yMd]", "[0-9]", re.escape(date_format))
    year, month, day = (
        F.substring(text, date_format.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    )
    well_formed = is_full_match(text, pattern) & (year != "0000")
    return F.when(well_formed, F.concat_ws("-", year, month, day).try_cast("date"))


def parse_value(
    text: Column, data_type: DataType, date_format: str = ISO_DATE
) -> Column:
    """Parse text as `data_type`, returning null if invalid. Decimals round half away from zero."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return parse_date(text, date_format)
    if isinstance(data_type, DecimalType):
        return F.when(is_full_match(text, _DECIMAL), text.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        return F.when(is_full_match(text, _INTEGER), text.try_cast(data_type))
    raise TypeError(f"text cannot be parsed as {data_type.simpleString()}")
