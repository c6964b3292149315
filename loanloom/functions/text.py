"""String cleaning expressions that modify only the documented characters."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def ascii_lower(text: Column | str, without: str = "") -> Column:
    """Lowercase the letters A to Z and remove the characters listed in `without`."""
    return F.translate(text, string.ascii_uppercase + without, string.ascii_lowercase)


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike `$`, this does not ignore a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))
