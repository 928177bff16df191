"""Text column expressions used when loading and exporting tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from climstar.functions.numeric import col_

# Replacement for bytes that are not valid UTF-8 when loading text.
INVALID_UTF8_REPLACEMENT = "?"
# Text form of reading dates used for exports and joins with text files.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def replace_invalid_utf8(c: str | Column, replacement: str = INVALID_UTF8_REPLACEMENT) -> Column:
    """Text with every invalid UTF-8 sequence replaced by ``replacement``."""
    c = col_(c)
    fixed = F.translate(F.make_valid_utf8(c), "�", replacement)
    return F.when(F.is_valid_utf8(c), c).otherwise(fixed)


def format_timestamp(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp."""
    return F.date_format(col_(c), TIMESTAMP_TEXT_FORMAT)
