"""Text keys for comparing names, cities, categories, statuses and emails.

Dirty extracts carry outer spaces, tabs and no-break spaces, and mixed case.
Spark's ``trim`` only strips the ASCII space, so keys strip every Unicode white
space character at both ends (the same set as Python's ``str.strip()``) and
lower-case with Unicode rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for outer Unicode white space: ASCII \s, the information
# separators 0x1C-0x1F, NEL 0x85 and every Unicode space separator (\p{Z}).
OUTER_SPACE = r"^[\s\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{1c}-\x{1f}\x{85}\p{Z}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), OUTER_SPACE, "")


def text_key(c: Column | str) -> Column:
    """Comparison key: outer white space removed, Unicode lower case."""
    return F.lower(strip(c))


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """'first last'; NULL if either part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def char_length(c: Column | str) -> Column:
    """Length in characters (code points), white space included."""
    return F.char_length(_col(c))
