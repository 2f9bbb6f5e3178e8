"""Small helpers for writing Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """Read a `yyyy-MM-dd` text as a DATE; NULL when it is NULL, written otherwise or not a real date.

    A cast alone would also read a bare year as its first of January.
    """
    return F.when(col_of(c).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), col_of(c).try_cast("date"))


# The whitespace trimmed from location names: space, tab, newline, vertical tab,
# form feed and carriage return.
_EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def normalized_name(c) -> Column:
    """A location name trimmed of surrounding white space and lower-cased (Unicode rules)."""
    return F.lower(trimmed(c))


def trimmed(c) -> Column:
    """A text trimmed of surrounding white space (space, tab, newline, vertical tab, form feed, return)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")
