"""Text cleaning expressions used when parsing raw landing lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a raw line: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, carriage returns and tabs too."""
    return F.trim(c, F.lit(WHITE_SPACE))


def drop_one_trailing_cr(c: Column) -> Column:
    """Remove a single trailing carriage return, keeping everything else."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def newline_count(c: Column) -> Column:
    """Number of '\\n' characters in a text."""
    return (F.length(c) - F.length(F.translate(c, "\n", ""))).cast("int")
