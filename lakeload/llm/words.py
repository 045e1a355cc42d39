"""Word splitting shared by the corpus operators.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return), which is exactly the
class ``\\s`` of the regular expressions that Spark SQL uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
WORD = r"[^ \t-\r]+"


def words(text: Column) -> Column:
    """Array of the words of a text; empty for null and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def word_count(text: Column) -> Column:
    """Number of words (long); 0 for null and blank texts."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
