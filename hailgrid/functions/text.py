"""Text tokenization and regex matching."""

from pyspark.sql import Column
from pyspark.sql.functions import rtrim, split, when

from hailgrid.functions import ColumnOrName, as_column


def split_words(line: ColumnOrName) -> Column:
    """Split a line on single spaces, dropping trailing empty tokens.

    Leading and interior empty tokens are kept. An empty line yields one empty token; a line of only spaces yields null.
    """
    trimmed = rtrim(line)
    return when((trimmed != "") | (as_column(line) == ""), split(trimmed, " "))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether ``pattern`` matches all of ``text``. Unlike ``$``, this does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")
