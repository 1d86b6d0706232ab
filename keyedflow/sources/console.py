"""Console-style text records: ``key:value`` lines in, ``key<TAB>value`` lines out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_SEPARATOR = ":"


def parse_keyed_lines(lines: DataFrame, line_col: str = "line", separator: str = KEY_SEPARATOR) -> DataFrame:
    """Splits each line at the first separator into key and value.

    A single trailing carriage return is removed first; nothing else is
    trimmed. Lines without the separator are not accepted: ``accepted`` is
    false and key and value are null.
    """
    text = F.regexp_replace(F.col(line_col), "\\r\\z", "")
    pos = F.instr(text, separator)
    accepted = pos > 0
    key = F.when(accepted, F.substring_index(text, separator, 1))
    value = F.when(accepted, text.substr(pos + 1, F.length(text)))
    return lines.withColumns({"accepted": accepted, "key": key, "value": value})
