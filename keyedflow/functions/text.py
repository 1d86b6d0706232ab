"""Text column expressions used by the record operators.

Everything here returns a Spark ``Column`` so it stays inside whole-stage
codegen; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyedflow.functions.util import as_col


def utf16_length(value) -> Column:
    """Length of a string in UTF-16 code units, as a 64-bit number.

    A character outside the Basic Multilingual Plane counts 2, as it does for
    ``String.length()`` on the JVM. Spark's ``length`` counts code points, so
    the string is measured through its UTF-16 encoding instead.
    """
    v = as_col(value)
    return F.shiftright(F.octet_length(F.encode(v, "UTF-16BE")), 1).cast("bigint")


def starts_with(value, prefix: str) -> Column:
    """Case-sensitive, exact prefix test; null for a null input."""
    return as_col(value).startswith(prefix)


def upper(value) -> Column:
    """Unicode full upper-case mapping without locale ('ß' becomes 'SS')."""
    return F.upper(as_col(value))


def lower(value) -> Column:
    """Unicode full lower-case mapping without locale ('İ' becomes 'i̇')."""
    return F.lower(as_col(value))


def reverse_code_points(value) -> Column:
    """Reverses a string by code point, so an emoji stays whole."""
    return F.reverse(as_col(value))


def strip_white_space(value) -> Column:
    """Removes leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(as_col(value), r"(?U)^\s+|\s+$", "")


def derived_key(key) -> Column:
    """A re-keying rule: trimmed, then lower-cased."""
    return lower(strip_white_space(key))


def format_joined(left_value, right_value) -> Column:
    """Renders a joined pair as ``left=L, right=R``; a missing side prints null."""
    return F.format_string("left=%s, right=%s", as_col(left_value), as_col(right_value))


def format_record(key, value, topic=None, partition=None, offset=None) -> Column:
    """Renders ``key=K, value=V`` and, when given, topic, partition and offset.

    Null parts print as ``null``; numbers print in plain decimal.
    """
    if topic is None:
        return F.format_string("key=%s, value=%s", as_col(key), as_col(value))
    return F.format_string(
        "key=%s, value=%s, topic=%s, partition=%s, offset=%s",
        as_col(key), as_col(value), as_col(topic), as_col(partition), as_col(offset),
    )


def keyed_line(key, value, separator: str = "\t") -> Column:
    """One text line of key, separator, value; null parts print as ``null``."""
    return F.concat(
        F.coalesce(as_col(key).cast("string"), F.lit("null")),
        F.lit(separator),
        F.coalesce(as_col(value).cast("string"), F.lit("null")),
    )


# JSON escapes for control characters that have a short form; every other
# character below U+0020 is written as \u00XX with lower-case hex digits.
_SHORT_ESCAPES = {"\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def json_string(value) -> Column:
    """Quotes a string as a JSON string literal.

    Quotation mark and backslash are escaped with a backslash, control
    characters as short escapes or ``\\u00xx``; everything else, including
    non-ASCII and '/', is kept as is. Null stays null.
    """
    v = as_col(value)
    escaped = F.replace(v, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit('"'), F.lit('\\"'))
    with_controls = escaped
    for code in range(0x20):
        ch = chr(code)
        rep = _SHORT_ESCAPES.get(ch, "\\u%04x" % code)
        with_controls = F.replace(with_controls, F.lit(ch), F.lit(rep))
    # Only strings holding a control character pay for the 32 replacements.
    body = F.when(v.rlike("[\\x00-\\x1f]"), with_controls).otherwise(escaped)
    return F.concat(F.lit('"'), body, F.lit('"'))


def json_object(fields: list[tuple[str, Column, str]]) -> Column:
    """Compact JSON object from ``(name, column, kind)`` in the given order.

    ``kind`` is ``"number"`` (plain decimal) or ``"string"``. A null field is
    written as JSON ``null``.
    """
    parts = []
    for i, (name, col, kind) in enumerate(fields):
        rendered = col.cast("string") if kind == "number" else json_string(col)
        prefix = ("{" if i == 0 else ",") + '"' + name + '":'
        parts.append(F.lit(prefix))
        parts.append(F.coalesce(rendered, F.lit("null")))
    parts.append(F.lit("}"))
    return F.concat(*parts)
