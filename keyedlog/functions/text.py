"""Text expressions: case mapping and separator splits.

All of these are built-in Catalyst expressions, so they run inside
whole-stage code generation and never move rows into Python.

Case: Spark's ``lower`` applies Unicode's full default lower-case mapping
without a locale (``İ`` becomes ``i`` + U+0307, a word-final ``Σ`` becomes
``ς``), which is the mapping the jobs need.

Splitting: records are split the way ``String.split(sep)`` does in the JVM
client libraries: every single separator cuts, and *trailing* empty pieces
are dropped.  So ``""`` gives ``[""]``, a value made only of separators gives
``[]``, and a leading or doubled separator gives an empty piece.  Spark's
``split`` keeps trailing empty pieces, hence the extra step.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(c: str | Column) -> Column:
    """Full Unicode lower-casing, locale independent."""
    return F.lower(_col(c))


def split_keep_leading(c: str | Column, sep: str) -> Column:
    """Split at every ``sep``, dropping trailing empty pieces.

    ``sep`` is a literal string.  Null stays null.
    """
    c = _col(c)
    pat = re.escape(sep)
    # A single character is trimmed in one pass, however long its runs are.
    stripped = F.rtrim(c, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(c, f"(?:{pat})+\\z", "")
    return (F.when(c.isNull(), F.lit(None))
            .when((c != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pat, -1)))


def words(c: str | Column) -> Column:
    """Lower-case and split at single U+0020 spaces (trailing empties dropped)."""
    return split_keep_leading(lower_text(c), " ")


def field(c: str | Column, sep: str, index: int) -> Column:
    """The ``index``-th piece (0-based) of a split value, or null if absent."""
    return F.get(split_keep_leading(c, sep), index)


def split_first(c: str | Column, sep: str) -> tuple[Column, Column]:
    """Split at the first ``sep``: (text before, text after).

    A value without ``sep`` (or null) gives a null key and the whole value,
    as a console producer with key parsing does.
    """
    c = _col(c)
    pos = F.instr(c, sep)
    has = pos > 0
    key = F.when(has, F.substring_index(c, sep, 1))
    after = F.when(has, c.substr(pos + F.lit(len(sep)), F.length(c) + F.lit(1))).otherwise(c)
    return key, after
