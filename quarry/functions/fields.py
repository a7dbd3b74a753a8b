"""Column expressions for raw delimited lines and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A whole field that is an optional sign followed by decimal digits.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def tab_fields(line: Column | str) -> Column:
    """All tab-separated parts of a line, empty trailing parts kept."""
    return F.split(F.col(line) if isinstance(line, str) else line, "\t", -1)


def split_once(lines: DataFrame, *keep: str, line: str = "line") -> DataFrame:
    """``keep`` columns plus ``p``, the tab-separated parts, split once per line.

    The parts come out of a one-row generator: Catalyst pushes a filter on a
    projected expression down by copying the expression into the filter, so a
    plain ``select(split(...))`` followed by filters on the parts would split
    each line again for every filter. Filters on a generator's output stay
    above it, and the split runs once.
    """
    return lines.select(*keep, F.explode(F.array(tab_fields(line))).alias("p"))


def field(parts: Column, index: int) -> Column:
    """Zero-based field ``index``; NULL when the line is shorter."""
    return F.get(parts, index)


def strict_int(text: Column) -> Column:
    """32-bit integer when ``text`` is exactly sign and digits that fit, else NULL.

    A plain cast would accept padding (' 251') and decimals ('251.0'); the
    pattern rejects both, and ``try_cast`` turns overflow into NULL.
    """
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def missing_token(text: Column, *tokens: str) -> Column:
    """``text`` with the given sentinel spellings (e.g. 'null') turned into NULL."""
    return F.when(~text.isin(list(tokens)), text)
