"""Text rules of the warehouse.

Source systems compare text ignoring letter case and trailing spaces, so
joins, grouping and membership tests go through :func:`norm` while outputs
keep the original spelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: ColumnOrName) -> Column:
    """Comparison key: trailing spaces removed, letters upper-cased."""
    return F.upper(F.rtrim(_col(c)))


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing space characters (not tabs or line ends)."""
    return F.trim(_col(c))


def decode(c: ColumnOrName, mapping: dict[str, list[str]], default: str = "n/a") -> Column:
    """Map a code to a label.

    The value is trimmed and upper-cased, then matched against each label's
    list of upper-case codes in order; anything else, NULL included, gives
    ``default``.
    """
    key = F.upper(F.trim(_col(c)))
    expr = None
    for label, codes in mapping.items():
        cond = key.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def decode_country(c: ColumnOrName, mapping: dict[str, list[str]], missing: str = "n/a") -> Column:
    """Map country codes to labels, passing other values through trimmed.

    NULL or blank gives ``missing``; a trimmed, upper-cased value found in a
    label's code list gives that label; anything else is the trimmed input.
    """
    trimmed = F.trim(_col(c))
    key = F.upper(trimmed)
    expr = None
    for label, codes in mapping.items():
        cond = key.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    blank = trimmed.isNull() | (trimmed == F.lit(""))
    expr = F.when(blank, F.lit(missing)) if expr is None else expr.when(blank, F.lit(missing))
    return expr.otherwise(trimmed)


def split_key(c: ColumnOrName, prefix_len: int = 5, sep_from: str = "-", sep_to: str = "_") -> tuple[Column, Column]:
    """Split a product key into (category id, product number).

    The category id is the first ``prefix_len`` characters with ``sep_from``
    replaced by ``sep_to``; the product number starts two characters later,
    after the separator ('' when the key is shorter).
    """
    col = _col(c)
    category = F.replace(F.substring(col, 1, prefix_len), F.lit(sep_from), F.lit(sep_to))
    number = F.substring(col, prefix_len + 2, 1 << 30)
    return category, number


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix`` matched in any letter case."""
    col = _col(c)
    return F.when(col.ilike(prefix.replace("%", "\\%").replace("_", "\\_") + "%"),
                  F.substring(col, len(prefix) + 1, 1 << 30)).otherwise(col)


def remove_chars(c: ColumnOrName, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def first_known(*cols: ColumnOrName, unknown: str = "n/a") -> Column:
    """First value that is neither NULL nor ``unknown``; else ``unknown``."""
    parts = [F.nullif(_col(c), F.lit(unknown)) for c in cols]
    return F.coalesce(*parts, F.lit(unknown))


def leading_space_visible(c: ColumnOrName) -> Column:
    """True when a value differs from its trimmed form with trailing spaces ignored.

    This is how a comparison that ignores trailing spaces sees untrimmed
    text: only leading spaces are visible.
    """
    col = _col(c)
    return F.rtrim(col) != F.trim(col)


def untrimmed(c: ColumnOrName) -> Column:
    """True when a value has a leading or trailing space."""
    col = _col(c)
    return col != F.trim(col)


def smallest_spelling(c: ColumnOrName) -> Column:
    """Aggregate: the smallest spelling (binary order) among equal keys."""
    return F.min(_col(c))
