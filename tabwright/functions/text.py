"""Text predicates and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals_ignore_case(col, value: str) -> Column:
    """``col = value`` ignoring case (but not spaces or accents); NULL stays NULL."""
    return F.lower(_col(col)) == F.lower(F.lit(value))


def contains_in_order(col, *terms: str) -> Column:
    """True when the terms occur in ``col`` in the given order, ignoring case.

    Each term may sit inside a longer word, and each search starts where the previous
    term's occurrence ends (so ``robotdog`` matches robot-then-dog). Taking the earliest
    match of each term is always the best choice, so a chain of ``locate`` calls decides
    it exactly. NULL text gives NULL, which a filter treats as false.
    """
    text = F.lower(_col(col))
    start = F.lit(1)
    found = F.lit(True)
    for term in terms:
        t = term.lower()
        at = F.call_function("locate", F.lit(t), text, start)
        found = found & (at > 0)
        start = at + F.lit(len(t))
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(found)


def ordinal_label(prefix: str, n) -> Column:
    """``prefix`` and ``n`` written with at least two digits: ``Business 01`` ...
    ``Business 99``, ``Business 100``."""
    return F.format_string(prefix.replace("%", "%%") + " %02d", _col(n))


def list_contains_item(col, item: str, sep: str = ",") -> Column:
    """True when the ``sep``-separated list in ``col`` holds ``item`` after trimming each
    element; exact case. A NULL list gives false."""
    items = F.transform(F.split(_col(col), sep), lambda s: F.trim(s))
    return F.coalesce(F.array_contains(items, item), F.lit(False))
