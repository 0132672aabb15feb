"""Key text and device address helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(shop_id: Column | str, mac: Column | str) -> Column:
    """The published key ``shop_id-mac``; null when either part is null.

    The text alone is ambiguous (``a-b`` + ``c`` and ``a`` + ``b-c`` give the
    same key), so jobs group on the two columns and build this only for output.
    """
    return F.concat(_c(shop_id), F.lit("-"), _c(mac))


def trimmed(text: Column | str) -> Column:
    """The text without white space of any kind around it."""
    return F.trim(_c(text), F.lit(" \t\n\r\f\x0b"))


def norm_mac(mac: Column | str) -> Column:
    """One spelling per device: trimmed, lower case, colons between groups."""
    return F.translate(F.lower(trimmed(mac)), "-", ":")


def whole_number(text: Column | str) -> Column:
    """A decimal-digit text as a long; null for anything else or on overflow."""
    t = _c(text)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("long"))
