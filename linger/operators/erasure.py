"""Removing every trace of devices whose owners asked for it.

A text names a device if it contains its address anywhere, in either case and with
colons or hyphens, whether or not the text can be decoded as a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linger.functions.keys import norm_mac

_ADDRESS = "[0-9a-f]{2}(?:[:-][0-9a-f]{2}){5}"


def requested_devices(requests: DataFrame) -> DataFrame:
    """The distinct device addresses of erasure requests; what is no address is left out."""
    return requests.select(norm_mac("mac").alias("mac")).where(F.col("mac").rlike(f"^{_ADDRESS}$")).distinct()


def named_addresses(text: Column | str) -> Column:
    """All addresses that a text contains, sorted and distinct, also those that overlap."""
    t = F.col(text) if isinstance(text, str) else text
    # A match of no width at each place where an address starts.
    found = F.regexp_extract_all(F.lower(t), F.lit(f"(?=({_ADDRESS}))"), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(found, lambda a: F.translate(a, "-", ":"))))


def erase(table: DataFrame, text: str, devices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The table without the rows whose ``text`` names one of ``devices``, and the
    number of rows that named each (``mac, rows``).

    Many rows name the same addresses. The requests are looked up once for each such
    set, so a device with a large part of all rows is counted before the shuffle.
    """
    # As a generator's output the addresses are searched for once per row; a filter on them
    # would otherwise be moved below the search and repeat it.
    named = table.select("*", F.inline(F.array(F.struct(named_addresses(text).alias("_named")))))
    sets = named.where(F.size("_named") > 0).groupBy("_named").agg(F.count(F.lit(1)).alias("_rows"))
    hits = sets.select("_named", "_rows", F.explode("_named").alias("mac")).join(devices, "mac")
    kept = named.join(hits.select("_named").distinct(), "_named", "left_anti").select(*table.columns)
    return kept, hits.groupBy("mac").agg(F.sum("_rows").alias("rows"))
