"""Footfall and dwell reports built on sightings, visits and totals.

All reports are aggregates over the distinct-sighting, visit or per-key total
tables, so they inherit their skew handling. Per-shop rankings pre-rank inside
hash salts of the device before ranking per shop, so a shop holding a large
share of all devices is ranked in many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linger.functions.credit import credit, utc_date, utc_hour
from linger.operators.lateness import LATE, TOO_LATE
from linger.operators.sessions import time_slice
from linger.settings import GAP_MS, MS_PER_DAY, SLICE_MS

_MINUTE = 60_000
_SALTS = 64


def _salt(col: str, n: int = _SALTS) -> Column:
    return F.pmod(F.xxhash64(col), F.lit(n))


def top_k_per_group(df: DataFrame, group: str, salt_by: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows per ``group`` in ``order`` with a ``rank`` column.

    Rows are first ranked inside (group, hash salt of ``salt_by``); only the top
    ``k`` of every salt reach the final per-group ranking.
    """
    first = Window.partitionBy(group, "_salt").orderBy(*order)
    final = Window.partitionBy(group).orderBy(*order)
    return (
        df.withColumn("_salt", _salt(salt_by))
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .drop("_salt", "_r")
    )


def shop_totals(visits: DataFrame) -> DataFrame:
    """Per shop: distinct visiting devices, visits, total and average dwell.

    A shop's dwell is the sum of its visits' lengths, which equals the sum of
    its keys' dwell totals, so one pass over the visits gives everything.
    """
    return (
        visits.groupBy("shop_id")
        .agg(
            F.countDistinct("mac").alias("visitors"),
            F.count(F.lit(1)).alias("visits"),
            F.sum("duration_ms").alias("dwell_ms"),
        )
        .withColumn("avg_dwell_ms", (F.col("dwell_ms") / F.col("visitors")).cast("double"))
    )


def top_shops(shop_dwell: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` shops with the largest total dwell, ties by shop id."""
    top = shop_dwell.select("shop_id", "dwell_ms").orderBy(F.desc("dwell_ms"), F.asc("shop_id")).limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.desc("dwell_ms"), F.asc("shop_id")))
    return top.select(rank.alias("rank"), "shop_id", "dwell_ms")


def top_visitors(totals: DataFrame, k: int = 3) -> DataFrame:
    """For every shop, the ``k`` devices with the largest dwell, ties by device."""
    ranked = top_k_per_group(
        totals.select("shop_id", "mac", "dwell_ms"),
        "shop_id",
        "mac",
        [F.desc("dwell_ms"), F.asc("mac")],
        k,
    )
    return ranked.select("shop_id", F.col("rank").cast("int").alias("rank"), "mac", "dwell_ms")


def city_dwell(totals: DataFrame, shops: DataFrame) -> DataFrame:
    """Shop dwell rolled up to cities; shops missing from the directory go to city null.

    The directory has one row per shop (a few hundred rows, not growing with
    the log), so it is broadcast.
    """
    city_of = F.broadcast(shops.select("shop_id", "city").distinct())
    return (
        totals.join(city_of, "shop_id", "left")
        .groupBy("city")
        .agg(
            F.countDistinct("shop_id").alias("shops"),
            F.count(F.lit(1)).alias("visitors"),
            F.sum("dwell_ms").alias("dwell_ms"),
        )
    )


def daily_shop_dwell(visits: DataFrame) -> DataFrame:
    """Per shop and UTC day: visits starting that day, their devices and dwell."""
    return (
        visits.groupBy("shop_id", utc_date("start_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.countDistinct("mac").alias("visitors"),
            F.sum("duration_ms").alias("dwell_ms"),
        )
    )


def hourly_footfall(distinct: DataFrame) -> DataFrame:
    """Distinct devices and distinct sightings per shop and UTC clock hour."""
    return distinct.groupBy("shop_id", utc_hour("ts_ms").alias("hour_start")).agg(
        F.countDistinct("mac").alias("devices"), F.count(F.lit(1)).alias("sightings")
    )


def stationary_devices(visits: DataFrame, hours: int = 8) -> DataFrame:
    """(shop, device, day) with at least ``hours`` of visits starting that day."""
    return (
        visits.groupBy("shop_id", "mac", utc_date("start_ts").alias("day"))
        .agg(F.sum("duration_ms").alias("day_dwell_ms"), F.count(F.lit(1)).alias("visits"))
        .where(F.col("day_dwell_ms") >= hours * 3_600_000)
    )


def shop_occupancy(visits: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Devices inside each shop in each UTC minute a visit overlaps."""
    first = F.col("start_ts") - F.pmod("start_ts", F.lit(_MINUTE))
    last = F.col("end_ts") - F.pmod("end_ts", F.lit(_MINUTE))
    minutes = visits.select(
        "shop_id", "mac", F.explode(F.sequence(first, last, F.lit(_MINUTE).cast("long"))).alias("_m")
    )
    # Visits of one key are more than the gap apart, so with a gap of at least a
    # minute a device occupies a minute of a shop at most once.
    devices = F.count(F.lit(1)) if gap_ms >= _MINUTE else F.countDistinct("mac")
    return minutes.groupBy("shop_id", F.timestamp_millis("_m").alias("minute_start")).agg(
        devices.alias("devices")
    )


def peak_occupancy(occupancy: DataFrame) -> DataFrame:
    """Each shop's busiest minute per UTC day, earliest on ties."""
    minute_ms = F.unix_millis("minute_start")
    best = F.max(F.struct(F.col("devices"), (-minute_ms).alias("_neg")))
    return (
        occupancy.groupBy("shop_id", utc_date(minute_ms).alias("day"))
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("occupied_minutes"))
        .select(
            "shop_id",
            "day",
            F.col("_best.devices").alias("peak_devices"),
            F.timestamp_millis(-F.col("_best._neg")).alias("peak_minute"),
            "occupied_minutes",
        )
    )


_BUCKETS = (
    # (label, lower bound inclusive) of the visit length buckets, in ms.
    ("<1m", 1),
    ("1-5m", 60_000),
    ("5-15m", 300_000),
    ("15-60m", 900_000),
    ("60m+", 3_600_000),
)


def visit_length_bucket(duration: Column | str) -> Column:
    d = F.col(duration) if isinstance(duration, str) else duration
    label = F.when(d == 0, F.lit("0"))
    for name, low in reversed(_BUCKETS):
        label = label.when(d >= low, F.lit(name))
    return label


def visit_length_histogram(visits: DataFrame) -> DataFrame:
    """Visit counts and dwell per shop in fixed length buckets."""
    return visits.groupBy("shop_id", visit_length_bucket("duration_ms").alias("bucket")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("duration_ms").alias("dwell_ms")
    )


def visit_length_quantiles(visits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of visit length per shop."""
    q = F.percentile_approx("duration_ms", [0.5, 0.9], accuracy)
    return visits.groupBy("shop_id").agg(F.count(F.lit(1)).alias("visits"), q.alias("_q")).select(
        "shop_id", "visits", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms")
    )


def repeat_visitors(visits: DataFrame) -> DataFrame:
    """Per shop: devices, and devices whose visits start on two or more UTC days."""
    per_device = visits.groupBy("shop_id", "mac").agg(
        F.countDistinct(utc_date("start_ts")).alias("_days")
    )
    return (
        per_device.groupBy("shop_id")
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.count(F.when(F.col("_days") >= 2, 1)).alias("returning"),
        )
        .withColumn("share", (F.col("returning") / F.col("visitors")).cast("double"))
    )


def new_vs_returning(visits: DataFrame) -> DataFrame:
    """Per shop and UTC day: devices on their first day there versus returning ones."""
    days = visits.select("shop_id", "mac", utc_date("start_ts").alias("day")).distinct()
    first = days.groupBy("shop_id", "mac").agg(F.min("day").alias("_first"))
    return (
        days.join(first, ["shop_id", "mac"])
        .groupBy("shop_id", "day")
        .agg(
            F.count(F.when(F.col("day") == F.col("_first"), 1)).alias("new_devices"),
            F.count(F.when(F.col("day") > F.col("_first"), 1)).alias("returning_devices"),
        )
    )


def device_shop_breadth(visits: DataFrame) -> DataFrame:
    """Per device: shops and UTC days it was seen in, its visits and total dwell.

    Visits have no gap over the limit, so a visit seen on its first and last day
    has sightings on every day between: the days a device was seen are the days
    its visits cover.
    """
    days = F.sequence(utc_date("start_ts"), utc_date("end_ts"))
    per_day = visits.select("mac", "shop_id", "duration_ms", F.posexplode(days).alias("_pos", "_day"))
    first = F.col("_pos") == 0
    return per_day.groupBy("mac").agg(
        F.countDistinct("shop_id").alias("shops"),
        F.countDistinct("_day").alias("days"),
        F.count(F.when(first, 1)).alias("visits"),
        F.sum(F.when(first, F.col("duration_ms"))).alias("dwell_ms"),
    )


def shop_transitions(visits: DataFrame) -> DataFrame:
    """Counts of a device's visit followed by its next visit in another shop."""
    order = Window.partitionBy("mac").orderBy("start_ts", "shop_id")
    moves = visits.select(
        "mac", F.lag("shop_id").over(order).alias("from_shop"), F.col("shop_id").alias("to_shop")
    ).where(F.col("from_shop").isNotNull() & (F.col("from_shop") != F.col("to_shop")))
    return moves.groupBy("from_shop", "to_shop").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("mac").alias("devices")
    )


def shop_co_visits(distinct: DataFrame) -> DataFrame:
    """Pairs of shops seen by the same device on the same UTC day.

    Rows are first reduced to distinct (device, day, shop), so a group holds
    one row per shop the device was seen in that day, however many sightings
    it had; pairs are formed inside those groups only.
    """
    seen = distinct.select("mac", utc_date("ts_ms").alias("day"), "shop_id").distinct()
    a = seen.select("mac", "day", F.col("shop_id").alias("shop_a"))
    b = seen.select("mac", "day", F.col("shop_id").alias("shop_b"))
    pairs = a.join(b, ["mac", "day"]).where(F.col("shop_a") < F.col("shop_b"))
    return pairs.groupBy("shop_a", "shop_b").agg(
        F.countDistinct("mac").alias("devices"),
        F.count(F.lit(1)).alias("device_days"),
    )


def double_counted_dwell(visits: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Per pair of shops, the time for which a device counts as staying in both.

    Visits are cut at the borders of time slices and meet per device and slice, so a
    device that is always seen is spread over its slices. A group holds the visits of
    one device in one hour: a few for each shop.
    """
    slices = F.sequence(time_slice("start_ts", slice_ms), time_slice("end_ts", slice_ms))
    from_ms = F.col("_slice") * slice_ms
    pieces = (
        visits.where("end_ts > start_ts")
        .select("mac", "shop_id", "start_ts", "end_ts", F.explode(slices).alias("_slice"))
        .groupBy("mac", "_slice")
        .agg(
            F.collect_list(
                F.struct(
                    "shop_id",
                    F.greatest("start_ts", from_ms).alias("start"),
                    F.least("end_ts", from_ms + slice_ms).alias("end"),
                )
            ).alias("_in_slice")
        )
        .where(F.size("_in_slice") > 1)
    )
    a, b = F.col("_a"), F.col("_b")
    overlap = F.least(a["end"], b["end"]) - F.greatest(a["start"], b["start"])
    return (
        pieces.select("mac", "_in_slice", F.explode("_in_slice").alias("_a"))
        .select("mac", "_a", F.explode("_in_slice").alias("_b"))
        .select("mac", a["shop_id"].alias("shop_a"), b["shop_id"].alias("shop_b"), overlap.alias("_ms"))
        .where("shop_a < shop_b AND _ms > 0")
        .groupBy("shop_a", "shop_b", "mac")
        .agg(F.sum("_ms").alias("_ms"))
        .groupBy("shop_a", "shop_b")
        .agg(F.count(F.lit(1)).alias("devices"), F.sum("_ms").alias("overlap_ms"))
    )


def late_rate_by_shop(classified: DataFrame) -> DataFrame:
    """Per shop: distinct sightings and how many arrived late or too late."""
    return (
        classified.groupBy("shop_id")
        .agg(
            F.count(F.lit(1)).alias("sightings"),
            F.count(F.when(F.col("arrival") == LATE, 1)).alias("late"),
            F.count(F.when(F.col("arrival") == TOO_LATE, 1)).alias("too_late"),
        )
        .withColumn(
            "late_share", ((F.col("late") + F.col("too_late")) / F.col("sightings")).cast("double")
        )
    )


def batch_stats(parsed: DataFrame, classified: DataFrame) -> DataFrame:
    """Per micro-batch: messages, rejects, new sightings, late and too-late ones, keys."""
    msgs = parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count("reject_reason").alias("rejected")
    )
    new = classified.groupBy(F.col("first_batch").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("new_sightings"),
        F.count(F.when(F.col("arrival") == LATE, 1)).alias("late"),
        F.count(F.when(F.col("arrival") == TOO_LATE, 1)).alias("too_late"),
        F.countDistinct("shop_id", "mac").alias("keys"),
    )
    zero = F.lit(0).cast("long")
    return msgs.join(new, "batch_id", "left").select(
        "batch_id",
        "messages",
        "rejected",
        F.coalesce("new_sightings", zero).alias("new_sightings"),
        F.coalesce("late", zero).alias("late"),
        F.coalesce("too_late", zero).alias("too_late"),
        F.coalesce("keys", zero).alias("keys"),
    )


def sensor_directory_check(accepted: DataFrame, shops: DataFrame) -> DataFrame:
    """The shop directory's sensors against those that send messages.

    One row per (shop, sensor) that is listed or heard. ``status`` is ``ok`` for
    both, ``silent`` for listed only; a sensor heard for a shop that does not list
    it is ``wrong_shop`` if some shop does, else ``unlisted``.
    """
    pair = ["shop_id", "mmac"]
    listed = shops.select("shop_id", F.explode("sensors").alias("mmac")).where("mmac IS NOT NULL").distinct()
    heard = accepted.where("mmac IS NOT NULL").groupBy(*pair).agg(
        F.count(F.lit(1)).alias("messages"), F.max("log_ts").alias("last_log_ts")
    )
    somewhere = listed.select("mmac", F.lit(True).alias("_somewhere")).distinct()
    status = (
        F.when(F.col("_listed") & F.col("messages").isNotNull(), "ok")
        .when(F.col("_listed"), "silent")
        .when(F.col("_somewhere"), "wrong_shop")
        .otherwise("unlisted")
    )
    return (
        heard.join(listed.withColumn("_listed", F.lit(True)), pair, "full")
        .join(somewhere, "mmac", "left")
        .select(*pair, status.alias("status"), F.coalesce("messages", F.lit(0)).alias("messages"), "last_log_ts")
    )


def visitor_report(visits: DataFrame, shops: DataFrame, fixture_hours: int = 8) -> DataFrame:
    """Visitors, visits and dwell per day: of each shop, of each city and overall.

    A visit counts on the day it starts. A device whose visits to a shop last
    ``fixture_hours`` or more on a day is a fixture there, and they are left out.
    ``level`` is ``shop``, ``city`` or ``all``; a device counts once per row.
    """
    # One row per listed shop; a shop listed twice takes its first city.
    city_of = F.broadcast(shops.groupBy("shop_id").agg(F.min("city").alias("city")))
    stays = (
        visits.groupBy(utc_date("start_ts").alias("day"), "shop_id", "mac")
        .agg(F.count(F.lit(1)).alias("_visits"), F.sum("duration_ms").alias("_ms"))
        .where(F.col("_ms") < fixture_hours * 3_600_000)
        .join(city_of, "shop_id", "left")
    )
    day, city, shop = F.col("day"), F.col("city"), F.col("shop_id")
    # The grouping id has a bit for each column that a level leaves out.
    level = F.element_at(F.create_map(*map(F.lit, (0, "shop", 1, "city", 3, "all"))), F.grouping_id().cast("int"))
    return (
        stays.groupingSets([[day, city, shop], [day, city], [day]], day, city, shop)
        .agg(
            level.alias("level"),
            F.countDistinct("mac").alias("visitors"),
            F.sum("_visits").alias("visits"),
            F.sum("_ms").alias("dwell_ms"),
        )
        .select("level", "day", "city", "shop_id", "visitors", "visits", "dwell_ms")
    )


def day_close_growth(valid: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """How much each shop's dwell of a day grew through messages logged after the day.

    Gaps across midnight do not count. Times are whole seconds, so a device has at
    most 86,400 sightings a day in a shop, which bounds every window here.
    """
    day = utc_date("ts_ms")
    in_time = F.col("_logged") < F.timestamp_millis((F.unix_date("day").cast("long") + 1) * MS_PER_DAY)
    before = Window.partitionBy("shop_id", "mac", "day").orderBy("ts_ms").rowsBetween(Window.unboundedPreceding, -1)
    last_in_time = F.last(F.when(F.col("_in_time"), F.col("ts_ms")), ignorenulls=True).over(before)
    return (
        valid.groupBy("shop_id", "mac", "ts_ms")
        .agg(F.min("log_ts").alias("_logged"))
        .withColumn("day", day)
        .withColumn("_in_time", F.coalesce(in_time, F.lit(False)))
        .select(
            "shop_id", "day", "_in_time",
            credit(F.col("ts_ms") - F.last("ts_ms").over(before), gap_ms).alias("_final"),
            F.when(F.col("_in_time"), credit(F.col("ts_ms") - last_in_time, gap_ms)).otherwise(0).alias("_closing"),
        )
        .groupBy("shop_id", "day")
        .agg(
            F.sum("_closing").alias("closing_ms"),
            F.sum("_final").alias("final_ms"),
            (F.sum("_final") - F.sum("_closing")).alias("added_ms"),
            F.count_if(~F.col("_in_time")).alias("after_close"),
        )
    )
