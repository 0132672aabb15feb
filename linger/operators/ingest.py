"""Decode raw messages into sightings, with a reason for every reject.

A message body is a flat JSON object with the sensor address ``mmac``, the shop
``id``, the event ``time`` as text and the device ``mac``. Field names are
case-sensitive and unknown fields are ignored. A shop id sent as a JSON number
keeps its digits as text. Every log row yields one parsed row; a row that
cannot be used carries the first reason that applies:

* ``bad_json``: the value is null, empty or not a JSON object;
* ``missing_key``: ``id`` or ``mac`` is missing, null or empty;
* ``bad_time``: ``time`` is missing or not a real date-time in an accepted form.

Valid sightings are accepted rows whose time lies after the epoch; an unset
sensor clock reports 1970 and such rows are dropped, not rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linger.functions.keys import norm_mac, text_key
from linger.functions.timeparse import event_time_ms

# Fields of a message body.
MESSAGE_SCHEMA = "mmac string, id string, time string, mac string"

REJECT_REASONS = ("bad_json", "missing_key", "bad_time")


def decode_body(value: Column | str, schema: str = MESSAGE_SCHEMA) -> Column:
    """The message body as a struct; null unless the value is exactly one JSON object.

    The value is read as the first element of a list. Behind it stands a mark made from
    the value's own digest: if anything but one object stands before it, the reader
    fails, ends early or finds the mark in another place.
    """
    v = F.col(value) if isinstance(value, str) else value
    text = F.concat(F.lit("["), v, F.lit(',{"_end":"'), F.md5(v.cast("binary")), F.lit('"}]'))
    listed = F.from_json(text, f"array<struct<{schema},_end:string>>", {"allowSingleQuotes": "false"})

    def single(objects: Column) -> Column:
        marked = F.try_element_at(objects, F.lit(2))["_end"] == F.md5(v.cast("binary"))
        return (F.size(objects) == 2) & F.try_element_at(objects, F.lit(1)).isNotNull() & marked

    # Written so that the decoded list is named once: each mention would decode again.
    return F.try_element_at(F.flatten(F.filter(F.array(listed), single)), F.lit(1))


def parse_sightings(log: DataFrame, on_error: str = "keep") -> DataFrame:
    """Decode every log row into shop, device, sensor and event time, or a reason.

    Keeps all log columns and adds ``shop_id``, ``mac``, ``mmac``, ``time_text``,
    ``ts_ms`` and ``reject_reason``. With ``on_error="fail"`` the first rejected
    row fails the job instead.
    """
    if on_error not in ("keep", "fail"):
        raise ValueError("on_error must be 'keep' or 'fail'")
    # The message is decoded and its time parsed once per row, as the output
    # of a one-row generator: filters on the decoded fields then stay above it
    # instead of being rewritten into repeated decoding below it.
    with_body = log.withColumn("_m", decode_body("value"))
    decoded = with_body.select(
        *log.columns,
        F.inline(
            F.array(
                F.struct(
                    F.col("_m").alias("_msg"),
                    event_time_ms(F.col("_m")["time"]).alias("_ts"),
                )
            )
        ),
    )
    m = F.col("_msg")
    not_json = m.isNull()
    timed = decoded.select(
        *log.columns,
        F.when(~not_json, m["id"]).alias("shop_id"),
        F.when(~not_json, m["mac"]).alias("mac"),
        F.when(~not_json, m["mmac"]).alias("mmac"),
        F.when(~not_json, m["time"]).alias("time_text"),
        not_json.alias("_bad"),
        F.when(~not_json, F.col("_ts")).alias("_ts"),
    )
    shop_id, mac = F.col("shop_id"), F.col("mac")
    missing_key = shop_id.isNull() | (shop_id == F.lit("")) | mac.isNull() | (mac == F.lit(""))
    reason = (
        F.when(F.col("_bad"), F.lit("bad_json"))
        .when(missing_key, F.lit("missing_key"))
        .when(F.col("_ts").isNull(), F.lit("bad_time"))
    )
    if on_error == "fail":
        reason = F.when(
            reason.isNotNull(),
            F.raise_error(
                F.concat(
                    F.lit("rejected message: "), reason,
                    F.lit(" at partition "), F.col("partition").cast("string"),
                    F.lit(" offset "), F.col("offset").cast("string"),
                )
            ).cast("string"),
        )
    return (
        timed.withColumn("reject_reason", reason)
        .withColumn("ts_ms", F.when(F.col("reject_reason").isNull(), F.col("_ts")))
        .drop("_bad", "_ts")
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """The quarantine: rows that could not be decoded, with their reason."""
    return parsed.where(F.col("reject_reason").isNotNull())


def valid_sightings(parsed: DataFrame) -> DataFrame:
    """Accepted rows whose time is after the epoch; repeats are kept."""
    return parsed.where(F.col("reject_reason").isNull() & (F.col("ts_ms") > 0))


def key_sightings(valid: DataFrame) -> DataFrame:
    """Valid sightings projected to the published text key and time."""
    return valid.select(
        text_key("shop_id", "mac").alias("key_text"), "shop_id", "mac", "ts_ms"
    )


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Rejected and dropped messages per partition and reason.

    Accepted rows at or before the epoch count under ``not_after_epoch``.
    """
    reason = F.coalesce(
        F.col("reject_reason"), F.when(F.col("ts_ms") <= 0, F.lit("not_after_epoch"))
    )
    return (
        parsed.select("partition", "offset", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("partition", "reason")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.countDistinct("offset").alias("distinct_offsets"),
        )
    )


def parse_event_time(log: DataFrame) -> DataFrame:
    """Every distinct time text found in a JSON message, with its epoch ms or null.

    A time that is not sent as a string is left out.
    """
    # Decoded once per row as a generator's output, like parse_sightings.
    texts = (
        log.select(F.inline(F.array(F.struct(decode_body("value", "time variant")["time"].alias("time")))))
        .where(F.schema_of_variant("time") == "STRING")
        .select(F.variant_get("time", "$", "string").alias("time_text"))
        .distinct()
    )
    return texts.select("time_text", event_time_ms("time_text").alias("ts_ms"))


def sensor_health(parsed: DataFrame) -> DataFrame:
    """Per sensor: volume, rejects, last contact and delivery delay range.

    The delay is the broker append time (ms, truncated) minus the event time,
    over valid sightings; a negative delay means the sensor clock runs ahead.
    """
    valid = F.col("reject_reason").isNull() & (F.col("ts_ms") > 0)
    delay = F.when(valid, F.unix_millis("log_ts") - F.col("ts_ms"))
    return (
        parsed.where(F.col("mmac").isNotNull())
        .groupBy("mmac")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("reject_reason").alias("rejected"),
            F.max("log_ts").alias("last_log_ts"),
            F.min(delay).alias("min_delay_ms"),
            F.max(delay).alias("max_delay_ms"),
        )
    )


def mac_spellings(valid: DataFrame) -> DataFrame:
    """Devices reported under more than one spelling of their address."""
    return (
        valid.select(norm_mac("mac").alias("norm_mac"), "mac")
        .groupBy("norm_mac")
        .agg(
            F.array_sort(F.collect_set("mac")).alias("variants"),
            F.count(F.lit(1)).alias("sightings"),
        )
        .withColumn("spellings", F.size("variants").cast("long"))
        .where(F.col("spellings") > 1)
        .select("norm_mac", "spellings", "variants", "sightings")
    )


def arrival_delays(valid: DataFrame) -> DataFrame:
    """Delivery delay of every valid sighting row: append time minus event time."""
    return valid.select(
        "partition", (F.unix_millis("log_ts") - F.col("ts_ms")).alias("delay_ms")
    )
