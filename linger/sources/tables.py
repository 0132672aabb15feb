"""Explicit schemas of the stored tables and a reader that applies them.

Schemas are fixed in code, never inferred, so a malformed file fails loudly
instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The message log as a consumer reads it: one row per message read. A row can
# be read again in a later micro-batch (same topic, partition and offset).
LOG_SCHEMA = (
    "topic string, partition int, offset bigint, key string, value string, "
    "log_ts timestamp, batch_id bigint"
)
# Stored consumer positions, key-value form: key ``topic-partition``, value the
# next offset to read as decimal text.
OFFSETS_SCHEMA = "key string, value string"
# Stored totals, key-value form: key ``shop_id-mac``, value dwell ms as text.
TOTALS_KV_SCHEMA = "key string, value string"
# Per-key state of a running dwell job.
STATE_SCHEMA = (
    "shop_id string, mac string, history array<bigint>, inserts int, "
    "dwell_ms bigint, max_ts bigint"
)
# Lookup requests for a key's total.
LOOKUP_SCHEMA = "request_id bigint, shop_id string, mac string, asked_at timestamp"
# Shop directory.
SHOPS_SCHEMA = (
    "shop_id string, shop_name string, mall string, city string, "
    "opened_on date, sensors array<string>"
)

SCHEMAS = {
    "probe_log": LOG_SCHEMA,
    "probe_offsets": OFFSETS_SCHEMA,
    "dwell_kv": TOTALS_KV_SCHEMA,
    "dwell_state": STATE_SCHEMA,
    "lookup_keys": LOOKUP_SCHEMA,
    "shops": SHOPS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived message log as a batch table."""
    return read_table(spark, data_dir, "probe_log")
