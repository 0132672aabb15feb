"""linger: dwell-time analytics on Spark.

Turns logs of timestamped sightings (a device heard by a shop's sensor) into
visits and dwell totals, corrects totals for late, repeated and replayed
messages, keeps a bounded per-key history, and publishes totals together with
source positions so that a restart neither loses nor double-counts data.
"""

from linger.settings import GAP_MS, RETENTION_MS, TOPIC

__all__ = ["GAP_MS", "RETENTION_MS", "TOPIC"]
