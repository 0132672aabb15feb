"""Constants shared by every job and the helpers that locate working storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Two sightings of a key at most this far apart belong to one visit; the gap
# between them counts as time spent. A longer gap earns nothing.
GAP_MS = 300_000
# A key keeps four hours of sightings behind its own newest one; a sighting
# arriving further behind is too late to correct the total.
RETENTION_MS = 14_400_000
# The topic the shop sensors publish to.
TOPIC = "wifi-probe"
# Key columns of a dwell total.
KEYS = ("shop_id", "mac")
# Width of the time slices that split one key's sightings into independent
# tasks, so a device seen all day does not land in a single task. Must be at
# least GAP_MS so that a sighting's neighbours within the gap lie in its own
# slice or an adjacent one.
SLICE_MS = 3_600_000
MS_PER_DAY = 86_400_000


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's files, below the session's checkpoint dir.

    On a cluster ``spark.checkpoint.dir`` must name shared storage. Only a
    local-mode session without one gets a local folder, set as its checkpoint
    dir so later calls share it.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to shared storage for streaming and published jobs")
        base = tempfile.mkdtemp(prefix="linger-")
        sc.setCheckpointDir(base)
    path = base.rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path

