"""Gets this package to the executors of a session that was started without it."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import linger

ARCHIVE = "linger-package"


def ship_package(spark: SparkSession) -> None:
    """Add the package to the session's Python files, once."""
    context = spark.sparkContext
    if any(f.endswith(f"/{ARCHIVE}.zip") for f in context.listFiles):
        return
    folder = os.path.dirname(os.path.abspath(linger.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="linger-ship-"), ARCHIVE)
    context.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(folder), os.path.basename(folder)))
