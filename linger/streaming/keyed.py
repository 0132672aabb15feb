"""The dwell streams' ``foreachBatch`` step: per-key state kept as tables.

A micro-batch is one version of a store below the query's checkpoint:

* ``state``: per-key state, kept as changes: a version holds only the keys it touched;
* ``updates``: the change feed of that version, which is then delivered;
* ``seen``: the sightings taken in by that version, so that a repeat never counts twice.

A micro-batch that Spark repeats after a failure finds its version committed; it changes
nothing and is only delivered again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from linger.functions.credit import visit_array
from linger.operators.ingest import parse_sightings, valid_sightings
from linger.operators.sessions import distinct_sightings
from linger.settings import KEYS
from linger.sources.store import VersionedStore
from linger.streaming.dwell_state import CompatRule, DwellRule, fold_keys
from linger.streaming.exactly_once import unseen, with_hour


class KeyedStream:
    """Applies ``rule`` to a log stream and gives the change feed of each micro-batch to ``deliver``."""

    def __init__(self, store: VersionedStore, rule: DwellRule | CompatRule, deliver: Callable[[DataFrame, int], None]) -> None:
        self.store = store
        self.rule = rule
        self.deliver = deliver
        self.schema = f"shop_id string, mac string, {rule.state}"

    def start_from(self, stored: DataFrame) -> None:
        """Take over stored per-key state with history, dwell_ms and max_ts, unless the stream has begun."""
        if self.store.latest() is not None:
            return
        rows = stored.select(*KEYS, F.array_sort(F.array_distinct("history")).alias("history"), "dwell_ms", "max_ts").distinct()
        visits = visit_array("history", self.rule.gap_ms)
        state = rows.withColumn("_v", visits).select(
            *KEYS, "dwell_ms", "max_ts", F.lit(0).cast("long").alias("too_late"),
            F.col("_v.start").alias("starts"), F.col("_v.end").alias("ends"),
        )
        seen = with_hour(rows.select(*KEYS, F.explode("history").alias("ts_ms")))
        self.store.commit(0, {"state": state, "seen": seen}, logs=("seen",))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        version = epoch_id + 1
        if (self.store.latest() or 0) < version:
            self._advance(parse_sightings(batch), version)
        self.deliver(self.store.read("updates", self.rule.updates, version), epoch_id)

    def _advance(self, parsed: DataFrame, version: int) -> None:
        store, exact = self.store, isinstance(self.rule, DwellRule)
        if exact:
            candidates = with_hour(distinct_sightings(valid_sightings(parsed))).withColumnRenamed("first_batch", "batch_id").persist()
            new = unseen(store, candidates)
            if new is not candidates:
                new.persist()
        else:
            # Every decoded time counts, again in each batch that brings it.
            candidates = parsed.where(F.col("reject_reason").isNull()).select(*KEYS, "ts_ms", "batch_id")
            new = candidates.distinct().persist()
        folded = None
        try:
            known = store.read_keyed("state", self.schema, KEYS, only=new.select(*KEYS).distinct())
            rows = new.select(*KEYS, "batch_id", "ts_ms").unionByName(known, allowMissingColumns=True)
            columns = [c for c in known.columns if c not in KEYS]
            out = known.select(*KEYS, F.lit(0).cast("long").alias("batch_id"), *columns).schema
            for field in out:
                field.nullable = True
            # Sightings have no state. Where a list is null, Arrow's writer walks back over all
            # nulls before it, so rows without lists get empty ones.
            lists = [f.name for f in out if isinstance(f.dataType, ArrayType)]
            rows = rows.withColumns({c: F.coalesce(c, F.array().cast("array<bigint>")) for c in lists})
            folded = (
                rows.select(*KEYS, "batch_id", "ts_ms", *columns)
                .repartition(*KEYS)
                .sortWithinPartitions(*KEYS, F.col("ts_ms").isNotNull(), "batch_id", "ts_ms")
                .mapInArrow(fold_keys(self.rule, to_arrow_schema(out)), out)
                .persist()
            )
            state = folded.where(F.col(columns[-1]).isNotNull()).select(*KEYS, *columns)
            tables = {
                "updates": folded.select("batch_id", *KEYS, *columns[:3]),
                **store.changed(version, "state", self.schema, KEYS, state),
            }
            if exact:
                tables["seen"] = new.select(*KEYS, "ts_ms", "hour").sortWithinPartitions("hour")
            store.commit(version, tables, logs=("seen",))
        finally:
            for frame in (folded, new, candidates):
                if frame is not None:
                    frame.unpersist()
