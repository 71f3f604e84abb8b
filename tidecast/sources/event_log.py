"""An append-only alias event log: landed events and those that jobs add.

Added events lie in a :class:`VersionedTable`, so a batch is in the log as a
whole or not at all, and event ids stay unique with any number of writers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidecast.sources.tables import ALIAS_EVENTS_SCHEMA
from tidecast.sources.versioned_table import Snapshot, VersionedTable


class EventLog:
    def __init__(self, spark: SparkSession, base: DataFrame, store_path: str):
        self.base = base.select(*ALIAS_EVENTS_SCHEMA.fieldNames())
        self.added = VersionedTable(spark, store_path, ALIAS_EVENTS_SCHEMA)

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """The whole log."""
        return self.base.unionByName(self.added.read(snapshot))

    def append(self, decide: Callable[[DataFrame], DataFrame]) -> None:
        """Add the events that ``decide`` derives from the log.  It is asked again
        if another writer added events in the meantime."""
        def write(seen: Snapshot) -> dict[str, str]:
            events = decide(self.read(seen)).select(*ALIAS_EVENTS_SCHEMA.fieldNames()).coalesce(1).persist()
            try:
                return {} if events.isEmpty() else self.added.write(events)
            finally:
                events.unpersist()

        self.added.change(write)
