"""Complete copies of one replica, and the removal of outdated ones."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class Load:
    """One load: its folder, when it began and when its copy was published (None: it broke off)."""

    folder: str
    begun_at: dt.datetime
    published_at: dt.datetime | None = None
    is_removed: bool = False

    @property
    def copy(self) -> str:
        return f"{self.folder}/copy"


class ReplicaCopies:
    """The copies that this process writes of one replica, each in a folder of its own.

    Long-running jobs write a copy per load. :meth:`prune` frees their storage; it knows, and removes, only
    folders that this object has made itself.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.loads: list[Load] = []

    def load(self, rows: DataFrame, at: dt.datetime) -> Load:
        """Write a complete copy; only then it becomes the current one."""
        load = Load(f"{self.root}/load-{uuid.uuid4().hex}", at)
        self.loads.append(load)
        rows.write.mode("errorifexists").parquet(load.copy)
        load.published_at = at
        return load

    @property
    def current(self) -> Load | None:
        """The copy published last; of several with one time, the one written last."""
        published = self._published()
        return published[-1] if published else None

    def _published(self) -> list[Load]:
        return sorted((x for x in self.loads if x.published_at), key=lambda x: x.published_at)

    def prune(self, now: dt.datetime, keep: dt.timedelta) -> list[Load]:
        """Remove copies that were not current at any time since ``now - keep``, and what older failed loads left.

        The current copy stays, however old. Returns the loads whose folders were removed.
        """
        since, published = now - keep, self._published()
        outdated = [old for old, new in zip(published, published[1:]) if new.published_at <= since]
        outdated += [x for x in self.loads if x.published_at is None and x.begun_at < since]
        removed = [x for x in outdated if not x.is_removed]
        for load in removed:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(load.folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            load.is_removed = True
        return removed
