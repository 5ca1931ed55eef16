"""Removing versions of a published table that were replaced long enough ago.

Replacing a table leaves its old files in place for readers who still use them.
A `VersionLog` accompanies the runs of one long-lived job: it knows the folders
that its own publications wrote and removes no others, so nothing that another
job or an argument points at can be lost.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridspark.plans import catalog
from gridspark.session import Folder


@dataclass
class VersionLog:
    """The versions of one table, in the order in which this job published them."""

    spark: SparkSession
    namespace: str
    table: str
    _published: list[tuple[str, datetime]] = field(default_factory=list)

    def publish(self, df: DataFrame, at: datetime, comment: str | None = None) -> None:
        """Replace the table at instant `at`, which must not be before that of the last version."""
        if self._published and at < self._published[-1][1]:
            raise ValueError("versions must be published in the order of time")
        self._published.append((catalog.publish(df, self.namespace, self.table, comment), at))

    def clean_up(self, now: datetime, waiting: timedelta = timedelta(days=7)) -> list[int]:
        """Delete every version that was replaced `waiting` ago or earlier; returns their numbers, counted from 1.

        The current version stays, however old. A clean-up that stopped is
        completed by the next one.
        """
        current = catalog.table_location(self.spark, self.namespace, self.table)
        gone = []
        for number, ((path, _), (_, replaced)) in enumerate(zip(self._published, self._published[1:]), 1):
            if replaced + waiting <= now and not current.endswith(path) and self.kept(number):
                Folder(self.spark, path).delete()
                gone.append(number)
        return gone

    def kept(self, number: int) -> bool:
        """Whether the data of a version is still in storage."""
        return Folder(self.spark, self._published[number - 1][0]).exists()
