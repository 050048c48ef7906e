"""Saved model versions, and which of them scoring uses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from lendspark.sources.files import path_exists

_SWITCHES = "step bigint, version string, switched_at timestamp"


class ModelStore:
    """A folder with one sub-folder per model version and a log of the versions that went live.

    Versions are never changed once complete.  A switch adds one row to the
    log, which Spark commits as a whole, so readers see the old version or the new one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def path(self, version: str) -> str:
        return f"{self.folder}/{version}"

    def is_complete(self, version: str) -> bool:
        """Whether the version's model was saved in full."""
        return path_exists(self.spark, f"{self.path(version)}/bundle/manifest/_SUCCESS")

    def history(self) -> list[str]:
        """The versions that went live, the current one last."""
        log = f"{self.folder}/live"
        if not path_exists(self.spark, f"{log}/_SUCCESS"):
            return []
        return [r["version"] for r in self.spark.read.schema(_SWITCHES).json(log).orderBy("step").collect()]

    def live(self) -> str | None:
        """The version that scoring uses; None while there is none."""
        return (self.history() or [None])[-1]

    def go_live(self, version: str) -> None:
        """Let scoring follow ``version`` from now on; ``ValueError`` if it isn't saved in full."""
        if not self.is_complete(version):
            raise ValueError(f"model version {version!r} is not complete")
        past = self.history()
        if past[-1:] != [version]:
            row = (len(past), version, dt.datetime.now(dt.timezone.utc))
            self.spark.createDataFrame([row], _SWITCHES).coalesce(1).write.mode("append").json(f"{self.folder}/live")

    def roll_back(self) -> str:
        """Let the version before the live one go live again, and return it."""
        past = self.history()
        if len(past) < 2:
            raise ValueError("no earlier version went live")
        self.go_live(past[-2])
        return past[-2]
