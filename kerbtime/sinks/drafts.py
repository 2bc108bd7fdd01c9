"""Overwrite a directory safely by writing to a staging directory and swapping it in.

Spark clears a directory before overwriting it, so a failed write would lose the existing data.
Staged output is written once, can be inspected, and replaces the target with two renames. The
previous version is backed up in a sibling ``_replaced`` directory, which Spark's readers ignore.
"""

import posixpath
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbtime.sinks import folders
from kerbtime.sinks.scratch import Scratch, new_scratch_path


class StagedWrite(Scratch):
    """A staging ``path`` for the next version of ``target``, discarded unless published."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        parent, name = posixpath.split(target.rstrip("/"))
        # Partition discovery would treat a directory name containing "=" as a partition.
        self._parent = parent or "."
        self._label = name.replace("=", "-")
        self._target = target
        super().__init__(spark, f"_draft-{self._label}", self._parent)
        self.path = f"{self.folder}/next"

    def publish(self) -> None:
        """Replace the target with the staged output, restoring the previous version on failure."""
        label = f"{self._label}-{datetime.now(UTC):%Y%m%dT%H%M%S}"
        backup_path = new_scratch_path(self._spark, label, f"{self._parent}/_replaced")
        if target_existed := folders.exists(self._spark, self._target):
            folders.rename(self._spark, self._target, backup_path)
        try:
            folders.rename(self._spark, self.path, self._target)
        except BaseException:
            if target_existed:
                folders.rename(self._spark, backup_path, self._target)
            raise


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back; a failure leaves it unchanged."""
    with StagedWrite(df.sparkSession, path) as staged_write:
        df.write.parquet(staged_write.path)
        staged_write.publish()
    return df.sparkSession.read.schema(df.schema).parquet(path)
