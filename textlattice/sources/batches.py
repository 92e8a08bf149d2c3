"""Results of a stream's micro-batches, each stored once in a folder of its own.

A batch writes only its own rows; readers combine the batches.  Every attempt
writes to a new folder, and a finished one has Spark's ``_SUCCESS`` file, so a
batch that is run again after a restart neither counts twice nor meets the
remains of a failed attempt.  After ``MERGE_EVERY`` batches their combined
rows are stored too, and later reads start from there.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .paths import finished_folders

MERGE_EVERY = 100


class BatchStore:
    """``combine`` turns the rows of several batches into rows of the same columns.

    Each batch is stored as ``combine`` would leave it, so a single one is read as it is.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str,
                 combine: Callable[[DataFrame], DataFrame], merge_every: int = MERGE_EVERY):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.combine, self.merge_every = combine, merge_every

    def _stored(self, kind: str) -> dict[int, str]:
        """The finished folder of each batch id."""
        folders = finished_folders(self.spark, f"{self.path}/{kind}-*")
        return {int(re.search(rf"{kind}-(\d+)-[^/]*$", f)[1]): f for f in sorted(folders)}

    def batches(self) -> list[int]:
        """Ids of the batches stored so far."""
        return sorted(self._stored("batch"))

    def add(self, rows: DataFrame, batch: int) -> None:
        """Store the rows of a batch unless that has been done."""
        if batch in self._stored("batch"):
            return
        rows.write.parquet(f"{self.path}/batch-{batch}-{uuid.uuid4().hex}")
        if (batch + 1) % self.merge_every == 0:
            self.read(batch).write.parquet(f"{self.path}/upto-{batch}-{uuid.uuid4().hex}")

    def read(self, last: int | None = None) -> DataFrame:
        """The combined rows of all batches (up to ``last``)."""
        known = lambda kind: {i: f for i, f in self._stored(kind).items() if last is None or i <= last}
        merged, batches = known("upto"), known("batch")
        start = max(merged, default=-1)
        parts = [merged[start]] if merged else []
        parts += [f for i, f in batches.items() if i > start]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*parts)
        return rows if len(parts) == 1 else self.combine(rows)
