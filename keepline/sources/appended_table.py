"""An append-only Parquet table written in numbered batches."""

import re
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from keepline.functions.literals import create_literal_df
from keepline.sources.files import Location

_BATCH_NAME = re.compile(r"batch=(\d+)")


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table partitioned by batch ID, so retrying an interrupted batch overwrites its partition."""

    folder: Location
    schema: StructType

    def _batch_folder(self, batch_id: int) -> Location:
        return self.folder / f"batch={batch_id}"

    def write(self, batch_id: int, df: DataFrame) -> None:
        folder = self._batch_folder(batch_id)
        df.select(*self.schema.names).write.parquet(folder.path, "overwrite")
        folder.mark_finished()

    def read(self, first: int = 0, last: float = inf) -> DataFrame:
        """Read the completed batches from ``first`` to ``last``, inclusive."""
        batch_ids = sorted(
            int(match[1])
            for match in map(_BATCH_NAME.fullmatch, self.folder.names())
            if match
        )
        folders = [
            self._batch_folder(batch_id)
            for batch_id in batch_ids
            if first <= batch_id <= last
        ]
        # Batches are written sequentially, so only the last one can be incomplete.
        if folders and not folders[-1].is_finished():
            folders.pop()
        if not folders:
            return create_literal_df(self.folder.spark, [], self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(
            *(folder.path for folder in folders)
        )
