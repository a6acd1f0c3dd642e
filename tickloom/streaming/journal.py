"""Append-only streaming tables whose write cost scales with batch size rather than table size."""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.storage.store import StoredTable, load_of, partition_of

# Number of loads in a tier that triggers compaction into one load of the next tier. Each row is
# rewritten at most three times, and a top-tier load holds 4,096 batches.
LOADS_PER_COMPACTION = 16
MAX_COMPACTION_TIER = 3


class Journal:
    """A stored table with one load per micro-batch and tiered compaction of small loads.

    If batches contain new versions of existing rows, ``merge_fn`` reduces them to one row per key. It
    must be order-independent and give the same result when reapplied to its own partial results.
    """

    def __init__(
        self,
        table: StoredTable,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.table = table
        self._settle = merge_fn

    def read(self) -> DataFrame:
        """Return the table's rows, merging row versions on read."""
        df = self.table.read()
        return self._settle(df).select(df.columns) if self._unsettled() else df

    def add(self, merged_df: DataFrame, batch_id: int, **metadata) -> None:
        """Append a batch unless already committed. The batch ID and metadata are committed atomically with the rows."""
        if not is_batch_committed(self.table, batch_id):
            self.table.append(merged_df, {"batch_id": batch_id, **metadata})
        for tier in range(MAX_COMPACTION_TIER):
            self._merge_if_full(tier)

    def close(self) -> None:
        """Compact partitions that span multiple loads, so that the data files also hold one row per key."""
        if folders := self._unsettled():
            self.table.compact(folders, self._settle, f".tier{MAX_COMPACTION_TIER}")

    def _unsettled(self) -> list[str]:
        folders = self.table.folders()
        loads_per_partition = Counter(map(partition_of, folders))
        return [
            folder
            for folder in folders
            if loads_per_partition[partition_of(folder)] > 1
        ]

    def _merge_if_full(self, tier: int) -> None:
        folders = [
            folder
            for folder in self.table.folders()
            if int(load_of(folder).partition(".tier")[2] or 0) == tier
        ]
        if len(set(map(load_of, folders))) >= LOADS_PER_COMPACTION:
            self.table.compact(folders, self._settle, f".tier{tier + 1}")


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch has already been committed to the table, e.g. before a restart."""
    return table.notes().get("batch_id", -1) >= batch_id
