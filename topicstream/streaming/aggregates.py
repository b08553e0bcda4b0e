"""Sinks for stateful streaming aggregations. Each micro-batch writes only the updated rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from topicstream.operators.ranking import top_per_group
from topicstream.sources.location import Location
from topicstream.sources.tables import LatestRecordTable, WriteMarker
from topicstream.streaming.base import TableJob


class AggregateJob(TableJob):
    """Materializes the aggregation from :meth:`transform` as a table with one row per key."""

    def __init__(self, folder: Location, schema: str, keys: Sequence[str]) -> None:
        super().__init__(folder)
        self._values = LatestRecordTable(folder / "values", schema, keys)

    def write_batch(self, batch_df: DataFrame, marker: WriteMarker) -> None:
        """Write the updated rows.

        A replayed batch is rewritten rather than skipped, because Spark only commits state for a
        fully consumed batch. The write is idempotent.
        """
        self._values.append(batch_df)

    def result(self) -> DataFrame:
        """Return the current value for each key."""
        return self._values.read()


class RankingJob(AggregateJob):
    """An aggregate job that also publishes the top ``size`` members per group by ``measure``."""

    def __init__(
        self,
        folder: Location,
        schema: str,
        group: str,
        member: str,
        measure: str,
        size: int,
    ) -> None:
        super().__init__(folder, schema, [group, member])
        self._lists = LatestRecordTable(
            folder / "lists", f"place int, {schema}", [group, "place"]
        )
        self._group = group
        self._member = member
        self._measure = measure
        self._size = size

    def write_batch(self, batch_df: DataFrame, marker: WriteMarker) -> None:
        """Write the updated rows and recompute the ranking of each affected group."""
        super().write_batch(batch_df, marker)
        order_by = [desc(self._measure), self._member]
        rankings_df = top_per_group(
            self._contenders(), self._group, order_by, self._size
        )
        self._lists.append(rankings_df, marker)

    def result(self) -> DataFrame:
        """Return the current ranking for each group."""
        return self._lists.read()

    def _contenders(self) -> DataFrame:
        """Return the ranking candidates for the affected groups.

        Currently ranked and newly updated members are sufficient unless a ranked member's measure
        decreased, in which case all members of the affected groups are returned.
        """
        join_keys = [self._group, self._member]
        updates_df = self._values.last_written()
        ranked_df = self._lists.read().join(updates_df, self._group, "semi")
        previous_df = ranked_df.select(*join_keys, col(self._measure).alias("before"))
        if (
            updates_df.join(previous_df, join_keys)
            .filter(col(self._measure) < col("before"))
            .isEmpty()
        ):
            return updates_df.unionByName(
                ranked_df.drop("place").join(updates_df, join_keys, "anti")
            )
        return self._values.read().join(updates_df, self._group, "semi")
