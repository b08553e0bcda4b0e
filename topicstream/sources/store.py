"""The three tables shared by the batch job, the streaming job and the web page."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from topicstream.operators.joins import join_lookup
from topicstream.sources.location import Location
from topicstream.sources.parallelism import repartition_if_needed
from topicstream.sources.tables import KeyedTable, WriteMarker, Table

_TOTALS = "subreddit string, word_count bigint, run string"
_INDEX = "word string, counts string, run string"


class Store:
    """Per-topic word counts, the inverted index and published leaderboards in one directory.

    ``run`` identifies the batch run that last wrote a row; it is null for imported rows.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.totals = KeyedTable(
            folder / "totals", _TOTALS, key="subreddit", value="word_count"
        )
        self.index = KeyedTable(folder / "index", _INDEX, key="word", value="counts")
        self.snapshots = Table(folder / "snapshots", "category string, content string")

    def import_tables(
        self,
        totals: DataFrame | None = None,
        index: DataFrame | None = None,
        snapshots: DataFrame | None = None,
    ) -> None:
        """Overwrite tables with the given DataFrames, such as exports from another database."""
        df_by_table = {
            self.totals: totals,
            self.index: index,
            self.snapshots: snapshots,
        }
        for table, df in df_by_table.items():
            if df is not None:
                table.replace(df.withColumn("run", lit(None).cast("string")))

    def draft(self, prefix: str) -> WriteMarker:
        """Return a marker that stages one write per table, invisible until :meth:`release`."""
        transaction_id = self.folder.fresh(prefix).name
        return WriteMarker(transaction_id, gate=f"released/{transaction_id}")

    def release(self, marker: WriteMarker) -> None:
        """Atomically publish all writes staged under ``marker``."""
        (self.folder / marker.gate).create_text("")

    def index_texts(self, version: int | None = None) -> DataFrame:
        """Read the index, repartitioning if needed so that parsing uses all cores."""
        return repartition_if_needed(self.index.read(version), "word")

    def with_word_count(self, df: DataFrame) -> DataFrame:
        """Left join the stored ``word_count`` onto ``df`` by ``subreddit``."""
        return join_lookup(df, self.totals.read().drop("run"), "subreddit", "left")
