"""Replay historical data through a streaming job to backtest it or rebuild its output.

Stored tables are unordered, so a replay splits the data into consecutive chunks and publishes them
one at a time to a feed table. After each chunk, the job resumes from its checkpoint and runs to
completion.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwatch.session import session_settings
from loadwatch.sources import files
from loadwatch.sources.tables import Storage

# Lower bound on `maxRecordsPerFile` for feed files.
_MIN_ROWS = 10_000


class Replay:
    """Replays `history` in chunks, ordered by the numeric or timestamp column `order`.

    Rows with the same value are in the same chunk. The column is split into `instalments`
    equal-width ranges unless `cuts` gives the inclusive lower bound of each chunk after the first.
    `end` holds the column's maximum value as a float.
    """

    def __init__(
        self,
        history: DataFrame,
        order: str,
        instalments: int = 3,
        cuts: Sequence[datetime | float] | None = None,
    ) -> None:
        self._history, self._order = history, order
        agg_exprs = [
            F.count("*"),
            F.min(order).cast("double"),
            F.max(order).cast("double"),
        ]
        self._rows, low, high = history.agg(*agg_exprs).fillna(0).first()
        equal_width_cuts = [
            low + (high - low) * i / instalments for i in range(1, instalments)
        ]
        self._cuts = equal_width_cuts if cuts is None else list(cuts)
        self._folder = Storage.scratch(history.sparkSession, "replay")
        self.feed = self._folder.table("feed")
        self.end, self.is_complete = high, False

    def __iter__(self) -> Iterator[DataFrame]:
        """Yield the feed as a stream after publishing each chunk, and delete the feed on exit."""
        spark = self._history.sparkSession
        staging_dir = self._folder.path("pending")
        try:
            self._write_instalments(staging_dir)
            self.feed.initialise(spark, self._history.schema)
            stream = self.feed.follow(spark, self._history.schema)
            for chunk_index in range(len(self._cuts) + 1):
                partition = f"part={chunk_index}"
                if files.exists(spark, f"{staging_dir}/{partition}"):
                    files.publish_folder(
                        spark,
                        f"{staging_dir}/{partition}",
                        f"{self.feed.path}/{partition}",
                    )
                self.is_complete = chunk_index == len(self._cuts)
                yield stream
        finally:
            files.remove_working_folder(spark, self._folder.root)

    def _write_instalments(self, path: str) -> None:
        """Write all chunks in one pass with no shuffle or sort, each with about one file per core."""
        spark = self._history.sparkSession
        num_chunks = len(self._cuts) + 1
        rows_per_file = max(
            self._rows // (num_chunks * spark.sparkContext.defaultParallelism),
            _MIN_ROWS,
        )
        chunked = self._history.withColumn(
            "part", _part_number(self._order, self._cuts)
        )
        with session_settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_chunks + 1)}
        ):
            chunked.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
                "part"
            ).parquet(path)


def _part_number(order: str, cuts: Sequence[datetime | float]) -> Column:
    """Return the row's chunk index: the number of ascending `cuts` at or below its `order` value."""
    sort_key = F.col(order).cast("double")
    return sum(
        ((sort_key >= F.lit(cut).cast("double")).cast("int") for cut in cuts), F.lit(0)
    )
