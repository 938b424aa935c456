"""The quarterback leaderboard kept up to date while weekly rows arrive.

Group totals (sums, and counts for the means) live in the stream's state
store, checkpointed with the query.  After every micro-batch the full
leaderboard is recomputed from the running totals (a top-k over the groups,
not over the rows) and written as a new snapshot; the newest complete one is
the leaderboard of everything read so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.plans.players import PASSING, QB_BOARD, WEEKS, regular_season_rows
from tabaudit.sources.snapshots import SnapshotTable
from tabaudit.sources.tables import stream_path, table_path
from tabaudit.streaming.io import run_to_end, stream_table


def running_totals(source: DataFrame) -> DataFrame:
    """Running sums and means of the passing measures per (display name, season)."""
    rows = regular_season_rows(source, ("QB",))
    aggs = []
    for m in PASSING:
        aggs += [F.sum(m).alias(f"{m}_sum"), F.avg(m).alias(f"{m}_mean")]
    return rows.groupBy(*QB_BOARD.keys).agg(*aggs)


def leaderboard_stream(source: DataFrame, board_path: str, checkpoint: str) -> None:
    """Write the completion-rate top 40 as a snapshot under ``board_path`` after each micro-batch."""
    board = SnapshotTable(source.sparkSession, board_path)

    def write(totals: DataFrame, batch_id: int) -> None:
        QB_BOARD.rank(totals).write.mode("overwrite").parquet(board.version_path(batch_id))

    run_to_end(
        running_totals(source)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )


def player_weeks_stream_leaderboard(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The streamed leaderboard after all rows have arrived."""
    base = stream_path(spark, "player_weeks_stream_leaderboard", data_dir)
    source = stream_table(spark, table_path(data_dir, WEEKS), max_files_per_trigger)
    leaderboard_stream(source, f"{base}/board", f"{base}/checkpoint")
    board = SnapshotTable(spark, f"{base}/board").current()
    if board is None:  # nothing has arrived yet
        board = QB_BOARD.rank(running_totals(spark.read.parquet(table_path(data_dir, WEEKS))))
    return board.orderBy(
        F.col("completion_percentage").desc_nulls_last(),
        F.col("player_display_name").asc_nulls_first(),
        F.col("season"),
    )
