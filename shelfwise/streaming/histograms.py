"""Maintain histograms of rating counts per user and per book as ratings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.events import new_ratings
from shelfwise.operators.sides import explode_by_side
from shelfwise.sources.changelog import Changelog, ChangelogTable
from shelfwise.sources.store import Store, Version
from shelfwise.streaming.running import write_stream_to_changelog

HISTOGRAMS = ChangelogTable(
    "histograms", "kind string, bin bigint, n bigint", key=("kind", "bin")
)


def start(
    events: DataFrame, store: Store, every: str | None = None
) -> list[StreamingQuery]:
    """Count ratings per ID in streaming state and move each updated ID to its new bin.

    Each ID is counted both overall and per micro-batch timestamp. The difference between the two
    counts is its previous bin, so no per-ID table has to be read.
    """
    changelog = Changelog(store, [HISTOGRAMS])
    batch_key = F.explode(F.array(F.lit(None), F.current_timestamp()))
    ratings = explode_by_side(new_ratings(events)).withColumn("batch", batch_key)
    counts = ratings.groupBy("kind", "id", "batch").count()

    def process_batch(batch_df: DataFrame, version: Version) -> None:
        count = F.col("count")
        previous_count = F.sum(F.when(F.isnull("batch"), count).otherwise(-count))
        bin_deltas = F.create_map(
            previous_count, F.lit(-1), F.max(count), F.lit(1)
        ).alias("bins")
        deltas = batch_df.groupBy("kind", "id").agg(bin_deltas)
        deltas = deltas.select("kind", F.explode("bins").alias("bin", "n")).filter(
            "bin > 0"
        )
        HISTOGRAMS.write(version, changelog.added_to(HISTOGRAMS, deltas))

    return write_stream_to_changelog(
        counts, changelog, process_batch, every, output_mode="update"
    )


def read(store: Store) -> DataFrame:
    """Return ``kind``, ``bin`` and ``n``: how many users or books have exactly ``bin`` ratings."""
    return Changelog(store, [HISTOGRAMS]).read(HISTOGRAMS).filter(F.col("n") > 0)
