"""Join each recommendation request to the ratings that its user gave within a day after it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.dates import utc_day
from shelfwise.operators.events import deduplicate_feed, filter_explicit_events
from shelfwise.operators.followups import add_followup_stats
from shelfwise.operators.joins import skew_join
from shelfwise.operators.sides import PAIR_KEY, union_all
from shelfwise.sources.changelog import Changelog, ChangelogTable
from shelfwise.sources.scratch import materialize
from shelfwise.sources.store import Store, Version
from shelfwise.streaming.running import write_stream_to_changelog

_REQUEST_COLUMNS = ["request_id", "user_id", "model_name", "requested_at"]
_RATING_COLUMNS = ["event_id", "user_id", "rated_at", "rating"]
RATINGS = ChangelogTable(
    "ratings",
    "event_id bigint, user_id bigint, rated_at timestamp, rating bigint",
    dated_by="rated_at",
)
FOLLOWUPS = ChangelogTable(
    "followups",
    "request_id bigint, user_id bigint, model_name string, requested_at timestamp, "
    "n_ratings bigint, mean_rating double, first_rated_at timestamp",
    key=("request_id",),
    dated_by="requested_at",
)
TABLES = (RATINGS, FOLLOWUPS)


def start(
    requests: DataFrame, events: DataFrame, store: Store, every: str | None = None
) -> list[StreamingQuery]:
    """Compute follow-up stats for new requests and for earlier ones that new ratings may affect.

    A stream-stream outer join would need a watermark, which drops late rows and delays output for
    the latest requests. Instead, both streams are stored partitioned by day, so either may run
    ahead, and a micro-batch reads only the partitions for its own and adjacent days.
    """
    changelog = Changelog(store, TABLES)
    valid_requests = requests.dropna(subset=["user_id", "requested_at"]).select(
        *_REQUEST_COLUMNS
    )
    ratings = (
        filter_explicit_events(events)
        .dropna(subset=[*PAIR_KEY, "rated_at"])
        .select(*_RATING_COLUMNS)
    )

    def process_batch(batch_df: DataFrame, version: Version) -> None:
        batch_ratings = batch_df.dropna(subset="event_id").select(*_RATING_COLUMNS)
        RATINGS.write(version, batch_ratings)
        affected_requests = _read_for_user_days(
            changelog,
            FOLLOWUPS,
            _get_user_day_keys(batch_ratings, "rated_at", other_day=-1),
        )
        pending_requests = union_all(
            [batch_df.dropna(subset="request_id"), affected_requests]
        ).select(*_REQUEST_COLUMNS)
        pending_requests = materialize(pending_requests)
        stored_ratings = _read_for_user_days(
            changelog,
            RATINGS,
            _get_user_day_keys(pending_requests, "requested_at", other_day=1),
        )
        FOLLOWUPS.write(
            version,
            add_followup_stats(
                pending_requests,
                materialize(union_all([stored_ratings, batch_ratings])),
            ),
        )

    combined = union_all(
        [deduplicate_feed(valid_requests, "request_id"), deduplicate_feed(ratings)]
    )
    return write_stream_to_changelog(combined, changelog, process_batch, every)


def read(store: Store) -> DataFrame:
    """Return each request with the count, mean and earliest timestamp of its follow-up ratings."""
    return Changelog(store, TABLES).read(FOLLOWUPS).drop("requested_at")


def _get_user_day_keys(df: DataFrame, timestamp_col: str, other_day: int) -> DataFrame:
    """Return distinct ``(user_id, day)`` keys for each row's epoch day and ``day + other_day``."""
    day = F.unix_date(utc_day(timestamp_col))
    return df.select(
        "user_id", F.explode(F.array(day, day + other_day)).alias("day")
    ).distinct()


def _read_for_user_days(
    changelog: Changelog, table: ChangelogTable, user_days: DataFrame
) -> DataFrame:
    days = [day for (day,) in user_days.select("day").distinct().collect()]
    stored = changelog.read(table, days=days).withColumn(
        "day", F.unix_date(utc_day(table.dated_by))
    )
    return skew_join(stored, user_days, ["user_id", "day"], "left_semi").drop("day")
