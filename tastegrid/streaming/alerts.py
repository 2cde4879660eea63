"""Alerts on sessions of consecutive complaints per business and aspect.

Complaints are grouped into time slots as wide as the maximum gap, so no slot spans two sessions. Sessionization then
runs on the slots, so a burst of complaints is never sorted or held in one task, as it would be by a session window.

A late complaint may merge two sessions, whose users must then be deduplicated. Each slot in which a user complains is
therefore tagged with that user's previous slot. A session's distinct users are those whose previous slot precedes it.
One query tracks each user's slots and emits tag deltas. A second sums them per business and aspect and sessionizes.
The first has about as many keys as there are complaints, so it stays in the JVM. A key has an entry for each slot and
batch in which it has complaints. The second calls Python once per business and batch, and its state is bounded by the
number of slots, regardless of how many complaints and users a business has.
"""

from collections import Counter
from collections.abc import Iterable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    current_timestamp,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from tastegrid.functions.dates import to_microseconds, time_bucket
from tastegrid.functions.stars import is_complaint
from tastegrid.operators.scoring.ratings import aspect_sentences, rated_sentences
from tastegrid.streaming.base import StreamJob
from tastegrid.streaming.batch_table import BatchTable
from tastegrid.streaming.sinks import ChainedQuery, append_updates, write_to_table
from tastegrid.streaming.sources import read_stream
from tastegrid.streaming.state import pre_aggregate, with_keyed_state

MAX_GAP = timedelta(days=30)
MIN_COMPLAINTS = 3

_ALERT_KEY = ["business_id", "aspect"]

# Sentinels that sort before and after any slot or microsecond timestamp.
_NEVER_BEFORE, _NEVER_AFTER = -(2**63), 2**63 - 1

_SUMMARY_AGGREGATES = {"complaints": "sum", "earliest": "min", "latest": "max"}
_EMPTY_SUMMARY = (0, _NEVER_AFTER, _NEVER_BEFORE)
_DELTA_SCHEMA = "slot bigint, previous bigint, users bigint, complaints bigint, earliest bigint, latest bigint"
_ALERT_SCHEMA_TEMPLATE = (
    "first_at {0}, last_at {0}, complaint_count bigint, user_count bigint"
)


class ComplaintAlerts(StreamJob):
    """Emit one alert per session of at least `min_complaints` complaints, each within `max_gap` of the previous."""

    streamed_tables = ["scored_sentences"]

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state_partitions: int | None = None,
        max_gap: timedelta = MAX_GAP,
        min_complaints: int = MIN_COMPLAINTS,
    ) -> None:
        super().__init__(spark, output, state_partitions)
        self.max_gap = max_gap
        self.min_complaints = min_complaints
        schema = f"business_id string, aspect string, {_ALERT_SCHEMA_TEMPLATE.format('timestamp')}"
        self.alerts = BatchTable(
            spark,
            f"{output}/alerts",
            schema,
            key=[*_ALERT_KEY, "first_at"],
            found_by=_ALERT_KEY,
        )

    def start(
        self, scored_sentences: DataFrame, interval: str | None = None
    ) -> ChainedQuery:
        complaints = scored_sentences.filter(is_complaint(col("score")))
        deltas_path = f"{self.output}/deltas"
        posted_micros = unix_micros("posted_at")
        slot = time_bucket(col("posted_at"), self.max_gap)
        summary = {
            "complaints": lit(1).cast("bigint"),
            "earliest": posted_micros,
            "latest": posted_micros,
        }
        slotted_complaints = rated_sentences(complaints, dated=True).withColumns(
            {"slot": slot, **summary}
        )
        empty_tag = {"previous": lit(_NEVER_BEFORE), "users": lit(0)}
        slots = pre_aggregate(
            slotted_complaints, [*_ALERT_KEY, "slot"], _SUMMARY_AGGREGATES
        ).withColumns(empty_tag)
        deltas = slots.unionByName(
            _compute_tag_deltas(aspect_sentences(complaints).withColumn("slot", slot))
        )
        delta_query = append_updates(
            deltas, deltas_path, self.checkpoint.within("users"), interval
        )

        delta_stream = read_stream(
            self.spark,
            f"{deltas_path}/batch-*",
            f"business_id string, aspect string, {_DELTA_SCHEMA}",
        )
        delta_stream = pre_aggregate(
            delta_stream,
            [*_ALERT_KEY, "slot", "previous"],
            {"users": "sum", **_SUMMARY_AGGREGATES},
        )
        update_state = partial(
            _update_business_alerts, to_microseconds(self.max_gap), self.min_complaints
        )
        output_schema = f"aspect string, {_ALERT_SCHEMA_TEMPLATE.format('bigint')}"
        changes = with_keyed_state(
            delta_stream, ["business_id"], update_state, output_schema, mode="update"
        )
        changes = changes.withColumns(
            {name: timestamp_micros(name) for name in ("first_at", "last_at")}
        )
        is_tombstone = col("complaint_count") == 0
        checkpoint = self.checkpoint.within("subjects")
        return ChainedQuery(
            delta_query,
            write_to_table(
                changes,
                self.alerts,
                checkpoint,
                interval or "0 seconds",
                removed=is_tombstone,
            ),
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


def _index_summaries_by_slot(
    summaries: Iterable[list],
) -> dict[int, tuple[int, int, int]]:
    """Map each slot to its complaint count and its earliest and latest timestamps."""
    slots = {}
    for slot, complaints, earliest, latest in summaries:
        current = slots.get(slot, _EMPTY_SUMMARY)
        slots[slot] = (
            current[0] + complaints,
            min(current[1], earliest),
            max(current[2], latest),
        )
    return slots


def _compute_tag_deltas(complaints: DataFrame) -> DataFrame:
    """Compute the (slot, previous slot) tags that each batch adds or retracts per user. Duplicates have no effect."""
    # In a stream, current_timestamp() is the batch timestamp, which stays the same when the batch is retried.
    user_slots = (
        complaints.withColumn("batch", current_timestamp())
        .groupBy(*_ALERT_KEY, "user_id")
        .agg(collect_set(struct("slot", "batch")).alias("after"))
        .withColumn("batch", current_timestamp())
        .withColumn(
            "before", expr("filter(after, sighting -> sighting.batch != batch)")
        )
    )
    state_cols = ("before", "after")
    tag_expr = "(slot, i) -> struct(slot AS slot, get({}, i - 1) AS previous)"
    return (
        user_slots.withColumns(
            {name: sort_array(array_distinct(f"{name}.slot")) for name in state_cols}
        )
        .withColumns(
            {
                name: expr(f"transform({name}, {tag_expr.format(name)})")
                for name in state_cols
            }
        )
        .selectExpr(
            "*",
            "stack(2, 1L, array_except(after, before), -1L, array_except(before, after)) AS (users, tags)",
        )
        .select(*_ALERT_KEY, "users", inline("tags"))
        .withColumn("previous", coalesce("previous", lit(_NEVER_BEFORE)))
        .withColumns(
            {
                name: lit(value)
                for name, value in zip(_SUMMARY_AGGREGATES, _EMPTY_SUMMARY, strict=True)
            }
        )
    )


def _update_business_alerts(
    gap: int, least: int, state: list | None, arrived: list[list]
) -> tuple[list, list[tuple]]:
    """Apply `_update_alerts` to each of a business's aspects that has new rows."""
    aspect_states, changes = dict(state or []), []
    for aspect in {row[0] for row in arrived}:
        aspect_rows = [row[1:] for row in arrived if row[0] == aspect]
        aspect_states[aspect], aspect_changes = _update_alerts(
            gap, least, aspect_states.get(aspect), aspect_rows
        )
        changes += [(aspect, *alert) for alert in aspect_changes]
    return list(aspect_states.items()), changes


def _update_alerts(
    gap: int, least: int, state: list | None, arrived: list[list]
) -> tuple[tuple, list[tuple]]:
    """Return an aspect's new state and changed alerts. Alerts merged into another become zero-count tombstones."""
    stored_slots, stored_tags = state or ([], [])
    tag_counts = Counter(
        {(slot, previous): users for slot, previous, users in stored_tags}
    )
    old_alerts = _find_alerts(
        _index_summaries_by_slot(stored_slots), tag_counts, gap, least
    )

    slots = _index_summaries_by_slot(
        [*stored_slots, *([slot, *summary] for slot, _, _, *summary in arrived)]
    )
    for slot, previous, users, *_ in arrived:
        tag_counts[slot, previous] += users
    new_alerts = _find_alerts(slots, tag_counts, gap, least)
    changes = [
        (start, *alert) for start, alert in new_alerts.items() - old_alerts.items()
    ]
    changes += [(start, start, 0, 0) for start in old_alerts.keys() - new_alerts.keys()]
    nonzero_tags = [[*tag, users] for tag, users in tag_counts.items() if users]
    return (
        [[slot, *summary] for slot, summary in slots.items()],
        nonzero_tags,
    ), changes


def _find_alerts(
    slots: dict[int, tuple], tag_counts: Counter, gap: int, least: int
) -> dict[int, tuple[int, int, int]]:
    """Find sessions with `least` or more complaints, as {start time: (end time, complaint count, user count)}."""
    session_by_slot = {}
    last_at = {}
    complaints = Counter()
    users = Counter()
    first_slot = None
    for slot, (count, earliest, latest) in sorted(slots.items()):
        if first_slot is None or earliest - last_at[first_slot] > gap:
            first_slot = slot
        session_by_slot[slot], last_at[first_slot] = first_slot, latest
        complaints[first_slot] += count
    for (slot, previous), count in tag_counts.items():
        users[session_by_slot[slot]] += count * (previous < session_by_slot[slot])
    return {
        slots[session][1]: (last_at[session], count, users[session])
        for session, count in complaints.items()
        if count >= least
    }
