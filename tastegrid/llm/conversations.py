"""Fault detection and minimum-cost structural repair for conversations.

Spark sorts the turns and detects the faults. Only one small symbol per turn is passed to `repair_tables`, and the
resulting edits are applied in the JVM.

A task holds one segment at a time. Most conversations are a single segment; oversized ones are split by size. Each
of their segments is reduced to two small transition maps, one for cost vectors and one for states. Composing those
maps gives every segment its boundary conditions, so the result is the same as repairing the conversation unsplit.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    element_at,
    expr,
    flatten,
    greatest,
    lag,
    left,
    length,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    posexplode,
    right,
    row_number,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType

from tastegrid.llm.frames import columns_except, map_rows, text_key
from tastegrid.llm.repair_tables import (
    END,
    ROLE_INITIALS,
    START,
    STATES,
    TRUNCATED,
    UNUSABLE,
    BlockTables,
    EditCosts,
)
from tastegrid.scale.joins import JoinKey, lookup_join
from tastegrid.scale.ranking import with_unique_id
from tastegrid.scale.running import with_exclusive_running_total
from tastegrid.scale.scratch import materialize, materialize_with_count

FAULTS = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
SENTENCE_ENDS = (".", "!", "?")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_SEGMENT_KEY = ("conversation", "segment")
_SPAN_KEY = ("conversation", "span")

# Rows with the same turn number are sorted by a prefix of this length and then by hash, to keep sort keys short.
_COMPARED_CHARACTERS = 256

# Added to the size of each turn's role and text, which also bounds the number of turns per segment.
_TURN_OVERHEAD_BYTES = 256

# Sizes are aggregated over spans of turn numbers. About this many spans of empty turns fill a segment.
_SPANS_PER_SEGMENT = 32


class ConversationRepair:
    """Repairs conversations (`conv_id`, `turn`, `role`, `text`) so that each is either empty or an optional system
    turn followed by user/assistant pairs. Roles are identified by their first character.

    A row's fault is the first that applies: blank, duplicate (same role and text as an earlier row), or truncated (no
    sentence-ending punctuation). Blank and duplicate rows are always deleted. Ties between repairs of equal cost are
    broken by the lexicographic order of their edits.

    Rows are sorted by turn with nulls first, then by role and text prefix, then by a hash of both, so a repeated row
    counts as a duplicate. A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    Texts and conversations may have any length. Other columns do not affect the repair. Empty input gives empty results.
    """

    def __init__(
        self,
        turns: DataFrame,
        costs: EditCosts = EditCosts(),
        segment_bytes: int = 2**20,
    ) -> None:
        self._tables = turns.sparkSession.sparkContext.broadcast(BlockTables(costs))
        self._turns = turns
        df = turns.select(*_turn_columns())
        oversized_keys, num_oversized = _find_oversized_keys(
            df, ["conversation"], segment_bytes
        )
        if num_oversized:
            join_key = JoinKey(df, "conversation")
            segmented_plan = self._plan_segments(
                _assign_segments(
                    join_key.join(df, oversized_keys, "semi"), segment_bytes
                )
            )
            repair_plan = self._plan_whole(
                join_key.join(df, oversized_keys, "anti")
            ).unionByName(segmented_plan)
        else:
            repair_plan = self._plan_whole(df)
        self._segments = repair_plan.withColumn(
            "edits", flatten(zip_with("rows", "moves", _expand_move_edits))
        )

    def edits(self) -> DataFrame:
        """Return the audit trail: each `edit` with its `cost`, sequenced by `segment` and `step`.

        `turn`, `fault`, `old_role` and `text` describe the source row, and `role` is null if it was deleted.
        """
        steps = self._segments.select(
            "conversation.conv_id", "segment", posexplode("edits").alias("step", "made")
        )
        return steps.select("conv_id", "segment", "step", "made.*")

    def repaired(self) -> DataFrame:
        """Return the repaired conversations, with turns renumbered from 0. Inserted turns have empty text."""
        repaired_turns = self._segments.select(
            "conversation.conv_id",
            "first_turn",
            posexplode(_non_delete_edits()).alias("place", "row"),
        )
        return repaired_turns.selectExpr(
            "conv_id", "first_turn + place AS turn", "row.role", "row.text"
        )

    def repaired_rows(self) -> DataFrame:
        """Return `repaired`, followed by the extra columns of each turn's source row, such as its timestamp or author.

        The extra columns are null for inserted turns. If rows differ only in those columns, one is chosen by hash.
        """
        extra_cols = columns_except(self._turns, ["conv_id", "turn", "role", "text"])
        if not extra_cols:
            return self.repaired()
        source_turns = self._turns.select(
            *_turn_columns(), struct(*extra_cols).alias("others")
        )
        source_lookup = source_turns.groupBy(
            struct("conversation", "turn", _message_key("role", "text")).alias("origin")
        )
        source_lookup = source_lookup.agg(
            min_by("others", xxhash64(col("others").cast("string"))).alias("others")
        )

        repaired_turns = self._segments.select(
            "conversation",
            "first_turn",
            posexplode(_non_delete_edits()).alias("place", "row"),
        )
        turn = (col("first_turn") + col("place")).alias("turn")
        source_key = struct(
            "conversation", "row.turn", _message_key("row.old_role", "row.text")
        )
        # Give each inserted turn a unique join key to avoid skew.
        inserted_key = struct("conversation", turn, lit(b"").alias("saying"))
        repaired_turns = repaired_turns.withColumn(
            "origin", when(col("row.edit") == "I", inserted_key).otherwise(source_key)
        )
        joined_df = repaired_turns.join(source_lookup, "origin", "left")
        return joined_df.select(
            "conversation.conv_id", turn, "row.role", "row.text", "others.*"
        )

    def report(self, expected_ids: DataFrame | None = None) -> DataFrame:
        """Return one summary row per conversation, with zero counts for each `conv_id` in `expected_ids` that has no turns.

        The counts cover skipped turn numbers (`gaps`), each fault type, and `illegal` role transitions.
        `cost` and `audit` (the edits' initials) describe the repair. `repaired_sha256` is the digest of the repaired
        `role:text` lines, computed by streaming all segments of a conversation through a single task.
        """
        summaries = self._segments.select(
            *_SEGMENT_KEY,
            struct(
                *(count.alias(name) for name, count in _segment_counts().items())
            ).alias("counts"),
            array_join("edits.edit", "").alias("audit"),
            transform(
                _non_delete_edits(),
                lambda row: concat(row["role"], lit(":"), row["text"]),
            ).alias("lines"),
        )
        if expected_ids is not None:
            expected_keys = expected_ids.select(
                struct("conv_id").alias("conversation")
            ).distinct()
            summaries = summaries.unionByName(expected_keys, allowMissingColumns=True)
        columns = [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            "audit string",
            "repaired_sha256 string",
        ]
        schema = StructType(
            [
                *summaries.schema["conversation"].dataType,
                *StructType.fromDDL(", ".join(columns)),
            ]
        )
        return map_rows(
            summaries.repartition("conversation").sortWithinPartitions(*_SEGMENT_KEY),
            _summarize_conversations,
            schema,
        )

    def _plan_whole(self, df: DataFrame) -> DataFrame:
        """Compute the `moves` for single-segment conversations."""
        segments = _assemble_segments(
            df.withColumn("seen_before", lit(False)), ["conversation"], closes=lit(True)
        )
        null_mark = lit(None).cast(segments.schema["marks"].dataType.elementType)
        zero = lit(0).cast("long")
        segment_defaults = {"segment": zero, "previous": null_mark, "first_turn": zero}
        return self._with_moves(segments, lit(START), lit(0)).withColumns(
            segment_defaults
        )

    def _plan_segments(self, df: DataFrame) -> DataFrame:
        """Compute the `moves` for split conversations, plus each segment's `previous` row and first output turn number."""
        tables = self._tables

        @arrow_udf("array<int>")
        def build_vector_map(symbols: pa.Array) -> pa.Array:
            return pa.array(
                [tables.value.vectors_before(row) for row in symbols.to_pylist()],
                pa.list_(pa.int32()),
            )

        @arrow_udf("array<int>")
        def build_state_map(symbols: pa.Array, vectors: pa.Array) -> pa.Array:
            inputs = zip(symbols.to_pylist(), vectors.to_pylist(), strict=True)
            final_states = [
                [tables.value.trace(row, state, vector)[1] for state in STATES]
                for row, vector in inputs
            ]
            return pa.array(final_states, pa.list_(pa.int32()))

        segments = materialize(
            _assemble_segments(df, [*_SEGMENT_KEY, "closes"], col("closes")).drop(
                "closes"
            )
        )
        metadata = segments.select(
            *_SEGMENT_KEY, "symbols", element_at("marks", -1).alias("last")
        )
        metadata = _propagate_across_segments(
            metadata, build_vector_map("symbols"), "vector", desc("segment"), first=0
        )
        metadata = _propagate_across_segments(
            metadata,
            build_state_map("symbols", "vector"),
            "state",
            asc("segment"),
            first=START,
        )
        metadata = materialize(self._with_moves(metadata, col("state"), col("vector")))

        window = Window.partitionBy("conversation").orderBy("segment")
        num_turns = size(F.filter(flatten("moves"), lambda edit: edit["letter"] != "D"))
        boundaries = metadata.select(
            *_SEGMENT_KEY,
            lag("last").over(window).alias("previous"),
            zeroifnull(
                F.sum(num_turns).over(window.rowsBetween(Window.unboundedPreceding, -1))
            ).alias("first_turn"),
        )
        return segments.join(
            metadata.select(*_SEGMENT_KEY, "moves"), list(_SEGMENT_KEY)
        ).join(boundaries, list(_SEGMENT_KEY))

    def _with_moves(
        self, segments: DataFrame, state: Column, vector: Column
    ) -> DataFrame:
        """Add `moves`: the edits to apply at each of a segment's symbols."""
        tables = self._tables

        @arrow_udf("array<int>")
        def trace_moves(
            symbols: pa.Array, states: pa.Array, vectors: pa.Array
        ) -> pa.Array:
            inputs = zip(
                symbols.to_pylist(),
                states.to_pylist(),
                vectors.to_pylist(),
                strict=True,
            )
            return pa.array(
                [tables.value.trace(*segment)[0] for segment in inputs],
                pa.list_(pa.int32()),
            )

        move_literals = (
            array(*(struct(*map(lit, edit[:3])) for edit in move))
            for move in tables.value.moves
        )
        move_lookup = array(
            *(
                move.cast("array<struct<letter string, role string, cost long>>")
                for move in move_literals
            )
        )
        # Mark the UDF nondeterministic, or the optimizer collapses it into the upstream aggregate, where planning fails.
        traced_df = segments.withColumn(
            "moves", trace_moves.asNondeterministic()("symbols", state, vector)
        )
        return traced_df.withColumn(
            "moves", transform("moves", lambda move_id: move_lookup[move_id])
        )


def _turn_columns() -> list[Column]:
    message_cols = (
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    )
    return [
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        *message_cols,
    ]


def _message_key(role_col: str, text_col: str) -> Column:
    return text_key(concat_ws(":", length(role_col), role_col, text_col)).alias(
        "saying"
    )


def _estimate_row_bytes() -> Column:
    return (
        octet_length("text").cast("long") + octet_length("role") + _TURN_OVERHEAD_BYTES
    )


def _place() -> Column:
    role_prefix, text_prefix = (
        left(name, lit(_COMPARED_CHARACTERS)).alias(name) for name in ("role", "text")
    )
    return struct(
        "turn", role_prefix, text_prefix, xxhash64("role", "text").alias("hash")
    )


def _find_oversized_keys(
    df: DataFrame, key_cols: Sequence[str], max_bytes: int
) -> tuple[DataFrame, int]:
    """Return the keys whose rows have an estimated total size above `max_bytes`, and the number of such keys."""
    sizes = df.groupBy(*key_cols).agg(F.sum(_estimate_row_bytes()).alias("weight"))
    return materialize_with_count(
        sizes.filter(col("weight") > max_bytes).drop("weight")
    )


def _assign_segments(df: DataFrame, segment_bytes: int) -> DataFrame:
    """Add `segment`, and flag rows in the final segment (`closes`) and duplicates from earlier spans (`seen_before`).

    Boundaries are computed from span sizes and duplicates are detected by digest, so neither requires sorting text.
    """
    spanned_df = _assign_spans(df, segment_bytes)
    span_sizes = materialize(
        spanned_df.groupBy(*_SPAN_KEY).agg(F.sum(_estimate_row_bytes()).alias("weight"))
    )
    spans = with_exclusive_running_total(
        span_sizes, "before", col("weight"), order=["span"], within=["conversation"]
    )
    spans = materialize(
        spans.selectExpr(*_SPAN_KEY, f"before div {segment_bytes} AS segment")
    )
    last_segments = spans.groupBy("conversation").agg(F.max("segment").alias("last"))
    segments = materialize(lookup_join(spans, last_segments, "conversation"))

    messages = spanned_df.withColumn("saying", _message_key("role", "text"))
    join_key = JoinKey(messages, ["conversation", "saying"])
    span_ranges = messages.groupBy(*join_key.columns).agg(
        F.min("span").alias("earliest"), F.max("span").alias("latest")
    )
    duplicates = materialize(span_ranges.filter("earliest != latest").drop("latest"))
    return join_key.join(
        JoinKey(spanned_df, _SPAN_KEY).join(messages, segments), duplicates, "left"
    ).selectExpr(
        *df.columns,
        "segment",
        "segment = last AS closes",
        "coalesce(span > earliest, false) AS seen_before",
    )


def _assign_spans(df: DataFrame, segment_bytes: int) -> DataFrame:
    """Add `span`, which buckets consecutive rows into groups of at most roughly one segment in size.

    A span is a range of turn numbers. Only the rows of oversized spans are sorted, to split those spans by size.
    """
    turns_per_span = max(
        1, segment_bytes // (_SPANS_PER_SEGMENT * _TURN_OVERHEAD_BYTES)
    )
    spanned_df = materialize(
        df.withColumn(
            "span", expr(f"struct(turn div {turns_per_span} AS number, 0L AS part)")
        )
    )
    oversized_spans, num_oversized = _find_oversized_keys(
        spanned_df, _SPAN_KEY, segment_bytes
    )
    if not num_oversized:
        return spanned_df
    join_key = JoinKey(spanned_df, _SPAN_KEY)
    # The unique id lets a large group of identical rows be distributed across tasks.
    oversized_df = with_unique_id(
        join_key.join(spanned_df, oversized_spans, "semi"), "id"
    ).withColumn("place", _place())
    offsets_df = with_exclusive_running_total(
        oversized_df,
        "before",
        _estimate_row_bytes(),
        order=["place", "id"],
        within=_SPAN_KEY,
    )
    split_df = offsets_df.selectExpr(
        *df.columns, f"struct(span.number, before div {segment_bytes} AS part) AS span"
    )
    return join_key.join(spanned_df, oversized_spans, "anti").unionByName(
        materialize(split_df)
    )


def _assemble_segments(df: DataFrame, key_cols: list[str], closes: Column) -> DataFrame:
    """Aggregate by `key_cols` into one row per segment: its sorted `rows` with their faults, `marks` and `symbols`."""
    occurrence = row_number().over(
        Window.partitionBy(*key_cols, "role", "text").orderBy("turn")
    )
    last_character = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_character == "", "blank")
        .when(col("seen_before") | (col("occurrence") > 1), "duplicate")
        .when(~last_character.isin(*SENTENCE_ENDS), "truncated")
    )

    def get_turn_and_initial(row: Column) -> Column:
        return struct(
            row["turn"].alias("turn"), left(row["role"], lit(1)).alias("initial")
        )

    def encode_symbol(row: Column) -> Column:
        role_index = array_position(
            lit(list(ROLE_INITIALS)), get_turn_and_initial(row)["initial"]
        ).cast("int")
        symbol = when(row["fault"].isNull(), role_index).when(
            row["fault"] == "truncated", role_index + TRUNCATED
        )
        return symbol.otherwise(UNUSABLE)

    row = struct("turn", "role", "text", fault.alias("fault")).alias("row")
    symbols = transform("rows", encode_symbol)
    return (
        df.repartition(*key_cols)
        .withColumn("occurrence", occurrence)
        .groupBy(*key_cols)
        .agg(
            sort_array(collect_list(struct(_place(), "occurrence", row)))["row"].alias(
                "rows"
            )
        )
        .withColumn("marks", transform("rows", get_turn_and_initial))
        .withColumn(
            "symbols", when(closes, array_append(symbols, END)).otherwise(symbols)
        )
    )


def _propagate_across_segments(
    segments: DataFrame, mapping: Column, output_col: str, order: Column, first: int
) -> DataFrame:
    """Add each segment's incoming value, starting from `first` and applying each preceding `mapping` in `order`."""

    def scan_segments(rows: Iterator[dict]) -> Iterator[dict]:
        for _, conversation_rows in groupby(rows, itemgetter("conversation")):
            value = first
            for row in conversation_rows:
                yield row | {output_col: value}
                value = row["mapping"][value]

    mappings = segments.select(*_SEGMENT_KEY, mapping.alias("mapping")).repartition(
        "conversation"
    )
    schema = StructType(list(segments.select(*_SEGMENT_KEY).schema)).add(
        output_col, "integer"
    )
    incoming_values = map_rows(
        mappings.sortWithinPartitions("conversation", order), scan_segments, schema
    )
    return segments.join(materialize(incoming_values), list(_SEGMENT_KEY))


def _expand_move_edits(row: Column, move: Column) -> Column:
    """Expand a move into edit records that include the source row's fields."""

    def build_edit_record(edit: Column) -> Column:
        source_row = when(edit["letter"] != "I", row)
        return struct(
            edit["letter"].alias("edit"),
            edit["cost"].alias("cost"),
            source_row["turn"].alias("turn"),
            source_row["fault"].alias("fault"),
            source_row["role"].alias("old_role"),
            when(
                edit["letter"] != "D", coalesce(edit["role"], source_row["role"])
            ).alias("role"),
            coalesce(source_row["text"], lit("")).alias("text"),
        )

    return transform(move, build_edit_record)


def _non_delete_edits() -> Column:
    return F.filter("edits", lambda record: record["edit"] != "D")


def _segment_counts() -> dict[str, Column]:
    def sum_array(values: Column) -> Column:
        non_null_values = array_compact(values).cast("array<long>")
        return aggregate(non_null_values, lit(0).cast("long"), lambda acc, x: acc + x)

    def count_skipped_turns(previous: Column, current: Column) -> Column:
        return greatest(current["turn"] - previous["turn"] - 1, lit(0))

    def is_illegal_transition(previous: Column, current: Column) -> Column:
        return ~concat(previous["initial"], current["initial"]).isin(
            *VALID_ROLE_TRANSITIONS
        )

    previous_marks = array_prepend("marks", col("previous"))
    faults = col("rows.fault")
    return {
        "gaps": sum_array(zip_with(previous_marks, "marks", count_skipped_turns)),
        **{name: size(faults) - size(array_remove(faults, name)) for name in FAULTS},
        "illegal": sum_array(zip_with(previous_marks, "marks", is_illegal_transition)),
        "cost": sum_array(col("edits.cost")),
    }


def _summarize_conversations(parts: Iterator[dict]) -> Iterator[dict]:
    for conversation, segments in groupby(parts, itemgetter("conversation")):
        counts = Counter(dict.fromkeys(_COUNT_COLUMNS, 0))
        audit = []
        digest = hashlib.sha256()
        separator = ""
        for segment in filter(itemgetter("counts"), segments):
            counts.update(segment["counts"])
            audit.append(segment["audit"])
            for line in segment["lines"]:
                digest.update(f"{separator}{line}".encode())
                separator = "\n"
        yield {
            **conversation,
            **counts,
            "audit": "".join(audit),
            "repaired_sha256": digest.hexdigest(),
        }
