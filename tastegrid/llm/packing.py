"""Pack documents into training sequences with little padding and no unnecessary splits.

Only documents longer than a sequence are split, into full-length pieces and a remainder. `bin_slack` builds a
packing plan from the histogram of piece lengths, and each piece is assigned to a slot in the plan by its rank
among pieces of the same length.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    rpad,
    struct,
)

from tastegrid.llm.bin_slack import PackingPattern, plan_windows
from tastegrid.llm.tokenizing import ID_TYPE, Encoder, sanitize_text
from tastegrid.llm.words import to_binary_array, run_positions
from tastegrid.scale.ranking import with_unique_id
from tastegrid.scale.running import with_exclusive_running_total

_PLACEMENT_COLUMNS = (
    "place_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    documents: DataFrame, encoder: Encoder, capacity: int = 4096
) -> DataFrame:
    """Tokenize `text` and assign each document piece to a sequence of at most `capacity` tokens.

    Returns one row per piece: `doc_id`; `start`, `length` and `doc_tokens`, which locate the piece in its document;
    `ids` as little-endian 32-bit integers and their `checksum` (CRC-32); `sequence_id`, consecutive from 0; and the
    `offset` in the sequence. Sequences with longer pieces come first, so shuffle them before training.

    Null or empty text yields one piece containing only the end token. Rows with null or duplicate IDs are packed
    normally, and pieces of equal length are assigned in order of `doc_id` and `start`. Other columns are
    ignored, and empty input produces empty output.
    """
    pieces = with_unique_id(
        _encode_and_split(documents, encoder, capacity).withColumn(
            "checksum", crc32("ids")
        ),
        "piece",
    )
    # Safe to collect: the histogram has at most `capacity` rows, and the plan has a few rows per length.
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = documents.sparkSession.createDataFrame(
        _build_placement_table(plan_windows(histogram, capacity))
    )

    sort_columns = ["doc_id", "start", "checksum", "piece"]
    ranked = with_exclusive_running_total(
        pieces.select("length", *sort_columns),
        "rank",
        lit(1),
        sort_columns,
        within=["length"],
    )
    assigned = ranked.join(
        broadcast(plan),
        expr("length = place_length AND rank >= first_rank AND rank < end_rank"),
    )
    placements = assigned.selectExpr(
        "piece",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return pieces.join(placements, "piece").drop("piece")


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return each `sequence_id` with its `ids` padded to `capacity` and its piece `lengths` for the attention mask."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        capacity * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _encode_and_split(
    documents: DataFrame, encoder: Encoder, capacity: int
) -> DataFrame:
    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, ids, doc_offsets in encoder.encode(batch["text"]):
                doc_tokens = np.diff(doc_offsets)
                piece_counts = -(-doc_tokens // capacity)
                doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
                starts = capacity * run_positions(
                    np.zeros_like(piece_counts), piece_counts
                )
                piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "start": starts,
                        "length": np.diff(piece_offsets),
                        "doc_tokens": doc_tokens[doc_indices],
                        "ids": to_binary_array(ids, piece_offsets).cast(pa.binary()),
                    }
                )

    texts = documents.select(col("doc_id").cast("long"), sanitize_text("text"))
    return texts.mapInArrow(
        split_documents,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _build_placement_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Build one row per pattern and piece length, with its rank range and first sequence and offset."""
    rows, next_rank, sequence_id = [], {}, 0
    for piece_counts, num_sequences in patterns:
        offset = 0
        for length, count in sorted(piece_counts.items(), reverse=True):
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + count * num_sequences
            rows.append(
                (length, first_rank, next_rank[length], count, sequence_id, offset)
            )
            offset += count * length
        sequence_id += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )
