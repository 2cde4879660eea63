"""Pipeline that converts raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT

The stages run in order: quality filtering, toxicity filtering, near-deduplication, benchmark decontamination
and sequence packing. Each stage takes the session, the previous stage's output and the data directory. In that
directory, `documents` and `labels` are the classifiers' training data and `benchmark` holds the benchmark items.

The four filters preserve the input schema, regardless of column names. They evaluate each row on its full text,
without truncation, and treat null as an empty string. Empty input produces empty output at every stage.
"""

import argparse
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tastegrid.llm import queries
from tastegrid.llm.decontamination import BenchmarkIndex
from tastegrid.llm.frames import with_default_configs
from tastegrid.llm.near_duplicates import JaccardJoin
from tastegrid.llm.packing import assemble_sequences
from tastegrid.scale.scratch import materialize_with_cleanup, release, scratch_scope
from tastegrid.session import build_session
from tastegrid.sources.tables import read_input, write_table

_ARROW_BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}


def _with_small_arrow_batches(docs: DataFrame) -> DataFrame:
    """Default to small Arrow batches and release unused Arrow memory left over from model training.

    All stages run in one application, whose processes retain the peak memory of the most demanding stage.
    A batch size already configured on the session takes precedence.
    """
    pa.default_memory_pool().release_unused()
    return with_default_configs(docs, _ARROW_BATCH_DEFAULTS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that meet the quality threshold, including duplicates. Empty text scores the positive class prior."""
    return queries.fit_quality(spark, sf_dir).keep_good(_with_small_arrow_batches(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that meet the toxicity threshold, including duplicates. Empty text counts as non-toxic."""
    return queries.fit_toxicity(spark, sf_dir).drop_toxic(
        _with_small_arrow_batches(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the smallest id, nulls last. Blank texts are never clustered."""
    return JaccardJoin(_with_small_arrow_batches(docs)).one_of_each_class()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item anywhere, including duplicates. Texts without words are kept."""
    return BenchmarkIndex(read_input(spark, sf_dir, "benchmark")).drop_contaminated(
        docs
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks with token `ids` and a sequence position. Empty text yields only the EOS token."""
    return queries.training_pieces(_with_small_arrow_batches(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        result_df = materialize_with_cleanup(stage, spark, docs, sf_dir)
        if stage_index:
            release(docs)
        docs = result_df
    return docs


@scratch_scope()
def write_training_data(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write two tables under `output`: the padded `sequences`, and `pieces`, each document's positions in them."""
    pieces_df = run(spark, data_dir)
    write_table(pieces_df.drop("ids"), f"{output}/pieces")
    return write_table(
        assemble_sequences(pieces_df, queries.SEQUENCE_TOKENS), f"{output}/sequences"
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=write_training_data.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as <name>.parquet"
    )
    parser.add_argument("output", help="folder for the stored tables")
    args = parser.parse_args(argv)
    write_training_data(build_session(), args.data_dir, args.output)


if __name__ == "__main__":
    main()
