"""End-to-end pipeline tests on a synthetic corpus with each type of defect injected."""

from collections import defaultdict
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tastegrid.llm.queries import fit_quality, fit_toxicity
from tastegrid.llm.tokenizing import ID_TYPE
from tastegrid.scale.scratch import materialize
from tastegrid.sources.tables import input_path, read_input, read_table
from tests.building import table
from tests.comparing import rows
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_DOCUMENTS,
    documents,
    edited,
    sort_rows,
    junk,
    reference_token_ids,
    prose,
    insert_words,
)

CLEAN_COUNT = 120


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = np.random.default_rng(15)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    clean = [prose(rng, 150) for _ in range(CLEAN_COUNT)]
    benchmark_text = prose(rng, 30)
    labelled = [
        *((text, 1, 0) for text in clean),
        *((junk(rng, 150), 0, 0) for _ in range(40)),
        *(
            (insert_words(rng, prose(rng, 150), [insult] * 2), 1, 1)
            for insult in INSULTS * 12
        ),
        *(
            (text, None, None)
            for text in (
                clean[0],
                edited(rng, clean[1], 1),
                f"{prose(rng, 150)} {benchmark_text}",
            )
        ),
    ]
    labels = [(doc_id, *row[1:]) for doc_id, row in enumerate(labelled)]
    tables = {
        "documents": documents(
            spark, [*enumerate(row[0] for row in labelled), *EDGE_CASE_DOCUMENTS]
        ),
        "labels": table(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": table(spark, "item_id long, text string", [(0, benchmark_text)]),
    }
    for name, df in tables.items():
        df.write.parquet(input_path(data_dir, name))
    return data_dir


def test_output_sequences_include_clean_documents_and_exclude_injected_defects(
    spark, corpus_dir, tmp_path
):
    original_conf = spark.conf.getAll
    corpus_pipeline.main([corpus_dir, str(tmp_path)])
    assert spark.conf.getAll == original_conf

    sequences_df, pieces_df = (
        read_table(spark, f"{tmp_path}/{name}") for name in ("sequences", "pieces")
    )
    sequences = {
        sequence_id: np.frombuffer(ids, ID_TYPE)
        for sequence_id, ids, _ in rows(sequences_df)
    }
    assert set(map(len, sequences.values())) == {4096}
    rebuilt = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        rebuilt[piece.doc_id, piece.doc_tokens] += sequences[piece.sequence_id][
            piece.offset :
        ][: piece.length].tolist()

    # An edge-case row is kept if its text alone passes both classifiers. 9005 has the same words as 9004.
    quality = fit_quality(spark, corpus_dir)
    toxicity = fit_toxicity(spark, corpus_dir)
    texts = pa.array([text or "" for _, text in EDGE_CASE_DOCUMENTS])
    edge_cases = set(
        compress(
            EDGE_CASE_DOCUMENTS,
            (quality.scores(texts) >= 0.3) & (toxicity.scores(texts) < 0.5),
        )
    )
    edge_cases = {
        row
        for row in edge_cases
        if row[0] != 9005 or (9004, "Two words") not in edge_cases
    }
    assert {9001, 9002, -5} <= {doc_id for doc_id, _ in edge_cases}

    clean_df = read_input(spark, corpus_dir, "documents").filter(
        f"doc_id BETWEEN 0 AND {CLEAN_COUNT - 1}"
    )
    doc_ids, texts = zip(*rows(clean_df, "doc_id", "text"), *edge_cases, strict=True)
    expected = zip(doc_ids, reference_token_ids(texts), strict=True)
    assert sort_rows(
        (doc_id, ids) for (doc_id, _), ids in rebuilt.items()
    ) == sort_rows(expected)


def test_empty_input_preserves_schema_between_stages(spark, corpus_dir):
    docs_df = empty_df = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == empty_df.dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
    assert docs_df.isEmpty()
