import zlib
from collections import Counter
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm import queries
from tastegrid.llm.bin_slack import plan_windows, solve_subset_sum
from tastegrid.llm.packing import assemble_sequences, pack_documents
from tastegrid.llm.tokenizing import ID_TYPE
from tastegrid.scale.scratch import materialize
from tests.comparing import rows, to_pandas
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    reference_token_ids,
    prose,
)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_matches_brute_force(histogram, capacity):
    sums = (
        np.dot(counts, list(histogram))
        for counts in product(*(range(count + 1) for count in histogram.values()))
    )
    subset = solve_subset_sum(histogram.items(), capacity)
    assert subset <= Counter(histogram) and sum(subset.elements()) == max(
        total for total in sums if total <= capacity
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(0, 10**12)))
def test_plan_uses_each_piece_once_regardless_of_count(histogram):
    used = Counter()
    for pieces, num_windows in plan_windows(histogram, 50):
        assert num_windows > 0 and sum(pieces.elements()) <= 50
        used.update({length: count * num_windows for length, count in pieces.items()})
    assert used == Counter(histogram)


def test_plan_finds_exact_fit_missed_by_greedy_longest_first():
    assert plan_windows({5: 1, 4: 2, 3: 1, 2: 2}, 10) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


def test_packs_each_token_once_with_little_padding_including_edge_cases(
    spark, encoder, fixed_partitions
):
    rng, capacity = np.random.default_rng(9), 256
    corpus = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, prose(rng, rng.integers(1, 150))) for doc_id in range(200)),
    ]
    corpus += [(doc_id, "one text that many share") for doc_id in range(200, 300)]
    pieces_df = materialize(pack_documents(documents(spark, corpus), encoder, capacity))
    sequences = rows(assemble_sequences(pieces_df, capacity, pad_id=7))
    windows = [np.frombuffer(ids, ID_TYPE) for _, ids, _ in sequences]
    assert [row[0] for row in sequences] == list(range(len(sequences)))

    actual, token_counts = [], Counter()
    for piece in pieces_df.sort("sequence_id", "offset").collect():
        ids = windows[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert piece.offset == token_counts[
            piece.sequence_id
        ] and piece.checksum == zlib.crc32(ids)
        token_counts[piece.sequence_id] += piece.length
        actual.append((piece.doc_id, piece.doc_tokens, piece.start, ids.tolist()))
    expected = [
        (doc_id, len(ids), start, ids[start : start + capacity])
        for (doc_id, _), ids in zip(
            corpus, reference_token_ids([text for _, text in corpus]), strict=True
        )
        for start in range(0, len(ids), capacity)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert all(
        len(window) == capacity and (window[token_counts[n] :] == 7).all()
        for n, window in enumerate(windows)
    )
    assert token_counts.total() > 0.99 * capacity * len(sequences)


def test_empty_input_returns_no_pieces(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).isEmpty()


def test_sample_documents_need_little_padding(spark, tiny_dir):
    pieces_pdf = to_pandas(queries.packed_pieces(spark, tiny_dir))
    token_counts = pieces_pdf.groupby("sequence_id").length.sum()
    assert (
        pieces_pdf.groupby("doc_id").length.transform("sum") == pieces_pdf.doc_tokens
    ).all()
    assert (
        token_counts.max() <= 4096
        and len(token_counts) <= token_counts.sum() // 4096 + 2
    )
