import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tastegrid.llm import queries, tokenizing
from tastegrid.llm.addressable_codes import AddressableCode, find_optimal_widths, encode
from tastegrid.llm.token_files import TokenStore
from tastegrid.llm.tokenizing import ID_TYPE, Encoder, tokenizer_path
from tests.building import table
from tests.comparing import rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    reference_token_ids,
    prose,
)


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        max_size=40,
    ),
    st.integers(1, 60),
)
def test_addressable_code_round_trips_by_index_and_range(numbers, repeats):
    values = np.array(numbers * repeats, np.uint32)
    words = encode(values)
    code = AddressableCode(lambda start, stop: words[start:stop])
    for start, stop in ((0, len(values)), (len(values) // 3, len(values) // 2)):
        assert code.between(start, stop).tolist() == values[start:stop].tolist()
    assert [code[position] for position in range(0, len(values), 37)] == values[
        ::37
    ].tolist()


def test_encoding_is_compact_and_random_access_reads_few_words():
    values = np.minimum(np.random.default_rng(7).zipf(1.3, 200_000), 50_000).astype(
        np.uint32
    )
    words, read_sizes = encode(values), []
    assert len(find_optimal_widths(values)) > 2 and words.nbytes < 1.1 * len(values)

    def read_words(start, stop):
        read_sizes.append(stop - start)
        return words[start:stop]

    code = AddressableCode(read_words)
    position = int(np.flatnonzero(values == 50_000)[-1])
    read_sizes.clear()
    assert code[position] == 50_000 and sum(read_sizes) <= 10 * len(
        find_optimal_widths(values)
    )
    with pytest.raises(IndexError):
        code[len(values)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_under_cache_eviction(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2_000)
    encoder = Encoder(spark, tokenizer_path(name), queries.END_ID)
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    for batch in (texts, [""], texts[::-1]):
        sequences = (
            seq
            for _, ids, offsets in encoder.encode(pa.array(batch))
            for seq in np.split(ids, offsets[1:-1])
        )
        assert [seq.tolist() for seq in sequences] == reference_token_ids(batch, name)


@pytest.mark.parametrize("change", ["phrase", "normalizer"])
def test_unrecognized_tokenizer_receives_unsplit_text(spark, tmp_path, change):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    texts = ["We love new york, and new things"]
    if change == "phrase":
        tokenizer.add_tokens(["new york"])
    else:
        tokenizer.normalizer = normalizers.Sequence(
            [normalizers.Lowercase(), normalizers.Replace("new york", "nyc")]
        )
    tokenizer.save(path := f"{tmp_path}/changed.json")
    (encoded,) = Encoder(spark, path, queries.END_ID).encode(pa.array(texts))
    assert (
        [encoded.ids.tolist()]
        == reference_token_ids(texts, path)
        != reference_token_ids(texts)
    )


def test_token_store_round_trips_edge_cases_and_supports_random_access(
    spark, encoder, fixed_partitions, tmp_path
):
    rng = np.random.default_rng(8)
    store_dir = f"{tmp_path}/token store"
    corpus = [
        *EDGE_CASE_DOCUMENTS,
        *((int(doc_id), prose(rng, 50)) for doc_id in rng.permutation(40)),
    ]
    TokenStore.write(documents(spark, corpus), encoder, store_dir, tokens_per_file=500)
    (tmp_path / "token store" / "left-by-a-lost-task.tokens").write_bytes(b"half")

    store = TokenStore.open(spark, store_dir)
    starts, doc_ids, packed_ids = zip(
        *rows(store.documents(), "start", "doc_id", "ids"), strict=True
    )
    ids = [np.frombuffer(buffer, ID_TYPE).tolist() for buffer in packed_ids]
    expected = sort_rows(
        zip(
            [row[0] for row in corpus],
            reference_token_ids([row[1] for row in corpus]),
            strict=True,
        )
    )
    assert (
        store.manifest.count() > 1
        and sort_rows(zip(doc_ids, ids, strict=True)) == expected
    )
    assert list(doc_ids) == [row[0] for row in expected] and list(starts) == [
        0,
        *accumulate(map(len, ids[:-1])),
    ]

    tokens = list(chain(*ids))
    valid_positions = sorted({*starts, *range(0, len(tokens), 997), len(tokens) - 1})
    positions_df = table(
        spark, "position long", zip([*valid_positions, 0, None, -1, len(tokens)])
    )
    assert rows(store.tokens_at(positions_df)) == [
        (position, tokens[position]) for position in valid_positions
    ]
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, corpus), encoder, store_dir)


def test_empty_input_creates_empty_store(spark, encoder, tmp_path):
    assert (
        TokenStore.write(documents(spark, []), encoder, str(tmp_path))
        .documents()
        .isEmpty()
    )


def test_sample_documents_round_trip_through_token_files(spark, tiny_dir):
    ids = reference_token_ids(
        run_sql("FROM documents ORDER BY doc_id", tiny_dir)["text"].to_pylist()
    )
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, next(starts), len(seq), zlib.crc32(np.array(seq, ID_TYPE)))
        for doc_id, seq in enumerate(ids)
    ]
    assert rows(queries.token_file_round_trip(spark, tiny_dir)) == expected
