"""Storage for a corpus as a single sequence of token ids, in files that allow random access to any token.

A file consists of little-endian 64-bit words: a signature; the document count; the count of documents with a
null id, which come first; the document ids; their token offsets; and the tokens as a directly addressable
code. The folder's manifest lists each file and its start offset in the corpus.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tastegrid.llm import storage
from tastegrid.llm.addressable_codes import WORD, AddressableCode, encode
from tastegrid.llm.frames import get_shuffle_partitions
from tastegrid.llm.tokenizing import Encoder, sanitize_text
from tastegrid.llm.words import to_binary_array, lengths_to_offsets, slices_by_size
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.running import with_exclusive_running_total
from tastegrid.scale.scratch import materialize

_SIGNATURE = int.from_bytes(b"TOKDAC01", "little")
_HEADER_WORDS = 3
_TOKENS_PER_READ = 2**19

# Positions are matched to files through buckets of this many tokens, turning a range join into an equi-join.
_BUCKET_TOKENS = 2**22


class TokenFile:
    """A reader for one token file. `tokens[i]` and `tokens.between(i, j)` fetch only the bytes that they need."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        signature, self._count, self._without_id = self._words(
            0, _HEADER_WORDS
        ).tolist()
        if signature != _SIGNATURE:
            raise ValueError("not a token file")
        code_offset = _HEADER_WORDS + 2 * self._count + 1
        self.tokens = AddressableCode(
            lambda start, stop: self._words(code_offset + start, code_offset + stop)
        )

    @classmethod
    @contextmanager
    def open(cls, uri: str) -> Iterator["TokenFile"]:
        with storage.open_random_access(uri) as source:
            yield cls(source)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        table = self._words(_HEADER_WORDS, _HEADER_WORDS + 2 * self._count + 1).view(
            "<i8"
        )
        return (
            pa.array(
                table[: self._count], mask=np.arange(self._count) < self._without_id
            ),
            table[self._count :],
        )

    def _words(self, start: int, stop: int) -> np.ndarray:
        content = self._source.read_at(
            (stop - start) * WORD.itemsize, start * WORD.itemsize
        )
        return np.frombuffer(content, WORD, stop - start)


@dataclass(frozen=True)
class TokenStore:
    """A folder of token files. `manifest` lists each file's `name`, `start` offset and number of `tokens`."""

    uri: str
    manifest: DataFrame

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        encoder: Encoder,
        folder: str,
        tokens_per_file: int = 2**22,
    ) -> "TokenStore":
        """Tokenize `text` and write the token ids in ascending `doc_id` order. Other columns are ignored.

        A null or empty text is encoded as just the end token. Null ids sort first, and rows with the same id
        are all written, ordered by text hash. A document is never split across files, so a file may exceed
        `tokens_per_file` by up to one batch. Empty input produces no token files.
        """
        uri = storage.create_output_folder(documents.sparkSession, folder)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file_index, encoded_batches in enumerate(
                _iter_encoded_groups(batches, encoder, tokens_per_file)
            ):
                name = storage.generate_unique_name(".tokens")
                entry = {
                    "part": TaskContext.get().partitionId(),
                    "number": file_index,
                    "name": name,
                }
                yield pa.RecordBatch.from_pylist(
                    [entry | {"tokens": _write_file(f"{uri}/{name}", encoded_batches)}]
                )

        written_files = materialize(
            documents.select(col("doc_id").cast("long"), "text")
            .repartitionByRange("doc_id", xxhash64("text"))
            .sortWithinPartitions("doc_id", xxhash64("text"))
            .select("doc_id", sanitize_text("text"))
            .mapInArrow(write_files, "part long, number long, name string, tokens long")
        )
        manifest = with_exclusive_running_total(
            written_files, "start", col("tokens"), order=["part", "number"]
        )
        manifest.select("name", "start", "tokens").write.parquet(
            storage.manifest_path(folder)
        )
        return cls.open(documents.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        return cls(
            storage.qualify_path(spark, folder),
            spark.read.parquet(storage.manifest_path(folder)),
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset in the corpus and `ids` as little-endian 32-bit integers."""
        uri = self.uri

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with TokenFile.open(f"{uri}/{entry['name']}") as file:
                    doc_ids, all_offsets = file.documents()
                    for chunk in slices_by_size(np.diff(all_offsets), _TOKENS_PER_READ):
                        offsets = all_offsets[chunk.start : chunk.stop + 1]
                        ids = to_binary_array(
                            file.tokens.between(offsets[0], offsets[-1]),
                            offsets - offsets[0],
                        )
                        starts = entry["start"] + offsets[:-1]
                        yield pa.record_batch(
                            {
                                "doc_id": doc_ids[chunk],
                                "start": starts,
                                "ids": ids.cast(pa.binary()),
                            }
                        )

        repartitioned = self.manifest.repartition(
            get_shuffle_partitions(self.manifest), "start"
        )
        return repartitioned.mapInArrow(
            read_files, "doc_id long, start long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token` at each distinct corpus `position`. Null and out-of-range positions are dropped."""
        uri = self.uri

        def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tokens = []
                for name, requested in groupby(
                    batch.to_pylist(), lambda row: row["name"]
                ):
                    with TokenFile.open(f"{uri}/{name}") as file:
                        tokens += [
                            file.tokens[row["position"] - row["start"]]
                            for row in requested
                        ]
                yield pa.record_batch(
                    {
                        "position": batch["position"],
                        "token": pa.array(tokens, pa.int64()),
                    }
                )

        file_buckets = f"explode(sequence(start div {_BUCKET_TOKENS}, (start + tokens - 1) div {_BUCKET_TOKENS})) AS bucket"
        requested = positions.selectExpr(
            "bigint(position) AS position", f"position div {_BUCKET_TOKENS} AS bucket"
        )
        return (
            lookup_join(
                requested,
                materialize(self.manifest.selectExpr("*", file_buckets)),
                "bucket",
            )
            .filter("position >= start AND position < start + tokens")
            .select("name", "start", "position")
            .distinct()
            .sort("position")
            .mapInArrow(fetch_tokens, "position long, token long")
        )


class _EncodedBatch(NamedTuple):
    """A batch of consecutive tokenized documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def _iter_encoded_groups(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, min_tokens: int
) -> Iterator[list[_EncodedBatch]]:
    """Yield encoded documents in groups of at least `min_tokens` tokens. The last group may be smaller."""
    group: list[_EncodedBatch] = []
    for batch in batches:
        for rows, ids, offsets in encoder.encode(batch["text"]):
            group.append(_EncodedBatch(batch["doc_id"][rows], np.diff(offsets), ids))
            if sum(len(encoded.ids) for encoded in group) >= min_tokens:
                yield group
                group = []
    if group:
        yield group


def _write_file(uri: str, batches: list[_EncodedBatch]) -> int:
    """Write one token file and return its token count."""
    doc_ids = pa.concat_arrays([batch.doc_ids for batch in batches])
    offsets = lengths_to_offsets(np.concatenate([batch.lengths for batch in batches]))
    with storage.create(uri) as file:
        file.write(np.array([_SIGNATURE, len(doc_ids), doc_ids.null_count], WORD))
        file.write(
            np.concatenate([doc_ids.fill_null(0).to_numpy(), offsets]).astype("<i8")
        )
        file.write(encode(np.concatenate([batch.ids for batch in batches])))
    return int(offsets[-1])
