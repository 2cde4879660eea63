"""Queries that run each corpus operator on a full table from a data directory and return an auditable result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, octet_length, sha2

from tastegrid.llm.archiving import write_packages
from tastegrid.llm.classifiers import TextClassifier
from tastegrid.llm.decontamination import BenchmarkIndex
from tastegrid.llm.mixing import SourceMix, assign_cyclic_weights
from tastegrid.llm.near_duplicates import JaccardJoin
from tastegrid.llm.neighbors import VantageIndex
from tastegrid.llm.packing import pack_documents
from tastegrid.llm.quality import QUALITY_THRESHOLD, QualityModel
from tastegrid.llm.sharding import assign_shards
from tastegrid.llm.token_files import TokenStore
from tastegrid.llm.tokenizing import ID_TYPE, Encoder, tokenizer_path
from tastegrid.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from tastegrid.llm.urls import ALLOW, BLOCK, classify_urls, build_site_rules
from tastegrid.llm.web_archives import locate_records, read_records, resolve_revisits
from tastegrid.scale.scratch import materialize, create_scratch_folder
from tastegrid.sources.tables import read_input

SHARDS = 40
SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
TOKENIZER, END_ID = "word_bpe_49k.json", 2
SEQUENCE_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_COPIES = 2


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def fit_quality(spark: SparkSession, data_dir: str) -> QualityModel:
    return QualityModel.fit(
        read_input(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "quality"),
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return ToxicityModel.fit(
        read_input(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "toxic"),
    )


def training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents and return each piece's position, token IDs and checksum."""
    pieces = pack_documents(
        documents, _build_encoder(documents.sparkSession), SEQUENCE_TOKENS
    )
    checksum = col("checksum").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards, balanced by row count and stratified by source."""
    text = coalesce("text", lit(""))
    stat_columns = (octet_length(text).cast("long") + 16).alias("size"), crc32(
        text
    ).alias("text_crc32")
    doc_stats = materialize(
        read_input(spark, data_dir, "documents").select(
            "doc_id", "source", *stat_columns
        )
    )
    return assign_shards(doc_stats, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    return _score_documents(
        spark, data_dir, fit_quality(spark, data_dir), QUALITY_THRESHOLD
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using site rules, falling back to rules learned from their verdicts."""
    classified = classify_urls(
        read_input(spark, data_dir, "pages"), build_site_rules(spark, SITE_RULES)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "learnt_rule", "confidence"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's offset, token count and checksum."""
    store = TokenStore.write(
        read_input(spark, data_dir, "documents"),
        _build_encoder(spark),
        create_scratch_folder(spark),
    )
    return store.documents().selectExpr(
        "doc_id",
        "start",
        f"length(ids) div {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest ID in its connected component of near-duplicates."""
    return JaccardJoin(read_input(spark, data_dir, "documents")).components()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 4,096-token sequences."""
    return training_pieces(read_input(spark, data_dir, "documents")).drop("ids")


def kernel_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    return _score_documents(
        spark, data_dir, fit_toxicity(spark, data_dir), TOXICITY_THRESHOLD
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and its containment score."""
    return BenchmarkIndex(read_input(spark, data_dir, "benchmark")).matches(
        read_input(spark, data_dir, "documents")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbors of each one whose ID is divisible by 100."""
    embeddings = read_input(spark, data_dir, "embeddings")
    neighbors = VantageIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )
    return neighbors.withColumnRenamed("distance", "score")


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to ZIP-packaged archives and read back each record with its resolved payload size and digest."""
    packages = write_packages(
        read_input(spark, data_dir, "pages"), create_scratch_folder(spark)
    )
    stat_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = (
        read_records(locate_records(packages))
        .withColumns(stat_columns)
        .drop("payload", "url")
    )
    return resolve_revisits(records, list(stat_columns)).select(
        "page_id", *stat_columns, "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts per document for a weighted mix of 150% of the corpus, with up to two copies each."""
    documents = read_input(spark, data_dir, "documents")
    plan = SourceMix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        MIX_SCALE,
        MAX_COPIES,
    ).plan()
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def _build_encoder(spark: SparkSession) -> Encoder:
    return Encoder(spark, tokenizer_path(TOKENIZER), END_ID)


def _read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return (
        read_input(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(column).alias("label"))
    )


def _score_documents(
    spark: SparkSession, data_dir: str, model: TextClassifier, threshold: float
) -> DataFrame:
    classified = model.classify(
        read_input(spark, data_dir, "documents").select("doc_id", "text"), threshold
    )
    return classified.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
