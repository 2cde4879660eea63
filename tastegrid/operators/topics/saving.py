"""Save and load topic models, including everything needed for inference on new sentences.

A model directory contains the `vocabulary` and `topic_terms` tables, plus a human-readable `top_terms` table.
The `description` manifest is written last. It stores the settings and pins the matching table versions,
so an interrupted save leaves the previous model active.
"""

import posixpath
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastegrid.functions.aspects import AspectMapping
from tastegrid.operators.topics.lda import LdaModel
from tastegrid.operators.topics.model import TopicModel, topic_matrix
from tastegrid.operators.topics.naming import aspects_from_seed_words, seed_shares
from tastegrid.operators.topics.nmf import NmfModel, Penalty
from tastegrid.operators.topics.reports import top_terms
from tastegrid.operators.topics.vocabulary import Vocabulary
from tastegrid.sources import tables


class SavedModel(NamedTuple):
    model: TopicModel
    mapping: AspectMapping


def save_model(
    model: TopicModel, path: str, mapping: AspectMapping | None = None
) -> DataFrame:
    """Save the model and its aspect mapping (derived from seed words by default), and return `topic_terms`."""
    spark = model.vocabulary.table.sparkSession
    mapping = mapping or aspects_from_seed_words(model)
    model_tables = {
        "vocabulary": model.vocabulary.table,
        "topic_terms": model.topic_terms(),
    }
    versions = {
        name: tables.write_version(df, f"{path}/{name}")
        for name, df in model_tables.items()
    }
    topic_terms = versions["topic_terms"].read(spark)
    tables.write_version(top_terms(topic_terms, model.vocabulary), f"{path}/top_terms")
    metadata = {
        **(
            {"kind": "nmf", "penalty": asdict(model.penalty)}
            if isinstance(model, NmfModel)
            else {"kind": "lda"}
        ),
        "weighting": model.weighting,
        "sentence_count": model.vocabulary.sentence_count,
        "aspects": list(mapping.by_topic.items()),
        "other_topics": mapping.otherwise,
        "seed_shares": seed_shares(model),
        "versions": {
            name: posixpath.basename(version.path) for name, version in versions.items()
        },
    }
    manifest = tables.Version(
        tables.next_version_path(spark, f"{path}/description"), StructType(), {}
    )
    tables.publish(spark, manifest, metadata)
    return topic_terms


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load the latest fully saved model from `path`."""
    manifest = tables.get_latest_version(spark, f"{path}/description")
    if manifest is None:
        raise FileNotFoundError(f"{path} holds no complete topic model")
    metadata = manifest.notes
    versions = {
        name: tables.load_version(spark, f"{path}/{name}/{number}")
        for name, number in metadata["versions"].items()
    }
    if missing := [name for name, version in versions.items() if version is None]:
        raise FileNotFoundError(
            f"the topic model in {path} is incomplete: it lacks {missing}"
        )

    vocabulary = Vocabulary(
        versions["vocabulary"].read(spark), metadata["sentence_count"]
    )
    args = (
        vocabulary,
        metadata["weighting"],
        *topic_matrix(versions["topic_terms"].read(spark), vocabulary),
    )
    model = (
        NmfModel(*args, Penalty(**metadata["penalty"]))
        if metadata["kind"] == "nmf"
        else LdaModel(*args)
    )
    return SavedModel(
        model, AspectMapping(dict(metadata["aspects"]), metadata["other_topics"])
    )
