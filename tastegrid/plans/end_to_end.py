"""End-to-end pipeline from raw businesses and reviews to recommendations, in five resumable stages.

Each stage writes a table that the next stage reads. A stage is skipped if its table is complete and was
built from the same inputs and settings, so rerunning after an interruption, or with another cuisine,
recomputes only the affected stages. The selected reviews and the sentences are updated incrementally
if only their upstream stage or the run's updates have changed.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastegrid.functions.aspects import STORED_TOPIC_ASPECTS, AspectMapping
from tastegrid.operators.listings import upsert_listings
from tastegrid.operators.places.density import MIN_POINTS, RADIUS
from tastegrid.operators.places.restaurants import (
    locate_restaurants,
    filter_restaurants,
)
from tastegrid.operators.scoring.satisfaction import LIST_LENGTH
from tastegrid.operators.topics.fitting import ModelSpec
from tastegrid.operators.topics.nmf import Penalty
from tastegrid.operators.topics.vocabulary import VocabularyLimits, with_terms
from tastegrid.plans.mining import draft_rescored, draft_scored, mine_reviews
from tastegrid.plans.recommendation import draft_lists, top_lists
from tastegrid.plans.selection import (
    DEFAULT_CUISINE,
    DEFAULT_LOCATION,
    revise_market,
    select_market,
)
from tastegrid.plans.topics import with_fitted_topics, with_stored_topics
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.scratch import materialize, scratch_scope
from tastegrid.sources import schemas
from tastegrid.sources.merging import find_changed_keys, read_version_diff
from tastegrid.sources.tables import (
    DraftWriter,
    VersionMetadata,
    Version,
    identity,
    input_path,
    get_latest_version,
    next_version_path,
    publish,
    read_table,
    load_version,
    write_draft,
)

STAGES = ["restaurants", "reviews", "sentences", "aspects", "recommendations"]

# Besides the stage tables, a run stores its input paths and settings, and the updates applied on top of the inputs.
_RECORD = "run"
LISTINGS = "updates/listings"
REVIEW_CHANGES = "updates/review_changes"

_STAGE_COLUMNS = {
    "restaurants": schemas.RESTAURANT_COLUMNS,
    "reviews": schemas.REVIEW_COLUMNS,
    "sentences": [
        *schemas.NOUN_SENTENCE_COLUMNS,
        "user_id",
        "business_id",
        "score",
        "terms",
    ],
    "aspects": [*schemas.SCORED_SENTENCE_COLUMNS, "aspect"],
    "recommendations": schemas.RECOMMENDATION_COLUMNS,
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunInputs:
    """Paths of the input tables. Without `topic_terms`, new topics are fitted to the selected reviews."""

    businesses: str
    gazetteer: str
    reviews: str
    lexicon: str
    stop_words: str
    topic_terms: str | None = None

    @classmethod
    def in_folder(cls, data_dir: str, refit_topics: bool = False) -> "RunInputs":
        """Resolve the input table paths under `data_dir`, omitting `topic_terms` if `refit_topics` is set."""
        table_names = ["businesses", "gazetteer", "reviews", "lexicon", "stop_words"]
        topic_terms = None if refit_topics else input_path(data_dir, "topic_terms")
        return cls(*(input_path(data_dir, name) for name in table_names), topic_terms)


@dataclass(frozen=True)
class RunSettings:
    """Pipeline settings. `mapping` applies to stored topics, `model` to fitted topics, and `model.penalty` to both."""

    cuisine: str = DEFAULT_CUISINE
    location: str = DEFAULT_LOCATION
    radius: float = RADIUS
    min_points: int = MIN_POINTS
    limits: VocabularyLimits = VocabularyLimits()
    mapping: AspectMapping = STORED_TOPIC_ASPECTS
    model: ModelSpec = ModelSpec()
    list_length: int = LIST_LENGTH

    @classmethod
    def from_json(cls, values: dict[str, Any]) -> "RunSettings":
        mapping = values["mapping"]
        model = values["model"]
        by_topic = {int(topic): aspect for topic, aspect in mapping["by_topic"].items()}
        nested_settings = {
            "limits": VocabularyLimits(**values["limits"]),
            "mapping": AspectMapping(by_topic, mapping["otherwise"]),
            "model": ModelSpec(**model | {"penalty": Penalty(**model["penalty"])}),
        }
        return cls(**values | nested_settings)


@dataclass(frozen=True)
class Table:
    """A stage input. `identity` changes whenever its content does. `path` points to its stored version, if any."""

    rows: DataFrame
    identity: str
    path: str | None


@dataclass(frozen=True)
class Stage(Table):
    """A stage's output table. `reused` is true if it was already up to date."""

    name: str
    reused: bool


def run_end_to_end(
    spark: SparkSession,
    inputs: RunInputs,
    output: str,
    settings: RunSettings = RunSettings(),
    last_stage: str = STAGES[-1],
) -> list[Stage]:
    """Update the stage tables under `output`, up to and including `last_stage`."""
    if last_stage not in STAGES:
        raise ValueError(f"unknown stage {last_stage!r}; choose from {STAGES}")
    stages = _run_stages(spark, inputs, output, settings)
    return [next(stages) for _ in range(STAGES.index(last_stage) + 1)]


def recorded_run(spark: SparkSession, output: str) -> tuple[RunInputs, RunSettings]:
    """Load the inputs and settings that the run under `output` was last started with."""
    run_record = get_latest_version(spark, f"{output}/{_RECORD}")
    if run_record is None:
        raise FileNotFoundError(f"{output} holds no run")
    return RunInputs(**run_record.notes["inputs"]), RunSettings.from_json(
        run_record.notes["settings"]
    )


def describe_stages(stages: Sequence[Stage]) -> DataFrame:
    """Return one row per stage with its number, name, `reused` flag and row count."""
    summaries = [
        stage.rows.selectExpr(
            f"{number} AS stage_no",
            f"'{stage.name}' AS stage",
            f"{stage.reused} AS reused",
            "count(*) AS row_count",
        )
        for number, stage in enumerate(stages, start=1)
    ]
    return reduce(DataFrame.union, summaries)


def _run_stages(
    spark: SparkSession, inputs: RunInputs, output: str, settings: RunSettings
) -> Iterator[Stage]:
    businesses = _open_table(spark, inputs.businesses, schemas.BUSINESS_COLUMNS)
    gazetteer = _open_table(spark, inputs.gazetteer, schemas.GAZETTEER_COLUMNS)
    all_reviews = _open_table(spark, inputs.reviews, schemas.REVIEW_COLUMNS)
    lexicon = _open_table(spark, inputs.lexicon, schemas.LEXICON_COLUMNS)
    stop_words = _open_table(spark, inputs.stop_words, schemas.STOP_WORD_COLUMNS)
    topic_terms = (
        _open_table(spark, inputs.topic_terms, schemas.TOPIC_TERM_COLUMNS)
        if inputs.topic_terms
        else None
    )

    _write_metadata(
        spark,
        f"{output}/{_RECORD}",
        {"inputs": asdict(inputs), "settings": asdict(settings)},
    )
    listings, changes = (
        _open_updates(spark, f"{output}/{name}") for name in (LISTINGS, REVIEW_CHANGES)
    )

    run_stage = partial(_ensure_stage, spark, output)
    density = {"radius": settings.radius, "min_points": settings.min_points}
    restaurants = run_stage(
        "restaurants",
        _build_restaurant_locations,
        businesses,
        gazetteer,
        updates=listings,
        **density,
    )
    yield restaurants
    market = {"cuisine": settings.cuisine, "location": settings.location}
    reviews = run_stage(
        "reviews",
        select_market,
        restaurants,
        all_reviews,
        updates=changes,
        revise=revise_market,
        **market,
    )
    yield reviews
    sentences = run_stage(
        "sentences",
        _build_mined_sentences,
        reviews,
        lexicon,
        stop_words,
        write=draft_scored,
        revise=_mine_incrementally,
        by_key=True,
    )
    yield sentences
    if topic_terms:
        options = {
            "mapping": settings.mapping,
            "limits": settings.limits,
            "penalty": settings.model.penalty,
        }
        aspects = run_stage(
            "aspects", with_stored_topics, sentences, stop_words, topic_terms, **options
        )
    else:
        options = {
            "model_folder": f"{output}/model",
            "spec": settings.model,
            "limits": settings.limits,
        }
        aspects = run_stage(
            "aspects", with_fitted_topics, sentences, stop_words, **options
        )
    yield aspects
    yield run_stage(
        "recommendations",
        top_lists,
        aspects,
        write=draft_lists,
        list_length=settings.list_length,
    )


def _build_restaurant_locations(
    businesses: DataFrame,
    gazetteer: DataFrame,
    updates: DataFrame | None = None,
    **density: Any,
) -> DataFrame:
    if updates is not None:
        businesses = materialize(
            filter_restaurants(upsert_listings(businesses, updates)).select(
                *businesses.columns
            )
        )
    return locate_restaurants(businesses, gazetteer, **density)


def _build_mined_sentences(
    reviews: DataFrame, lexicon: DataFrame, stop_words: DataFrame
) -> DataFrame:
    return with_terms(mine_reviews(reviews, lexicon, stop_words))


def _mine_incrementally(
    base: Version, earlier: DataFrame, reviews: DataFrame, *word_tables: DataFrame
) -> Version:
    changed_ids = materialize(find_changed_keys(earlier, reviews, "review_id"))
    return draft_rescored(
        base,
        changed_ids,
        _build_mined_sentences(
            lookup_join(reviews, changed_ids, "review_id", "semi"), *word_tables
        ),
    )


def _open_table(spark: SparkSession, path: str, required: Sequence[str]) -> Table:
    return Table(read_table(spark, path, required), identity(spark, path), path=None)


def _open_updates(spark: SparkSession, table: str) -> Table | None:
    version = get_latest_version(spark, table)
    return version and Table(version.read(spark), version.identity, version.path)


def _find_previous_source(
    spark: SparkSession, notes: VersionMetadata
) -> Version | None:
    """Return the source version a stage was built from, if both it and the applied updates still exist unchanged."""
    versions = {
        role: load_version(spark, path) for role, path in notes["paths"].items() if path
    }
    is_intact = all(
        version and version.identity == notes[role]
        for role, version in versions.items()
    )
    return versions["source"] if is_intact else None


def _write_metadata(spark: SparkSession, table: str, notes: dict[str, Any]) -> None:
    """Publish `notes` as a metadata-only version, unless the latest version has the same metadata."""
    latest_version = get_latest_version(spark, table)
    if latest_version is None or latest_version.notes != json.loads(json.dumps(notes)):
        publish(spark, Version(next_version_path(spark, table), StructType(), notes))


def _ensure_stage(
    spark: SparkSession,
    output: str,
    name: str,
    build: Callable[..., DataFrame],
    source: Table,
    *others: Table,
    updates: Table | None = None,
    write: DraftWriter = write_draft,
    revise: Callable[..., Version] | None = None,
    by_key: bool = False,
    **options: Any,
) -> Stage:
    """Reuse the stage's published table if its inputs and options are unchanged; otherwise write a new version.

    `revise` is the incremental alternative to `build`, used when `others` and the options are unchanged and the
    previous `source` version still exists. It takes the stage's latest version and the previous `source` rows,
    followed by the arguments of `build`. With `by_key`, both the previous and current `source` rows are limited
    to keys that may have changed.
    """
    table = f"{output}/{name}"
    config_json = json.dumps(
        {"others": [other.identity for other in others], **options}, default=asdict
    )
    fingerprint = {
        "basis": config_json,
        "source": source.identity,
        "updates": updates and updates.identity,
    }
    version = get_latest_version(spark, table)
    metadata = version.notes if version else {}
    reused = fingerprint.items() <= metadata.items()
    logger.info("stage %s: %s", name, "up to date" if reused else "running")
    if not reused:
        input_dfs = [input_table.rows for input_table in (source, *others)]
        options |= {"updates": updates.rows} if updates else {}
        previous_source = (
            _find_previous_source(spark, metadata)
            if revise and metadata.get("basis") == config_json
            else None
        )
        with scratch_scope():
            if previous_source and by_key:
                source_diff = read_version_diff(
                    spark, previous_source, load_version(spark, source.path)
                )
                draft = revise(version, *source_diff, *input_dfs[1:], **options)
            elif previous_source:
                draft = revise(
                    version, previous_source.read(spark), *input_dfs, **options
                )
            else:
                draft = write(build(*input_dfs, **options), table)
        paths = {"source": source.path, "updates": updates and updates.path}
        version = publish(spark, draft, fingerprint | {"paths": paths})
    stage_df = schemas.require_columns(version.read(spark), _STAGE_COLUMNS[name], table)
    return Stage(stage_df, version.identity, version.path, name, reused)
