"""Run the review mining and recommendation jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import Any

from pyspark.sql import SparkSession

from tastegrid.functions.aspects import AspectMapping
from tastegrid.operators.topics.fitting import ModelSpec
from tastegrid.operators.topics.nmf import Penalty
from tastegrid.operators.topics.vocabulary import VocabularyLimits
from tastegrid.plans import (
    end_to_end,
    mining,
    recommendation,
    selection,
    topics,
    updating,
    upkeep,
)
from tastegrid.queries.catalog import QUERIES
from tastegrid.session import build_session
from tastegrid.sources.tables import (
    get_latest_version,
    read_table,
    list_superseded_paths,
    write_table,
)
from tastegrid.streaming.jobs import STREAM_JOBS, run_stream


def _parse_mapping(text: str) -> AspectMapping:
    pairs = (item.split("=") for item in text.split(","))
    return AspectMapping({int(topic): aspect for topic, aspect in pairs})


def _parse_setting(text: str) -> tuple[str, topics.NmfHyperparameters]:
    name, values = text.split("=")
    min_sentences, max_share, max_terms, alpha, l1_ratio = values.split(",")
    limits = VocabularyLimits(int(min_sentences), float(max_share), int(max_terms))
    return name, topics.NmfHyperparameters(
        limits, Penalty(float(alpha), float(l1_ratio))
    )


# Job parameters that are dataclasses. Each field is exposed as a separate CLI option.
_OPTION_GROUPS = {"limits": VocabularyLimits, "penalty": Penalty}

# Optional arguments, keyed by the job parameter they set. Omitted options fall back to the job's default.
_OPTIONS: dict[str, dict[str, Any]] = {
    "cuisine": {"help": "regular expression for the categories"},
    "location": {"help": "name of the state"},
    "radius": {"type": float, "help": "clustering radius in degrees"},
    "min_points": {
        "type": int,
        "help": "restaurants within the radius that make a city",
    },
    "multiline": {"action": "store_true", "help": "quoted fields may hold line breaks"},
    "file_format": {
        "choices": ["parquet", "orc", "json"],
        "help": "format of the source files",
    },
    "schema": {
        "help": "columns of the source files, such as 'review_id string, stars int'"
    },
    "kind": {"choices": ["nmf", "lda"], "help": "kind of topic model"},
    "topic_count": {"type": int, "help": "number of topics to fit"},
    "weighting": {"choices": ["tfidf", "counts"], "help": "term weighting"},
    "seed": {"type": int, "help": "seed of the topic model"},
    "min_sentences": {
        "type": int,
        "help": "sentences that must hold a term of the vocabulary",
    },
    "max_share": {
        "type": float,
        "help": "greatest share of the sentences that may hold a term",
    },
    "max_terms": {"type": int, "help": "greatest size of the vocabulary"},
    "alpha": {
        "type": float,
        "help": "strength of the penalty on topic and sentence weights",
    },
    "l1_ratio": {
        "type": float,
        "help": "share of that penalty on the weights' sum rather than their squares",
    },
    "tagger": {
        "metavar": "PATH",
        "help": "saved tagger that gives the word classes and lemmas",
    },
    "by_location": {
        "action": "store_true",
        "help": "store the restaurants in a folder per location",
    },
    "key": {
        "nargs": "+",
        "help": "columns in which only copies are equal; they are stored once",
    },
    "keep": {"type": int, "help": "how many of the latest contents to retain"},
    "state_partitions": {
        "type": int,
        "help": "tasks that share a new stream's state; fixed for its life",
    },
    "mapping": {
        "type": _parse_mapping,
        "help": "aspects of topics, such as 0=food,1=price; others are ambiance",
    },
    "list_length": {"type": int, "help": "recommendations per user"},
    "users": {
        "nargs": "+",
        "help": "only write the lists of these user ids, to a table of their own",
    },
    "min_raters": {
        "type": int,
        "help": "users who must have rated a business before it is suggested",
    },
    "tolerance": {
        "type": float,
        "help": "how far below the best satisfaction a suggestion may be",
    },
    "topic_terms": {"help": "stored topics; without them, new ones are fitted"},
    "feed": {"metavar": "PATH", "help": "CSV lines with new and changed listings"},
    "changes": {"metavar": "PATH", "help": "new, edited and deleted reviews"},
    "last_stage": {"choices": end_to_end.STAGES, "help": "stop after this stage"},
    "interval": {"help": "keep running with a batch this often, such as '1 minute'"},
    "files_per_batch": {"type": int, "help": "most input files in one batch"},
}


def _fit_topics(
    spark: SparkSession,
    sentences: str,
    stop_words: str,
    output: str,
    limits: VocabularyLimits = VocabularyLimits(),
    **spec: Any,
) -> None:
    """Fit a topic model on the sentences' nouns, and save the model and the topic assignments."""
    topics.run_topic_modelling(
        spark, sentences, stop_words, output, ModelSpec(**spec), limits
    )


def _tune_topics(
    spark: SparkSession,
    settings: list[tuple[str, topics.NmfHyperparameters]],
    **paths: str,
) -> None:
    """Fit and save a topic model for each hyperparameter set, and print a comparison."""
    topics.tune_topics(spark, **paths, settings=dict(settings))
    read_table(spark, f"{paths['output']}/settings").show(len(settings))


def _run_all(
    spark: SparkSession,
    output: str,
    last_stage: str = end_to_end.STAGES[-1],
    **options: Any,
) -> None:
    """Run the pipeline from raw businesses and reviews to recommendations, reusing up-to-date stages."""
    inputs = end_to_end.RunInputs(**_pop_dataclass_args(options, end_to_end.RunInputs))
    model_spec = ModelSpec(**_pop_dataclass_args(options, ModelSpec))
    settings = end_to_end.RunSettings(model=model_spec, **options)
    end_to_end.describe_stages(
        end_to_end.run_end_to_end(spark, inputs, output, settings, last_stage)
    ).show()


def _update_run(spark: SparkSession, run: str, **updates: str) -> None:
    """Incrementally update a stored run with new listings and review changes, mining only what changed."""
    end_to_end.describe_stages(updating.update_run(spark, run, **updates)).show()


def _print_recommendations(
    spark: SparkSession, recommendations: str, users: list[str]
) -> None:
    """Print the stored recommendations for the given users, without scoring or writing anything."""
    for row in sorted(
        recommendation.look_up_lists(spark, recommendations, users).collect()
    ):
        print(*row, sep="\t")


def _run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a predefined query on a data directory and write its result."""
    write_table(QUERIES[name](spark, data_dir), output)


def _list_superseded_versions(
    spark: SparkSession, table: str, **retention: int
) -> None:
    """Print a table's superseded version directories, which are no longer read by any job."""
    for path in list_superseded_paths(spark, table, **retention):
        print(path)


def _print_current_path(spark: SparkSession, table: str) -> None:
    """Print the plain Parquet directory that contains a table's current snapshot."""
    version = get_latest_version(spark, table)
    if version is None or not version.is_whole or version.reused:
        raise SystemExit(
            f"no single folder holds the content of {table}; `import` copies a merged table into one"
        )
    print(version.path)


def _pop_dataclass_args(args: dict[str, Any], dataclass_type: type) -> dict[str, Any]:
    """Remove and return the entries of `args` that are fields of `dataclass_type`."""
    return {
        field.name: args.pop(field.name)
        for field in fields(dataclass_type)
        if field.name in args
    }


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Argument names match the job function's parameters."""
    parser = argparse.ArgumentParser(prog="tastegrid", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, paths: str, options: str = ""
    ) -> argparse.ArgumentParser:
        summary = _get_docstring_summary(job)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for path in paths.split():
            subparser.add_argument(
                f"--{path.replace('_', '-')}", required=True, metavar="PATH"
            )
        for option in options.split():
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
        return subparser

    market_opts = "cuisine location radius min_points"
    raw_tables = "businesses gazetteer reviews"
    tuning_opts = "min_sentences max_share max_terms alpha l1_ratio"
    fit_opts = "kind topic_count weighting seed"
    run_opts = f"topic_terms {market_opts} mapping {tuning_opts} {fit_opts} list_length last_stage"
    add_command("run", _run_all, f"{raw_tables} lexicon stop_words output", run_opts)
    add_command("update", _update_run, "run", "feed changes")
    locate_opts = "radius min_points multiline by_location"
    add_command(
        "locate",
        selection.locate_from_csv,
        "business_csv gazetteer output",
        locate_opts,
    )
    add_command(
        "select",
        selection.run_selection,
        f"{raw_tables} output",
        f"{market_opts} by_location",
    )
    add_command("starter-words", mining.write_starter_words, "output")
    add_command("train-tagger", mining.train_tagger, "tagged_sentences model")
    add_command("tag", mining.run_tagging, "reviews model output")
    add_command(
        "mine", mining.run_mining, "reviews lexicon stop_words output", "tagger"
    )
    add_command(
        "fit-topics",
        _fit_topics,
        "sentences stop_words output",
        f"{fit_opts} {tuning_opts}",
    )
    tune_parser = add_command(
        "tune-topics", _tune_topics, "sentences stop_words output"
    )
    tune_parser.add_argument(
        "settings",
        nargs="+",
        type=_parse_setting,
        metavar=f"NAME={tuning_opts.upper().replace(' ', ',')}",
    )
    topic_inputs = "sentences stop_words topic_terms"
    add_command(
        "assign-aspects",
        topics.run_aspect_assignment,
        f"{topic_inputs} output",
        f"mapping {tuning_opts}",
    )
    add_command(
        "save-topics",
        topics.save_stored_topics,
        f"{topic_inputs} model",
        f"mapping {tuning_opts}",
    )
    add_command("apply-topics", topics.apply_saved_model, "sentences model output")
    add_command(
        "recommend",
        recommendation.run_recommender,
        "sentences output",
        "list_length users mapping",
    )
    add_command("lookup", _print_recommendations, "recommendations").add_argument(
        "users", nargs="+", metavar="USER"
    )
    add_command(
        "discover",
        recommendation.run_discovery,
        "sentences output",
        "list_length min_raters tolerance mapping",
    )
    add_command(
        "answer",
        recommendation.answer_requests,
        "requests restaurants sentences output",
        "list_length",
    )
    add_command("import", upkeep.import_table, "source table", "file_format schema key")
    add_command("ingest-feed", upkeep.ingest_feed, "feed output")
    add_command("merge-feed", upkeep.merge_feed, "feed table")
    add_command("check-reviews", upkeep.check_reviews, "reviews businesses output")
    add_command("merge-changes", upkeep.merge_review_changes, "changes table")
    add_command(
        "refresh-sentences",
        mining.refresh_sentences,
        "changes lexicon stop_words output",
        "tagger",
    )
    add_command(
        "refresh-recommendations",
        recommendation.refresh_recommendations,
        "sentences output",
        "list_length",
    )
    add_command("current", _print_current_path, "table")
    add_command("superseded", _list_superseded_versions, "table", "keep")
    stream_parser = add_command(
        "stream",
        run_stream,
        "data_dir output",
        "interval files_per_batch state_partitions",
    )
    stream_parser.add_argument("name", choices=list(STREAM_JOBS))
    query_parser = add_command("query", _run_query, "data_dir output")
    query_parser.add_argument(
        "name", choices=list(QUERIES), metavar="NAME", help="one of the queries below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {_get_docstring_summary(query)}"
        for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv`, which defaults to the command-line arguments, and run the selected job."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tastegrid").setLevel(logging.INFO)
    job = args.pop("job")
    for name, dataclass_type in _OPTION_GROUPS.items():
        if group_args := _pop_dataclass_args(args, dataclass_type):
            args[name] = dataclass_type(**group_args)
    job(build_session(), **args)
