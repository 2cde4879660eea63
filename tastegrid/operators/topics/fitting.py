"""NMF and LDA model fitting and model selection."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit

from tastegrid.operators.topics.lda import fit_lda
from tastegrid.operators.topics.model import SEED, TOPIC_COUNT, TopicModel
from tastegrid.operators.topics.nmf import Penalty, explained_share, fit_nmf
from tastegrid.operators.topics.reports import top_terms, topic_coherence
from tastegrid.operators.topics.sentence_matrix import SentenceMatrix
from tastegrid.operators.topics.vocabulary import Vocabulary, Weighting
from tastegrid.scale.scratch import materialize

ModelKind = Literal["nmf", "lda"]

_DEFAULT_WEIGHTING: dict[ModelKind, Weighting] = {"nmf": "tfidf", "lda": "counts"}

# Models that score at least this fraction of the best score are ranked by coherence.
_NEAR_BEST_RATIO = 0.9

# Fitting models concurrently keeps the executors busy while one fit is between passes.
_CONCURRENT_FITS = 4


@dataclass(frozen=True)
class ModelSpec:
    """Topic model configuration. `weighting` defaults to TF-IDF for NMF and counts for LDA.

    The `penalty` applies to NMF only.
    """

    kind: ModelKind = "nmf"
    topic_count: int = TOPIC_COUNT
    weighting: Weighting | None = None
    seed: int = SEED
    penalty: Penalty = Penalty()

    def __post_init__(self) -> None:
        if self.kind not in _DEFAULT_WEIGHTING:
            raise ValueError(
                f"unknown model kind {self.kind!r}; choose from {list(_DEFAULT_WEIGHTING)}"
            )

    @property
    def term_weighting(self) -> Weighting:
        return self.weighting or _DEFAULT_WEIGHTING[self.kind]

    def fit(self, matrix: SentenceMatrix) -> TopicModel:
        """Fit the model to a matrix built with this spec's `term_weighting`."""
        if self.kind == "lda":
            return fit_lda(matrix, self.topic_count, self.seed)
        return fit_nmf(matrix, self.topic_count, self.seed, penalty=self.penalty)


def fit_topics(
    corpus: DataFrame, vocabulary: Vocabulary, spec: ModelSpec = ModelSpec()
) -> TopicModel:
    """Vectorize the corpus and fit the model configured by `spec`."""
    return spec.fit(SentenceMatrix(corpus, vocabulary, spec.term_weighting))


def compare_models(
    corpus: DataFrame, vocabulary: Vocabulary, specs: Sequence[ModelSpec]
) -> DataFrame:
    """Fit each spec and return one row of metrics per model, comparable across NMF and LDA.

    `explained_share` is the fraction of the TF-IDF matrix that the topics reconstruct, `coherence` is the mean
    topic coherence, and `diversity` is the fraction of top terms that are distinct. Fit always improves with more
    topics, even redundant ones, so models are scored by `explained_share * diversity`.
    `chosen` flags the most coherent model among those with a near-best score.
    """
    weightings = {"tfidf", *(spec.term_weighting for spec in specs)}
    matrices = {
        weighting: SentenceMatrix(corpus, vocabulary, weighting)
        for weighting in weightings
    }

    def fit_and_evaluate(spec: ModelSpec) -> tuple[TopicModel, float]:
        model = spec.fit(matrices[spec.term_weighting])
        return model, explained_share(matrices["tfidf"], model.matrix)

    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(corpus.sparkSession)(fit_and_evaluate), spec
            )
            for spec in specs
        ]

    metric_rows, top_term_dfs = [], []
    for model_id, spec in enumerate(specs):
        model, share = futures[model_id].result()
        metric_rows.append(
            (model_id, spec.kind, spec.topic_count, spec.term_weighting, share)
        )
        top_term_dfs.append(
            top_terms(model.topic_terms(), vocabulary).withColumn(
                "model", lit(model_id)
            )
        )

    ranked_terms = materialize(reduce(DataFrame.unionByName, top_term_dfs))
    coherence_by_topic = topic_coherence(corpus, ranked_terms, ["model", "topic"])
    coherence = coherence_by_topic.groupBy("model").agg(
        avg("coherence").alias("coherence")
    )
    diversity = ranked_terms.groupBy("model").agg(
        expr("count(DISTINCT term) / count(*) AS diversity")
    )
    schema = "model int, kind string, topic_count int, weighting string, explained_share double"
    return (
        corpus.sparkSession.createDataFrame(metric_rows, schema)
        .join(coherence, "model", "left")
        .join(diversity, "model", "left")
        .withColumn("merit", col("explained_share") * col("diversity"))
        .withColumn(
            "contends", expr(f"merit >= {_NEAR_BEST_RATIO} * max(merit) OVER ()")
        )
        .withColumn(
            "chosen",
            expr(
                "row_number() OVER (ORDER BY contends DESC, coherence DESC, model) = 1"
            ),
        )
        .drop("model", "merit", "contends")
    )
