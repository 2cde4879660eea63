"""Sentiment model trained on review text and star ratings, as an alternative to a lexicon."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    HashingTF,
    NGram,
    Normalizer,
    RegexTokenizer,
    SQLTransformer,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tastegrid.functions.stars import HIGHEST, LOWEST, MIDDLE, is_valid_score
from tastegrid.functions.text import TOKEN_PATTERN
from tastegrid.scale.convergence import NotConvergedError
from tastegrid.scale.scratch import materialize_with_count

# L2 penalty relative to the sum of squared errors, so regularization weakens as the training set grows.
_RIDGE_PENALTY = 1.0


def fit_star_model(
    reviews: DataFrame,
    feature_count: int = 2**16,
    tolerance: float = 1e-4,
    max_steps: int = 2000,
) -> PipelineModel:
    """Fit a ridge regression of `stars` on hashed unigrams and bigrams of `text`. Expects deduplicated reviews.

    Bigrams let the model learn negation. The model adds `predicted`, from 1 to 5, to rows with a
    non-null `text`, and can be saved and loaded like any MLlib model.
    """
    examples = reviews.filter(
        col("text").isNotNull() & is_valid_score(col("stars"))
    ).select("text", "stars")
    featurizer = Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="text", outputCol="words", pattern=TOKEN_PATTERN, gaps=False
            ),
            NGram(inputCol="words", outputCol="word_pairs"),
            SQLTransformer(
                statement="SELECT *, concat(words, word_pairs) AS phrases FROM __THIS__"
            ),
            HashingTF(
                inputCol="phrases",
                outputCol="present",
                numFeatures=feature_count,
                binary=True,
            ),
            Normalizer(inputCol="present", outputCol="features"),
        ]
    ).fit(examples)
    training_data, example_count = materialize_with_count(
        featurizer.transform(examples).select("features", "stars")
    )
    if example_count == 0:
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {MIDDLE}D AS predicted FROM __THIS__"
                )
            ]
        )
    regression = LinearRegression(
        labelCol="stars",
        regParam=_RIDGE_PENALTY / example_count,
        standardization=False,
        maxIter=max_steps,
        tol=tolerance,
    ).fit(training_data)
    if regression.summary.totalIterations >= max_steps:
        raise NotConvergedError("the star model", max_steps)
    clamp_sql = f"SELECT *, greatest({LOWEST}D, least({HIGHEST}D, prediction)) AS predicted FROM __THIS__"
    return PipelineModel(
        [*featurizer.stages, regression, SQLTransformer(statement=clamp_sql)]
    )
