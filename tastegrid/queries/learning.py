"""Queries that train a model and either apply it to unseen data or report the fitted results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastegrid.functions.stars import is_valid_score
from tastegrid.operators.learning.aspects import fit_aspect_classifier, with_split
from tastegrid.operators.learning.effects import fit_aspect_effects, review_opinions
from tastegrid.operators.learning.segments import segment_users
from tastegrid.operators.learning.stars import fit_star_model
from tastegrid.operators.learning.tastes import predict_new_pairs
from tastegrid.operators.places.restaurants import restaurant_cuisines
from tastegrid.operators.reviews import deduplicate_reviews
from tastegrid.operators.scoring.ratings import TRAINING_END, rated_sentences
from tastegrid.operators.text.keywords import mine_keyword_opinions
from tastegrid.operators.text.sentences import split_sentences
from tastegrid.operators.topics.vocabulary import build_corpus
from tastegrid.scale.scratch import create_scratch_folder
from tastegrid.sources.schemas import SENTENCE_KEY
from tastegrid.sources.tables import read_input, read_inputs


def factorize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict scores by matrix factorization for user-business pairs first rated in 2024 or later."""
    sentences = rated_sentences(
        read_input(spark, data_dir, "scored_sentences"), dated=True
    )
    return predict_new_pairs(sentences, TRAINING_END)


def predict_review_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a text model on pre-2024 reviews, then predict star ratings for later reviews."""
    reviews = read_input(spark, data_dir, "reviews").filter("text IS NOT NULL")
    is_training = col("posted_at") < TRAINING_END
    model = fit_star_model(deduplicate_reviews(reviews.filter(is_training)))
    model.save(f"{create_scratch_folder(spark)}/star_model")
    return model.transform(deduplicate_reviews(reviews.filter(~is_training))).select(
        "review_id", "stars", "predicted"
    )


def classify_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sentence's aspect with a classifier fitted on the hand-labelled 'train' split."""
    sentences = read_input(spark, data_dir, "noun_sentences")
    corpus = with_split(build_corpus(sentences, keep=[*SENTENCE_KEY, "aspect_label"]))
    classifier = fit_aspect_classifier(corpus.filter("split = 'train'"))
    return classifier.transform(corpus).select(*SENTENCE_KEY, "split", "aspect")


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by the aspects they write about."""
    return segment_users(
        rated_sentences(read_input(spark, data_dir, "scored_sentences"))
    )


def aspect_effects_on_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress star ratings on food, service, price and ambiance sentiment for each cuisine."""
    reviews, businesses, *keyword_tables = read_inputs(
        spark, data_dir, "reviews", "businesses", "lexicon", "topic_terms"
    )
    rated_reviews = reviews.filter(is_valid_score(col("stars"))).select(
        "review_id", "business_id", "stars", "text"
    )
    opinions = review_opinions(
        mine_keyword_opinions(split_sentences(rated_reviews), *keyword_tables)
    )
    return fit_aspect_effects(opinions, restaurant_cuisines(businesses))
