"""Streaming jobs over reviews: per-cuisine feeds, sentence opinion mining and request follow-ups."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tastegrid.functions.dates import to_microseconds, time_bucket
from tastegrid.operators.places.restaurants import restaurant_cuisines
from tastegrid.operators.reviews import deduplicate_reviews
from tastegrid.operators.text.keywords import mine_keyword_opinions
from tastegrid.operators.text.opinions import FULL_POLARITY_RANGE, with_scores_between
from tastegrid.operators.text.sentences import split_sentences
from tastegrid.scale.copies import deduplicate
from tastegrid.scale.joins import prefiltered_lookup_join
from tastegrid.sources.schemas import STREAM_SCHEMAS
from tastegrid.streaming.base import StreamJob
from tastegrid.streaming.batch_table import BatchTable
from tastegrid.streaming.sinks import append_to_files, for_each_batch, write_to_table

FOLLOW_UP_WINDOW = timedelta(hours=168)


class CuisineFeeds(StreamJob):
    """Deduplicate restaurant reviews and append each one to the feed for each of the restaurant's cuisines."""

    streamed_tables = ["reviews"]
    static_tables = ["businesses"]

    def __init__(
        self, spark: SparkSession, output: str, state_partitions: int | None = None
    ) -> None:
        super().__init__(spark, output, state_partitions)
        schema = f"cuisine string, {STREAM_SCHEMAS['reviews']}"
        self.feeds = BatchTable(spark, f"{output}/feeds", schema, found_by=["cuisine"])

    def start(
        self, reviews: DataFrame, businesses: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        cuisines = restaurant_cuisines(businesses)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.feeds.write(
                prefiltered_lookup_join(batch_df, cuisines, "business_id"), batch_id
            )

        return for_each_batch(
            deduplicate_reviews(reviews), write_batch, self.checkpoint, interval
        )

    def read(self, cuisine: str | None = None) -> DataFrame:
        """Read all feeds, or a single cuisine's feed by scanning only its Parquet pages."""
        lookup_keys = (
            None
            if cuisine is None
            else self.spark.range(1).select(lit(cuisine).alias("cuisine"))
        )
        return self.feeds.read(among=lookup_keys)


class SentenceOpinions(StreamJob):
    """Split deduplicated reviews into sentences, each with a keyword-based aspect, polarity and score.

    Rows never change once written, so scores use the fixed polarity range from -1 to 1.
    """

    streamed_tables = ["reviews"]
    static_tables = ["lexicon", "topic_terms"]

    def __init__(
        self, spark: SparkSession, output: str, state_partitions: int | None = None
    ) -> None:
        super().__init__(spark, output, state_partitions)
        self.sentences = BatchTable(
            spark,
            f"{output}/sentences",
            "review_id string, sentence_idx int, business_id string, aspect string, polarity double, score double",
        )

    def start(
        self,
        reviews: DataFrame,
        lexicon: DataFrame,
        topic_terms: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        def mine_opinions(batch_df: DataFrame) -> DataFrame:
            return with_scores_between(
                mine_keyword_opinions(split_sentences(batch_df), lexicon, topic_terms),
                *FULL_POLARITY_RANGE,
            )

        new_reviews = deduplicate_reviews(
            reviews.select("review_id", "business_id", "text")
        )
        return write_to_table(
            new_reviews, self.sentences, self.checkpoint, interval, mine_opinions
        )

    def read(self) -> DataFrame:
        return self.sentences.read()


class RequestFollowUps(StreamJob):
    """Join each request to the reviews that its user posts within `window` after it, bounds inclusive."""

    streamed_tables = ["recommendation_requests", "reviews"]

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state_partitions: int | None = None,
        window: timedelta = FOLLOW_UP_WINDOW,
    ) -> None:
        super().__init__(spark, output, state_partitions)
        self.window = window

    def start(
        self, requests: DataFrame, reviews: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        requests = requests.select("request_id", "user_id", "requested_at").dropna(
            subset="user_id"
        )
        reviews = reviews.select(
            "review_id", "user_id", "business_id", "stars", "posted_at"
        ).dropna(subset="user_id")
        # A window overlaps two time slots of the same length. Adding the slot to the join key spreads a
        # highly active user's state across tasks, and compares each row only with rows close in time.
        first_slot = time_bucket(col("requested_at"), self.window)
        slotted_requests = deduplicate(requests, ["request_id"]).withColumn(
            "slot", explode(array(first_slot, first_slot + 1))
        )
        slotted_reviews = deduplicate_reviews(reviews).withColumn(
            "slot", time_bucket(col("posted_at"), self.window)
        )
        matches = (
            slotted_requests.join(slotted_reviews, ["user_id", "slot"])
            .withColumn("wait", unix_micros("posted_at") - unix_micros("requested_at"))
            .filter(col("wait").between(0, to_microseconds(self.window)))
            .selectExpr(
                "request_id",
                "review_id",
                "business_id",
                "stars",
                "wait DIV 1000000 AS wait_seconds",
            )
        )
        return append_to_files(
            matches, f"{self.output}/follow_ups", self.checkpoint, interval
        )

    def read(self) -> DataFrame:
        schema = "request_id bigint, review_id string, business_id string, stars int, wait_seconds bigint"
        return self.spark.read.schema(schema).parquet(f"{self.output}/follow_ups")
