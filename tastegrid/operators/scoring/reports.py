"""Aspect rating reports: scorecards, leaderboards, trends and coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    struct,
    trunc,
    when,
)

from tastegrid.functions.aspects import ASPECTS, explode_aspects
from tastegrid.functions.dates import utc_date
from tastegrid.functions.ties import round_for_comparison
from tastegrid.operators.scoring.matrix import RatingMatrix
from tastegrid.operators.scoring.weights import with_pair_aspect_count
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.ranking import top_k
from tastegrid.scale.scratch import materialize


def rating_grid(matrix: RatingMatrix) -> DataFrame:
    """Explode each rated pair into one row per aspect rated in its market, with the counts used for scoring."""
    market_aspects = (
        matrix.businesses.select(*matrix.market, explode_aspects("rater_count"))
        .filter("rater_count > 0")
        .select(*matrix.market, "aspect")
        .distinct()
    )
    cells = with_pair_aspect_count(
        matrix.with_users(matrix.with_businesses(matrix.pairs))
    ).select(
        *matrix.user_key,
        "business_id",
        "pair_aspect_count",
        explode_aspects("score", "business_score", "rater_count", "user_aspect_count"),
    )
    return lookup_join(
        cells, market_aspects, market_aspects.columns, "semi"
    ).selectExpr(
        *matrix.user_key,
        "business_id",
        "aspect",
        "score IS NOT NULL AS rated",
        "coalesce(score, 0) AS score",
        "business_score",
        "nullif(rater_count, 0) AS rater_count",
        "pair_aspect_count",
        "user_aspect_count",
    )


def grid_coverage(matrix: RatingMatrix) -> DataFrame:
    """Compute the density of each market's rating matrix, per aspect and overall (aspect 'all')."""
    group_cols = [*matrix.market, "aspect"]
    user_counts = (
        matrix.users.select(*matrix.market, explode_aspects("user_aspect_count"))
        .filter("user_aspect_count > 0")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("users"), F.sum("user_aspect_count").alias("rating_count")
        )
    )
    business_counts = (
        matrix.businesses.select(*matrix.market, explode_aspects("rater_count"))
        .groupBy(*group_cols)
        .agg(expr("count_if(rater_count > 0) AS businesses"))
    )
    aspect_stats = matrix.with_totals(
        user_counts.join(business_counts, group_cols)
    ).withColumn("grid_cells", expr("user_count * business_count"))
    by_aspect = aspect_stats.selectExpr(
        *group_cols,
        "users AS user_count",
        "businesses AS business_count",
        "rating_count",
        "grid_cells",
    )
    overall = aspect_stats.groupBy(
        *matrix.market, lit("all").alias("aspect"), "user_count", "business_count"
    ).agg(
        F.sum("rating_count").alias("rating_count"),
        F.sum("grid_cells").alias("grid_cells"),
    )
    return by_aspect.unionByName(overall).withColumn(
        "density", expr("rating_count / grid_cells")
    )


def aspect_profiles(restaurants: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Return each restaurant's four aspect scores and its best and worst aspect, breaking ties alphabetically."""

    def get_top_ranked_aspect(sort_sign: int) -> Column:
        sort_keys = []
        for name in ASPECTS:
            sort_key = struct(
                (sort_sign * round_for_comparison(name)).alias("order"),
                lit(name).alias("name"),
            )
            sort_keys.append(when(col(name).isNotNull(), sort_key))
        return least(*sort_keys)["name"]

    return (
        restaurants.select("business_id")
        .join(matrix.businesses, "business_id", "left")
        .selectExpr(
            "business_id",
            "coalesce(audience, 0) AS rater_count",
            *(f"business_score[{i}] AS {name}" for i, name in enumerate(ASPECTS)),
        )
        .withColumns(
            {
                "best_aspect": get_top_ranked_aspect(-1),
                "worst_aspect": get_top_ranked_aspect(1),
            }
        )
    )


def aspect_leaders(
    restaurants: DataFrame, business_ratings: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` restaurants per non-null location and aspect, with the location's mean score."""
    group_cols = ["location", "aspect"]
    locations = restaurants.filter("location IS NOT NULL").select(
        "business_id", "location"
    )
    scores = materialize(
        business_ratings.join(locations, "business_id").withColumn(
            "score", round_for_comparison("score")
        )
    )
    location_means = scores.groupBy(*group_cols).agg(
        avg("score").alias("location_score")
    )
    leaders = top_k(
        scores, group_cols, [desc("score"), desc("rater_count"), "business_id"], k
    )
    return leaders.join(location_means, group_cols).select(
        *group_cols, "rank", "business_id", "score", "rater_count", "location_score"
    )


def monthly_trend(sentences: DataFrame) -> DataFrame:
    """Compute the current, trailing three-month and previous-month mean scores per business, aspect and UTC month.

    The windows run over monthly totals, so each window partition has one row per month regardless of review volume.
    """
    month_index = expr("year(month_start) * 12 + month(month_start)")
    window = Window.partitionBy("business_id", "aspect").orderBy(month_index)

    def compute_window_mean(start_offset: int, end_offset: int) -> Column:
        window_frame = window.rangeBetween(start_offset, end_offset)
        return F.sum("total").over(window_frame) / F.sum("sentence_count").over(
            window_frame
        )

    month_start = trunc(utc_date(col("posted_at")), "month").alias("month_start")
    return (
        sentences.groupBy("business_id", "aspect", month_start)
        .agg(count("*").alias("sentence_count"), F.sum("score").alias("total"))
        .withColumns(
            {
                "mean_score": expr("total / sentence_count"),
                "trailing_score": compute_window_mean(-2, 0),
                "previous_score": compute_window_mean(-1, -1),
            }
        )
        .drop("total")
    )
