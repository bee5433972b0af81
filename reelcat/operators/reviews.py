"""Fair scores for movies that many people review, some of them strict and some generous.

Every movie and every reviewer has a lean: how far their scores lie from the overall mean once the other
side's leans are taken off, drawn towards 0 as though ``PRIOR`` more reviews had agreed with the mean. Each
depends on the other, which makes one linear system. The reviewers' leans follow from the movies', so only the
movies' are solved for, by conjugate gradients. Reviews are first added up by movie and reviewer and kept both by
movie and by reviewer, so that each round shuffles nothing but sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.operators.common import conjugate_gradients, fixed_partitions
from reelcat.sources.storage import publish, read_published

#: Reviews that just repeat the mean, added to each movie and each reviewer.
PRIOR = 5
#: Scores nearer to 0 than this are held to the accuracy that it would have.
SMALLEST = 1e-6


def counted(reviews: DataFrame) -> DataFrame:
    """``movie_id, reviewer_id, score`` of the reviews that count: complete ones with a score from 0 to 10."""
    return reviews.select("movie_id", "reviewer_id", "score").dropna().where("score between 0 and 10")


def leans(reviews: DataFrame, accuracy: float = 0.001) -> tuple[DataFrame, DataFrame]:
    """The movies and the reviewers of ``reviews``, all of which count, with their leans.

    Returns ``movie_id, reviews, avg_score, adjusted_score`` and ``reviewer_id, reviews, avg_score, lean``. Every adjusted
    score, the overall mean plus the movie's lean, is within ``accuracy`` of the exact one, as a share of it.
    """
    links = reviews.groupBy("movie_id", "reviewer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total")).checkpoint()
    mean = F.lit(links.agg(F.sum("total") / F.sum("n")).first()[0]).cast("double")
    beyond, weight = F.col("total") - F.col("reviews") * mean, F.col("reviews") + PRIOR
    added = [F.sum("n").alias("reviews"), F.sum("total").alias("total")]

    with fixed_partitions(reviews.sparkSession, links.count()):
        of_movies, of_reviewers = (links.repartition(key).sortWithinPartitions(key).checkpoint() for key in ("movie_id", "reviewer_id"))
        movies, reviewers = of_movies.groupBy("movie_id").agg(*added), of_reviewers.groupBy("reviewer_id").agg(*added)
        # Changing all movies' leans by 1 changes what follows for them from the reviewers' by at most this share.
        share = 1.0
        for side in (movies, reviewers):
            most = side.agg(F.max("reviews")).first()[0] or 1
            share *= most / (most + PRIOR)

        def given_back(leaning: DataFrame) -> DataFrame:
            """``movie_id, back``: the reviewers' leans added up over each movie's reviews."""
            return of_reviewers.join(leaning.select("reviewer_id", "lean"), "reviewer_id").groupBy("movie_id").agg(F.sum(F.col("n") * F.col("lean")).alias("back"))

        def taken(state: DataFrame, change: str) -> DataFrame:
            """``reviewer_id, lean``: how much less the reviewers lean when the movies' leans grow by ``change``."""
            met = of_movies.join(state.select("movie_id", F.col(change).alias("change")), "movie_id")
            return met.groupBy("reviewer_id").agg((F.sum(F.col("n") * F.col("change")) / (F.sum("n") + PRIOR)).alias("lean"))

        def image(state: DataFrame) -> DataFrame:
            """A movie's step less what follows for it from the reviewers, who lean less for it."""
            own = state.select("movie_id", "reviews", F.col("step").alias("own"))
            return own.join(given_back(taken(state, "step")), "movie_id").select("movie_id", (F.col("own") - F.col("back") / weight).alias("image"))

        alone = reviewers.withColumn("lean", beyond / weight)
        start = movies.join(given_back(alone), "movie_id").select(
            "movie_id", "reviews", "total", F.lit(0.0).alias("value"), ((beyond - F.col("back")) / weight).alias("rest"))
        smallest = F.greatest(F.abs(mean + F.col("value")), F.lit(SMALLEST))
        state = conjugate_gradients(start, "movie_id", weight, image, smallest, (1 - share) * accuracy / (1 + accuracy))

    average = (F.col("total") / F.col("reviews")).alias("avg_score")
    known = alone.join(taken(state, "value").withColumnRenamed("lean", "of_movies"), "reviewer_id")
    return (
        state.select("movie_id", "reviews", average, (mean + F.col("value")).alias("adjusted_score")),
        known.select("reviewer_id", "reviews", average, (F.col("lean") - F.col("of_movies")).alias("lean")),
    )


def publish_review_scores(reviews: DataFrame, root: str, accuracy: float = 0.001) -> DataFrame:
    """Store reviews and what follows from them under ``root``; returns the movies' scores.

    Publishes together ``reviews`` (those that count, each naming its movie and its reviewer), ``reviewers`` and
    ``movie_scores``, as :func:`leans` gives them. ``reviews`` needs ``movie_id, reviewer_id, score``.
    """
    reviews = counted(reviews)
    movies, reviewers = leans(reviews, accuracy)
    publish(root, {"reviews": reviews, "reviewers": reviewers, "movie_scores": movies}, "reviews")
    return read_published(reviews.sparkSession, root, "movie_scores")
