"""Jobs that learn the owner's taste from the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.operators import taste
from reelcat.sources.tables import read_table


def rating_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE of the taste model and of the mean, holding out entries with my_id divisible by 5."""
    my_movies, movies, genres = (read_table(spark, folder, n) for n in ("my_movies", "movies", "genres"))
    return taste.held_out_error(my_movies, taste.movie_features(movies, genres), F.col("my_id") % 5 == 0)


def personal_rating_predictor(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted ratings for unrated entries; prints the held-out and mean-baseline errors."""
    r = rating_model_report(spark, folder).first()
    print(
        f"held-out entries: {r['held_out']}, model RMSE: {r['model_rmse']:.4f}, "
        f"training-mean RMSE: {r['mean_rmse']:.4f}"
    )
    my_movies, movies, genres = (read_table(spark, folder, n) for n in ("my_movies", "movies", "genres"))
    return taste.predict_unrated(my_movies, movies, genres)


def collection_recommender(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    my_movies, movies, genres = (read_table(spark, folder, n) for n in ("my_movies", "movies", "genres"))
    return taste.recommend(my_movies, movies, genres, k)


def recommender_hit_rate(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Hide every fifth movie of a collection from the recommender and report which of its first ``k`` places they take.

    Prints how many were hidden and found, and how many a random order finds on average.
    """
    owned, movies, genres = (read_table(spark, folder, n) for n in ("fan_movies", "movies", "genres"))
    chosen = F.col("movie_id") % 5 == 0
    out = taste.hidden_hits(owned, movies, genres, chosen, k).checkpoint()
    known = movies.join(owned.select("movie_id").distinct(), "movie_id", "left_semi")
    hidden, others = known.agg(F.count_if(chosen), F.count_if(~chosen)).first()
    ranked, hits = movies.count() - others, out.agg(F.max("hits")).first()[0] or 0
    print(f"held-out movies: {hidden}, found: {hits}, by a random order: {out.count() * hidden / max(ranked, 1):.1f}")
    return out
