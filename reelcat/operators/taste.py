"""The owner's taste: predict personal ratings from catalog features, and recommend.

A movie's features come only from its catalog rows: public rating, whether it
is rated at all, release year and genres (labels trimmed and case-folded,
multi-hot). A regularised linear regression (Spark ML, trained on executors)
maps them to the owner's rating. Predictions are clipped to the rating scale.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcat.functions.columns import fold

LOW, HIGH = 0.5, 10.0


def movie_features(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """``(movie_id, rank, rank_value, unrated, year_value, no_year, genre_labels)`` per catalog movie."""
    labels = (
        genres.where(F.col("genre").isNotNull())
        .select("movie_id", fold("genre").alias("g"))
        .where(F.col("g") != "")
        .groupBy("movie_id")
        .agg(F.array_sort(F.collect_set("g")).alias("genre_labels"))
    )
    rated = F.col("rank").isNotNull() & (F.col("rank") > 0) & ~F.isnan("rank")
    dated = F.col("year").isNotNull() & (F.col("year") > 0)
    return movies.select(
        "movie_id",
        "rank",
        F.when(rated, F.col("rank")).otherwise(F.lit(0.0)).alias("rank_value"),
        F.when(rated, 0.0).otherwise(1.0).alias("unrated"),
        F.when(dated, (F.col("year") - 2000) / 50.0).otherwise(F.lit(0.0)).cast("double").alias("year_value"),
        F.when(dated, 0.0).otherwise(1.0).alias("no_year"),
    ).join(labels, "movie_id", "left").select(
        "*", F.coalesce("genre_labels", F.array().cast("array<string>")).alias("labels")
    ).drop("genre_labels")


BASE_FEATURES = ["rank_value", "unrated"]
ALL_FEATURES = ["rank_value", "unrated", "year_value", "no_year", "genre_vec"]


def vectorized(features: DataFrame) -> DataFrame:
    """``features`` with ``genre_vec``, a multi-hot vector over every catalog genre label.

    The vocabulary is learned from the catalog, not from ratings, so it can be
    fixed before any training split.
    """
    vocabulary = CountVectorizer(inputCol="labels", outputCol="genre_vec", binary=True, vocabSize=1 << 30).fit(features)
    return vocabulary.transform(features)


def training_rows(my_movies: DataFrame, features: DataFrame) -> DataFrame:
    """Rated entries of known movies, with their features and ``label``.

    One row per rated entry: as large as the collection, not the catalog, so
    it is cached for the repeated fits of model selection.
    """
    return (
        my_movies.where(F.col("personal_rating").isNotNull())
        .select("my_id", "movie_id", F.col("personal_rating").alias("label"))
        .join(features, "movie_id")
        .cache()
    )


def fit(train: DataFrame, reg: float = 0.3, folds: int = 3, seed: int = 7) -> PipelineModel:
    """Fit the taste model, choosing features and regularisation by k-fold error.

    With a few hundred rated entries, genre and year effects are often smaller
    than the noise they add, so the rating-only model competes with the full
    one; cross-validation on the training entries picks between them.
    """
    assembler = VectorAssembler(inputCols=ALL_FEATURES, outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0)
    grid = (
        ParamGridBuilder()
        .addGrid(assembler.inputCols, [BASE_FEATURES, ALL_FEATURES])
        .addGrid(regression.regParam, [0.0, reg])
        .build()
    )
    search = CrossValidator(
        estimator=Pipeline(stages=[assembler, regression]),
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse"),
        numFolds=folds,
        seed=seed,
        parallelism=4,
    )
    return search.fit(train).bestModel


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_rating`` clipped to [0.5, 10]."""
    out = model.transform(rows)
    return out.withColumn("predicted_rating", F.least(F.greatest(F.col("prediction"), F.lit(LOW)), F.lit(HIGH)))


def held_out_error(my_movies: DataFrame, features: DataFrame, held_out: F.Column, reg: float = 0.3) -> DataFrame:
    """RMSE on held-out rated entries of the model and of predicting the training mean.

    ``held_out`` selects the evaluation entries; the model is trained on the
    other rated entries only.
    """
    rows = training_rows(my_movies, vectorized(features))
    train, test = rows.where(~held_out), rows.where(held_out)
    model = fit(train, reg)
    mean = train.agg(F.avg("label").alias("mean"))
    scored = predict(model, test).crossJoin(mean)
    return scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.sqrt(F.avg((F.col("predicted_rating") - F.col("label")) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((F.col("mean") - F.col("label")) ** 2)).alias("mean_rmse"),
    )


def predict_unrated(my_movies: DataFrame, movies: DataFrame, genres: DataFrame, reg: float = 0.3) -> DataFrame:
    """``(my_id, predicted_rating)`` for entries without a personal rating whose movie is known."""
    features = vectorized(movie_features(movies, genres))
    model = fit(training_rows(my_movies, features), reg)
    unrated = my_movies.where(F.col("personal_rating").isNull()).select("my_id", "movie_id").join(features, "movie_id")
    return predict(model, unrated).select("my_id", "predicted_rating")


def ranked(owned: DataFrame, movies: DataFrame, genres: DataFrame, k: int, reg: float = 1e-4) -> DataFrame:
    """The ``k`` catalog movies most like those in ``owned(movie_id)`` that are not among them: ``place, movie_id, affinity``.

    A logistic regression tells owned movies from the rest of the catalog by their genres, year and
    public rating. Every movie is scored on the executors; the top k is a sorted limit
    (a top-k per task, then a merge of those).
    """
    features = vectorized(movie_features(movies, genres)).withColumn("rank_squared", F.col("rank_value") ** 2)
    labelled = features.join(owned.select("movie_id").distinct().withColumn("label", F.lit(1.0)), "movie_id", "left").fillna(0.0, ["label"])
    labelled = labelled.checkpoint()
    if labelled.select("label").distinct().count() < 2:
        scored = labelled.withColumn("affinity", F.lit(0.5))
    else:
        columns = VectorAssembler(inputCols=["rank_squared", *ALL_FEATURES], outputCol="features")
        model = Pipeline(stages=[columns, LogisticRegression(regParam=reg)]).fit(labelled)
        scored = model.transform(labelled).withColumn("affinity", vector_to_array("probability")[1])
    order = [F.col("affinity").desc(), F.col("rank").desc_nulls_last(), F.col("movie_id")]
    top = scored.where("label = 0").select("movie_id", "rank", "affinity").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("place"), "movie_id", "affinity")


def recommend(my_movies: DataFrame, movies: DataFrame, genres: DataFrame, k: int = 20) -> DataFrame:
    """The k catalog movies most like those in the collection that it lacks, best first."""
    named = ranked(my_movies, movies, genres, k).join(movies.select("movie_id", "name", "year", "rank"), "movie_id")
    return named.select("movie_id", "name", "year", "rank", "affinity").orderBy("place")


def hidden_hits(my_movies: DataFrame, movies: DataFrame, genres: DataFrame, held_out: F.Column, k: int = 100) -> DataFrame:
    """Hide the owned catalog movies that ``held_out`` selects, and find them again among the first ``k`` ranked.

    Returns ``place, movie_id, held_out, hits``, where ``hits`` counts the hidden movies so far. All
    entries of a hidden movie are hidden, whatever they say of it.
    """
    hidden = my_movies.where(held_out).select("movie_id").distinct().join(movies.select("movie_id"), "movie_id", "left_semi")
    places = ranked(my_movies.join(hidden, "movie_id", "left_anti"), movies, genres, k).select("place", "movie_id")
    marked = places.join(hidden.withColumn("held_out", F.lit(True)), "movie_id", "left").fillna(False, ["held_out"])
    # At most k rows, so one task orders them.
    return marked.select("place", "movie_id", "held_out", F.count_if("held_out").over(Window.orderBy("place")).alias("hits"))
