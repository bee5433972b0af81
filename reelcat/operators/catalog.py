"""Catalog analytics: ratings by genre, actors, casts, years and titles.

Every function takes DataFrames (the stored tables) and returns a lazy
DataFrame. Joins name no algorithm; Catalyst and adaptive execution choose
between broadcast and sort-merge from the measured sizes. Where a result is a
per-group lookup (genre means, block offsets) it is aggregated before the join
so that only the small side travels.

Conventions shared by all: a missing rating was stored as 0.0 and counts in
means unless a function says otherwise; genre labels compare as exact text;
ties under a limit are broken by ascending ids so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcat.operators.common import dealt, ordered_index, pair_totals, running_totals, task_count, top_k_per_group
from reelcat.functions.columns import (
    all_exact,
    exact_mean,
    fold,
    full_name,
    mean_rating,
    rating_dec,
    rating_sum,
    round2,
    strip_ws,
    total_rating,
)


def _genre_rating_rows(genres: DataFrame, movies: DataFrame) -> DataFrame:
    return genres.select("movie_id", "genre").join(movies.select("movie_id", "rank"), "movie_id")


def avg_genres(genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Count and mean rating per genre, best first.

    Every joined row counts: a repeated genre row twice, a movie once per genre.
    """
    agg = _genre_rating_rows(genres, movies).groupBy("genre").agg(
        F.count(F.lit(1)).alias("movie_count"), mean_rating("rank", 2).alias("avg_rank")
    )
    return agg.orderBy(F.col("avg_rank").desc_nulls_last(), F.col("genre").asc_nulls_last())


def avg_genres_rated_only(genres: DataFrame, movies: DataFrame) -> DataFrame:
    """As :func:`avg_genres`, but unrated movies (rank 0.0) stay out of the mean."""
    rated = F.col("rank").isNotNull() & (F.col("rank") != 0.0)
    agg = _genre_rating_rows(genres, movies).groupBy("genre").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.count(F.when(rated, 1)).alias("rated_count"),
        mean_rating(F.when(rated, F.col("rank")), 2).alias("avg_rank"),
    )
    return agg.orderBy(F.col("avg_rank").desc_nulls_last(), F.col("genre").asc_nulls_last())


def _credits_by_movie(roles: DataFrame) -> DataFrame:
    return dealt(roles.select("actor_id", "movie_id"), "movie_id")


def _credit_ratings(roles: DataFrame, movies: DataFrame) -> DataFrame:
    return _credits_by_movie(roles).join(movies.select("movie_id", "rank"), "movie_id")


def top_actors(actors: DataFrame, roles: DataFrame, movies: DataFrame, min_credits: int = 3, k: int = 20) -> DataFrame:
    """The k actors with the best mean rating among those with ``min_credits`` credits.

    Credits are aggregated per actor id before they meet the actors, so these joins see
    one row per actor, not per credit, however many credits one actor has.
    """
    per_actor = (
        _credit_ratings(roles, movies)
        .groupBy("actor_id")
        .agg(F.count(F.lit(1)).alias("movie_count"), mean_rating("rank", 2).alias("avg_rank"))
        .where(F.col("movie_count") >= min_credits)
        .join(actors.select("actor_id"), "actor_id", "left_semi")
    )
    top = per_actor.orderBy(F.col("avg_rank").desc_nulls_last(), "actor_id").limit(k)
    named = top.join(actors.select("actor_id", full_name().alias("actor_name")), "actor_id")
    return named.orderBy(F.col("avg_rank").desc_nulls_last(), "actor_id").select(
        "actor_name", "movie_count", "avg_rank"
    )


def credit_multiplicity(roles: DataFrame) -> DataFrame:
    """``(movie_id, actor_id, n)``: credits per actor in a movie (map-side combined)."""
    return roles.groupBy("movie_id", "actor_id").agg(F.count(F.lit(1)).alias("n"))


def co_stars(roles: DataFrame, actors: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent pairs of actor names credited in one movie.

    Pairs are formed per movie with the lower id first; an actor with m credits
    and one with n credits in a movie add m * n. Namesakes merge: names are numbered in
    their order, and pairs are counted and ranked by these numbers.
    """
    names = actors.select("actor_id", full_name().alias("nm"))
    numbers = ordered_index(names.select("nm").distinct(), [F.col("nm").asc_nulls_last()], "name").checkpoint()
    numbered = names.join(numbers.withColumnRenamed("nm", "same"), F.col("nm").eqNullSafe(F.col("same"))).select("actor_id", "name")
    known = credit_multiplicity(roles).join(numbered, "actor_id")
    shared = F.sum(F.col("n_a") * F.col("n_b")).alias("shared_movies")
    by_names = pair_totals(known, "movie_id", "actor_id", ["name"], shared, both=("n",))
    top = by_names.orderBy(F.col("shared_movies").desc(), "name_a", "name_b").limit(k)
    for side, actor in (("name_a", "actor1"), ("name_b", "actor2")):
        top = top.join(numbers.select(F.col("name").alias(side), F.col("nm").alias(actor)), side)
    return top.orderBy(F.col("shared_movies").desc(), "name_a", "name_b").select("actor1", "actor2", "shared_movies")


def costar_pairs_by_id(roles: DataFrame) -> DataFrame:
    """Shared movies for every pair of actor ids credited together, lower id first."""
    am = roles.select("actor_id", "movie_id").distinct()
    pairs = pair_totals(am, "movie_id", "actor_id", ["actor_id"], F.count(F.lit(1)).alias("shared_movies"))
    return pairs.withColumnsRenamed({"actor_id_a": "actor_a", "actor_id_b": "actor_b"})


def genre_means(genres: DataFrame, movies: DataFrame) -> DataFrame:
    """``(genre, mean, about)``: mean rating per non-null genre over joined rows, exact and as a double.

    A genre with an infinite or huge rating has no exact mean.
    """
    return (
        _genre_rating_rows(genres, movies)
        .where(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(rating_sum("rank").alias("s"), F.count("rank").alias("n"), all_exact("rank").alias("exact"), F.avg("rank").alias("about"))
        .where(F.col("n") > 0)
        .select("genre", F.when(F.col("exact"), exact_mean(F.col("s"), F.col("n"))).alias("mean"), "about")
    )


def above_genre_average(genres: DataFrame, movies: DataFrame, k: int = 30) -> DataFrame:
    """The k movie-genre rows whose rating is furthest above their genre's mean.

    The genre means are one row per genre label, aggregated before the join;
    comparison and ordering use the exact mean, only the output is rounded. Within
    a genre the order by margin is the order by rating, so only the first k rows of
    each genre meet the means. Ratings too large for an exact mean are compared as doubles.
    """
    rows = genres.where(F.col("genre").isNotNull()).select("movie_id", "genre")
    rows = rows.join(movies.select("movie_id", "name", "rank"), "movie_id")
    huge = F.when(rating_dec("rank").isNull() & (F.col("rank") > 0), F.col("rank"))
    best = [huge.desc_nulls_last(), rating_dec("rank").desc_nulls_last(), F.col("movie_id")]
    rows = top_k_per_group(rows, ["genre"], best, k, F.col("movie_id"))
    margin = rating_dec("rank") - F.col("mean")
    cand = rows.join(genre_means(genres, movies), "genre").withColumn("margin", margin)
    cand = cand.where(F.coalesce(F.col("margin") > 0, F.col("rank") > F.col("about")))
    about = F.coalesce(F.col("margin").cast("double"), F.col("rank") - F.col("about"))
    top = cand.orderBy(about.desc(), F.col("margin").desc_nulls_first(), "movie_id", "genre").limit(k)
    return top.select("name", "genre", "rank", F.coalesce(round2(F.col("mean")), F.round("about", 2)).alias("genre_avg"))


def top_actors_by_genre(
    actors: DataFrame, roles: DataFrame, movies: DataFrame, genres: DataFrame, min_credits: int = 3, k: int = 5
) -> DataFrame:
    """Per genre, the k actors with the best mean rating among those with enough credits.

    After aggregation there is one row per (genre, actor); the per-genre top-k
    is salted by actor so that a genre holding most credits is ranked by many
    tasks. Actors are looked up after that, too.
    """
    credits = dealt(roles.select("actor_id", "movie_id"), "movie_id").join(movies.select("movie_id", "rank"), "movie_id")
    g = genres.where(F.col("genre").isNotNull()).select("movie_id", "genre")
    per = (
        credits.join(g, "movie_id")
        .groupBy("genre", "actor_id")
        .agg(F.count(F.lit(1)).alias("credits"), mean_rating("rank", 2).alias("avg_rank"))
        .where(F.col("credits") >= min_credits)
        .join(actors.select("actor_id"), "actor_id", "left_semi")
    )
    order = [F.col("avg_rank").desc_nulls_last(), F.col("actor_id")]
    top = top_k_per_group(per, ["genre"], order, k, F.col("actor_id"))
    named = top.join(actors.select("actor_id", full_name().alias("actor_name")), "actor_id")
    return named.select(
        "genre", F.col("place").cast("int"), "actor_id", "actor_name", "credits", "avg_rank"
    ).orderBy("genre", "place")


def movie_cast_size(movies: DataFrame, roles: DataFrame) -> DataFrame:
    """Credits and distinct actors of every movie, zero for movies without credits."""
    per = dealt(roles.select("movie_id", "actor_id"), "movie_id").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("credits"), F.count_distinct("actor_id").alias("distinct_actors")
    )
    return movies.select("movie_id").join(per, "movie_id", "left").select(
        "movie_id",
        F.coalesce("credits", F.lit(0)).cast("bigint").alias("credits"),
        F.coalesce("distinct_actors", F.lit(0)).cast("bigint").alias("distinct_actors"),
    )


def movies_without_genre(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Movies with no genre link at all (a null-genre link still counts)."""
    return movies.select("movie_id", "name").join(genres.select("movie_id"), "movie_id", "left_anti")


def actor_filmography_counts(roles: DataFrame, movies: DataFrame) -> DataFrame:
    """Per actor id: credits, distinct movies and first and last release year.

    An actor's credits in one movie are added up where the movie's credits are, so that
    movies can be counted without telling them apart again.
    """
    y = F.when(F.col("year") != 0, F.col("year"))
    per_movie = (
        _credits_by_movie(roles)
        .join(movies.select("movie_id", y.alias("y")), "movie_id")
        .groupBy("movie_id", "actor_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("y").alias("first"), F.max("y").alias("last"))
    )
    return per_movie.groupBy("actor_id").agg(
        F.sum("n").alias("credits"),
        F.count(F.lit(1)).alias("distinct_movies"),
        F.min("first").alias("first_year"),
        F.max("last").alias("last_year"),
    )


def genre_rating_stats(genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: joined rows, rated rows and min, max and sum of rated ratings."""
    rated = F.col("rank") > 0
    r = F.when(rated, F.col("rank"))
    return _genre_rating_rows(genres, movies).groupBy("genre").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(rated, 1)).alias("rated"),
        F.min(r).alias("min_rank"),
        F.max(r).alias("max_rank"),
        total_rating(r).alias("sum_rank"),
    )


def genre_movie_rank(genres: DataFrame, movies: DataFrame, places: int = 3) -> DataFrame:
    """The top-rated movies of each genre by dense rank; ties share a place.

    Each (genre, rank value) is reduced first, so the ranking window sees one row
    per distinct rating of a genre (at most a hundred or so), not every movie.
    """
    rows = (
        genres.where(F.col("genre").isNotNull())
        .select("genre", "movie_id")
        .distinct()
        .join(movies.where(F.col("rank").isNotNull()).select("movie_id", "rank"), "movie_id")
    )
    levels = rows.select("genre", "rank").distinct()
    w = Window.partitionBy("genre").orderBy(F.col("rank").desc())
    top_levels = levels.withColumn("place", F.dense_rank().over(w)).where(F.col("place") <= places)
    return rows.join(top_levels, ["genre", "rank"]).select(
        "genre", "movie_id", "rank", F.col("place").cast("int")
    )


def yearly_rating_trend(movies: DataFrame) -> DataFrame:
    """Mean rating per release year, a five-year moving mean and the previous year's count.

    After the per-year aggregate there is one row per year (a few hundred), so
    the windows run over that small table in one partition.
    """
    per_year = (
        movies.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("movies"), mean_rating("rank").alias("avg_rank"))
    )
    # As a double, so that four years before the least possible year is still a number.
    span = Window.orderBy(F.col("year").cast("double")).rangeBetween(-4, 0)
    prev = Window.orderBy("year")
    return per_year.select(
        "year",
        "movies",
        "avg_rank",
        F.avg("avg_rank").over(span).alias("moving_avg"),
        F.lag("movies").over(prev).alias("prev_year_movies"),
    )


def movies_in_both_genres(genres: DataFrame, first: str = "Drama", second: str = "Romance") -> DataFrame:
    """Movie ids linked to both labels (exact text)."""
    g = genres.where(F.col("genre").isin(first, second)).groupBy("movie_id")
    return g.agg(F.count_distinct("genre").alias("k")).where(F.col("k") == 2).select("movie_id")


def movie_documents(movies: DataFrame, genres: DataFrame, roles: DataFrame) -> DataFrame:
    """``(movie_id, doc)``: each movie with its sorted genres and cast ids as JSON."""
    g = (
        genres.where(F.col("genre").isNotNull())
        .groupBy("movie_id")
        .agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    )
    c = roles.groupBy("movie_id").agg(F.array_sort(F.collect_set("actor_id")).alias("actor_ids"))
    m = movies.select("movie_id", "name", "year", "rank").join(g, "movie_id", "left").join(c, "movie_id", "left")
    doc = F.to_json(
        F.struct(
            "movie_id",
            "name",
            "year",
            "rank",
            F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
            F.coalesce("actor_ids", F.array().cast("array<bigint>")).alias("actor_ids"),
        ),
        {"ignoreNullFields": "false"},
    )
    return m.select("movie_id", doc.alias("doc"))


def genre_cooccurrence(genres: DataFrame) -> DataFrame:
    """Movies per pair of genres given together, lower label first."""
    mg = genres.where(F.col("genre").isNotNull()).select("movie_id", "genre").distinct()
    a = mg.select("movie_id", F.col("genre").alias("genre_a"))
    b = mg.select("movie_id", F.col("genre").alias("genre_b"))
    return (
        a.join(b, (a.movie_id == b.movie_id) & (a.genre_a < b.genre_b))
        .groupBy("genre_a", "genre_b")
        .agg(F.count(F.lit(1)).alias("movies"))
    )


def actor_genre_profile(roles: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct movies per (actor, genre)."""
    mg = genres.where(F.col("genre").isNotNull()).select("movie_id", "genre").distinct()
    rows = _credits_by_movie(roles).distinct().join(mg, "movie_id").select("actor_id", "genre")
    return rows.repartition(task_count(roles), "actor_id", "genre").groupBy("actor_id", "genre").agg(F.count(F.lit(1)).alias("movies"))


def role_name_frequency(roles: DataFrame, k: int = 50) -> DataFrame:
    """The k most common role names, trimmed and lower-cased."""
    name = F.lower(strip_ws("role"))
    counted = (
        roles.select(name.alias("role_name"))
        .where(F.col("role_name").isNotNull() & (F.col("role_name") != ""))
        .groupBy("role_name")
        .agg(F.count(F.lit(1)).alias("credits"))
    )
    return counted.orderBy(F.col("credits").desc(), "role_name").limit(k)


def movies_filtered(
    movies: DataFrame,
    genres: DataFrame,
    year_from: int = 1990,
    year_to: int = 1999,
    genre_in: tuple[str, ...] = ("Drama", "Comedy"),
    title_word: str = "the",
) -> DataFrame:
    """Movies in a year range, with one of the given genres, whose title contains a word."""
    m = movies.where(
        F.col("year").between(year_from, year_to) & F.lower("name").contains(title_word.lower())
    ).select("movie_id", "name", "year", "rank")
    g = genres.where(F.col("genre").isin(*genre_in)).select("movie_id")
    return m.join(g, "movie_id", "left_semi")


def catalog_coverage(movies: DataFrame, genres: DataFrame, roles: DataFrame) -> DataFrame:
    """Genre links and credits per movie, zero when none."""
    g = genres.groupBy("movie_id").agg(F.count(F.lit(1)).alias("genre_rows"))
    r = roles.groupBy("movie_id").agg(F.count(F.lit(1)).alias("credit_rows"))
    return (
        movies.select("movie_id")
        .join(g, "movie_id", "left")
        .join(r, "movie_id", "left")
        .select(
            "movie_id",
            F.coalesce("genre_rows", F.lit(0)).cast("bigint").alias("genre_rows"),
            F.coalesce("credit_rows", F.lit(0)).cast("bigint").alias("credit_rows"),
        )
    )


def decade(year_col="year"):
    """Year with the remainder of division by ten dropped (2009 -> 2000); null stays null."""
    y = F.col(year_col) if isinstance(year_col, str) else year_col
    return (y - y % 10).cast("bigint")


def genre_decade_matrix(genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Joined rows per (genre, decade) for every pair of seen genres and decades.

    Counts come from one aggregate; the full grid is the cross product of two
    small distinct sets (labels and decades), whose sizes are bounded by the
    label vocabulary and the calendar, then left-joined to the counts.
    """
    rows = genres.select("movie_id", "genre").join(movies.select("movie_id", "year"), "movie_id")
    rows = rows.select("genre", decade().alias("decade"))
    counts = rows.where(F.col("genre").isNotNull() & F.col("decade").isNotNull()).groupBy("genre", "decade").agg(
        F.count(F.lit(1)).alias("movies")
    )
    gs = rows.where(F.col("genre").isNotNull()).select("genre").distinct()
    ds = rows.where(F.col("decade").isNotNull()).select("decade").distinct()
    grid = gs.crossJoin(F.broadcast(ds))
    return grid.join(counts, ["genre", "decade"], "left").select(
        "genre", "decade", F.coalesce("movies", F.lit(0)).cast("bigint").alias("movies")
    )


def actors_without_credits(actors: DataFrame, roles: DataFrame) -> DataFrame:
    """Actors that appear in no credit."""
    return actors.select("actor_id", "first_name", "last_name", "gender").join(
        roles.select("actor_id"), "actor_id", "left_anti"
    )


# Public-rating bands (band, low, high): unrated is exactly 0.0; the others are
# half-open [low, high) except that 10.0 falls in the top band.
RANK_BANDS = [("unrated", 0.0, 0.0)] + [(f"{i}-{i + 1}", float(i), float(i + 1)) for i in range(1, 10)]


def rank_band_counts(movies: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """Movies per rating band, with a share of all movies; empty bands included.

    ``bands`` is a small table ``(band, low, high)``; a band with low == high
    holds exactly that value, and the band with the greatest ``high`` includes
    it. Movies in no band fall in 'none'.
    """
    spark = movies.sparkSession
    if bands is None:
        bands = spark.createDataFrame(RANK_BANDS, "band string, low double, high double")
    top = bands.agg(F.max("high").alias("top_high"))
    b = bands.crossJoin(top)
    r = F.col("rank")
    inside = F.when(
        F.col("low") == F.col("high"), r == F.col("low")
    ).otherwise((r >= F.col("low")) & ((r < F.col("high")) | ((F.col("high") == F.col("top_high")) & (r == F.col("high")))))
    m = movies.select("movie_id", "rank")
    banded = m.join(F.broadcast(b), inside & ~F.isnan(r), "left").select(F.coalesce("band", F.lit("none")).alias("band"))
    counts = banded.groupBy("band").agg(F.count(F.lit(1)).alias("movies"))
    total = m.agg(F.count(F.lit(1)).alias("total"))
    listed = bands.select("band", "low", "high").unionByName(
        spark.createDataFrame([("none", None, None)], "band string, low double, high double")
    )
    return (
        listed.join(counts, "band", "left")
        .crossJoin(total)
        .select(
            "band",
            "low",
            "high",
            F.coalesce("movies", F.lit(0)).cast("bigint").alias("movies"),
            F.when(F.col("total") > 0, F.coalesce("movies", F.lit(0)) / F.col("total")).alias("share"),
        )
    )


def remake_title_groups(movies: DataFrame) -> DataFrame:
    """Titles shared by several movies after trimming and lower-casing."""
    t = F.lower(strip_ws("name"))
    y = F.when(F.col("year") != 0, F.col("year"))
    return (
        movies.where(F.col("name").isNotNull())
        .select("movie_id", y.alias("y"), t.alias("normalized_title"))
        .where(F.col("normalized_title") != "")
        .groupBy("normalized_title")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.array_sort(F.collect_list("movie_id")).alias("movie_ids"),
            F.array_sort(F.collect_set("y")).alias("years"),
        )
        .where(F.col("movie_count") >= 2)
    )


def movie_rank_percentile(movies: DataFrame) -> DataFrame:
    """Percentile rank and decile of each rated movie within its release year.

    No window holds a whole year: ranks below a movie come from per-(year,
    rating) counts, and a movie's place among equal ratings of its year from a
    block scan over movie ids. ``pct_rank`` is (r - 1) / (n - 1) with r one
    plus the count of strictly lower ratings; ``decile`` splits the ordered year
    into min(10, n) near-equal groups, larger groups first.
    """
    m = movies.where(F.col("year").isNotNull() & F.col("rank").isNotNull()).select("movie_id", "year", "rank")
    levels = m.groupBy("year", "rank").agg(F.count(F.lit(1)).alias("c"))
    lw = Window.partitionBy("year").orderBy("rank")
    levels = levels.select(
        "year",
        "rank",
        F.coalesce(F.sum("c").over(lw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("below"),
        F.sum("c").over(Window.partitionBy("year")).alias("n"),
    )
    pos = running_totals(m, ["year", "rank"], "movie_id", {"pos": (F.lit(1).cast("bigint"), "sum")})
    j = pos.join(levels, ["year", "rank"])
    n, p = F.col("n"), F.col("below") + F.col("pos")
    b = F.least(n, F.lit(10))
    q = F.floor(n / b)
    rem = n - q * b
    big = rem * (q + 1)
    decile = F.when(p <= big, F.floor((p - 1) / (q + 1)) + 1).otherwise(rem + F.floor((p - big - 1) / q) + 1)
    pct = F.when(n > 1, F.col("below") / (n - 1)).otherwise(F.lit(0.0))
    return j.select("movie_id", "year", "rank", pct.cast("double").alias("pct_rank"), decile.cast("int").alias("decile"))


def actor_name_search(actors: DataFrame, prefix: str = "Mir") -> DataFrame:
    """Actors whose trimmed, lower-cased full name starts with the trimmed, lower-cased prefix."""
    want = prefix.strip().lower()
    fn = full_name()
    return actors.where(F.lower(strip_ws(fn)).startswith(want)).select("actor_id", fn.alias("full_name"))


def movie_genre_list(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Each movie's distinct genre labels, sorted and joined with ', '."""
    g = (
        genres.where(F.col("genre").isNotNull())
        .groupBy("movie_id")
        .agg(F.array_sort(F.collect_set("genre")).alias("labels"))
    )
    return movies.select("movie_id").join(g, "movie_id", "left").select(
        "movie_id",
        F.when(F.col("labels").isNotNull(), F.size("labels")).otherwise(0).cast("bigint").alias("genre_count"),
        F.when(F.size("labels") > 0, F.array_join("labels", ", ")).alias("genre_list"),
    )


def genre_spellings(genres: DataFrame) -> DataFrame:
    """``(genre, chosen)``: each label's group spelling, the most used label of its group."""
    uses = genres.where(F.col("genre").isNotNull()).groupBy("genre").agg(F.count(F.lit(1)).alias("uses"))
    uses = uses.withColumn("canon", fold("genre"))
    best = uses.groupBy("canon").agg(F.min(F.struct((-F.col("uses")).alias("u"), F.col("genre").alias("g"))).alias("b"))
    chosen = best.select("canon", strip_ws(F.col("b.g")).alias("chosen"))
    return uses.join(chosen, "canon").select("genre", "chosen")


def genres_normalized(genres: DataFrame) -> DataFrame:
    """Genre rows with each label replaced by its group's chosen spelling.

    The spelling table has one row per distinct label (the label vocabulary),
    so it is joined back without reshuffling the genre rows when it is small.
    """
    sp = genre_spellings(genres)
    return genres.select("movie_id", "genre").join(sp, "genre", "left").select(
        "movie_id", F.when(F.col("genre").isNull(), F.lit(None)).otherwise(F.col("chosen")).alias("genre")
    )


def gender_share_by_genre(roles: DataFrame, actors: DataFrame, genres: DataFrame) -> DataFrame:
    """Credits per (genre, performer gender); blank or missing gender is 'unknown'.

    Credits are first counted per (movie, gender), then multiplied out by each
    movie's genre rows, so the genre join sees aggregated rows.
    """
    gender = F.upper(strip_ws("gender"))
    gender = F.when(gender.isNull() | (gender == ""), F.lit("unknown")).otherwise(gender)
    per_movie = (
        dealt(roles.select("actor_id", "movie_id"), "actor_id")
        .join(actors.select("actor_id", gender.alias("gender")), "actor_id")
        .select("movie_id", "gender")
        .repartition(task_count(roles), "movie_id")
        .groupBy("movie_id", "gender")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    g = genres.where(F.col("genre").isNotNull()).groupBy("movie_id", "genre").agg(F.count(F.lit(1)).alias("gr"))
    return (
        per_movie.join(g, "movie_id")
        .groupBy("genre", "gender")
        .agg(F.sum(F.col("c") * F.col("gr")).alias("credits"))
    )


def movies_per_year(movies: DataFrame) -> DataFrame:
    """Releases per year value (null and 0 each their own row) and rated releases."""
    rated = F.col("rank") > 0
    return movies.groupBy("year").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count(F.when(rated, 1)).alias("rated"),
        F.avg(F.when(rated, F.col("rank"))).alias("avg_rated_rank"),
    )


def prolific_actors(roles: DataFrame, movies: DataFrame, actors: DataFrame, k: int = 100) -> DataFrame:
    """The k actors credited in the most distinct catalog movies.

    Movies are counted per actor id before they meet the actors, as in :func:`top_actors`.
    """
    per = (
        _credits_by_movie(roles)
        .join(movies.select("movie_id"), "movie_id")
        .distinct()
        .groupBy("actor_id")
        .agg(F.count(F.lit(1)).alias("movies"))
        .join(actors.select("actor_id").distinct(), "actor_id")
    )
    top = per.orderBy(F.col("movies").desc(), "actor_id").limit(k)
    return (
        top.join(actors.select("actor_id", full_name().alias("actor_name")), "actor_id")
        .select("actor_id", "actor_name", "movies")
        .orderBy(F.col("movies").desc(), "actor_id")
    )


def movie_rank_listing(movies: DataFrame) -> DataFrame:
    """Every movie's name and rating, best first, null ratings last."""
    return movies.select("movie_id", "name", "rank").orderBy(F.col("rank").desc_nulls_last(), "movie_id")


#: Pages that end within so many movies are found among these first ones alone.
FIRST_MOVIES = 10_000


def movie_listing_page(movies: DataFrame, page: int = 3, page_size: int = 50) -> DataFrame:
    """One page of :func:`movie_rank_listing`, with 1-based positions.

    The first pages are cut from a top-k, so that not all movies are sorted. For deeper ones that would
    gather all movies before the page in one task, so many tasks sort and number the movies instead.
    """
    start, best = (page - 1) * page_size, [F.col("rank").desc_nulls_last(), F.col("movie_id")]
    if start + page_size <= FIRST_MOVIES:
        top = movie_rank_listing(movies).limit(start + page_size)
        numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*best)).cast("bigint"))
    else:
        numbered = ordered_index(movies.select("movie_id", "name", "rank"), best, "position")
    on_page = (F.col("position") > start) & (F.col("position") <= start + page_size)
    return numbered.where(on_page).select("position", "movie_id", "name", "rank")


def career_gaps(roles: DataFrame, movies: DataFrame) -> DataFrame:
    """Per actor, the longest run of years between two releases, the first of equally long ones.

    Movies without a readable year are left out. Credits are reduced to an actor's years before they
    are put in order, so an actor with very many credits is no larger than others.
    """
    years = _credits_by_movie(roles).join(movies.where("year > 0").select("movie_id", "year"), "movie_id").select("actor_id", "year")
    tasks = task_count(roles)
    years = years.repartition(tasks, "actor_id", "year").distinct().repartition(tasks, "actor_id")
    following = F.lead("year").over(Window.partitionBy("actor_id").orderBy("year"))
    gaps = years.withColumn("gap", F.coalesce(following - F.col("year") - 1, F.lit(0)))
    longest = gaps.groupBy("actor_id").agg(F.max(F.struct("gap", (-F.col("year")).alias("back"))).alias("g"))
    some, year = F.col("g.gap") > 0, -F.col("g.back")
    return longest.select(
        "actor_id", F.col("g.gap").alias("gap_years"), F.when(some, year + 1).alias("gap_from"), F.when(some, year + F.col("g.gap")).alias("gap_to")
    ).orderBy("actor_id")
