"""Cases that once lost or changed data, on small made-up tables."""

from helpers import data_dir
from pyspark.sql import functions as F

from reelcat.functions.columns import lenient_float
from reelcat.operators import catalog
from reelcat.operators.components import connected_components
from reelcat.sources.tables import SCHEMAS, read_table


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_grid_has_genres_and_decades_that_never_meet(spark):
    movies = spark.createDataFrame([(1, 1994), (2, None), (3, 2005)], "movie_id long, year long")
    genres = spark.createDataFrame([(1, "Drama"), (2, "Western"), (3, None)], "movie_id long, genre string")
    grid = {(r["genre"], r["decade"]): r["movies"] for r in catalog.genre_decade_matrix(genres, movies).collect()}
    assert grid == {("Drama", 1990): 1, ("Drama", 2000): 0, ("Western", 1990): 0, ("Western", 2000): 0}


def test_trend_takes_the_least_possible_year(spark):
    movies = spark.createDataFrame([(-(2**63), 5.0), (2000, 7.0)], "year long, rank double")
    assert catalog.yearly_rating_trend(movies).count() == 2


def test_hex_floats_keep_their_digits_and_any_exponent(spark):
    texts = ["0x1.fffffffffffffp0", "0x1p99999999999", "0x1p-99999999999", "-0x1.8p1"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_float(F.col("t"))).collect()]
    assert got == [float.fromhex(texts[0]), float("inf"), 0.0, -3.0]


def test_a_long_chain_settles_in_few_rounds(spark):
    edges = spark.range(2000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("chain", "components of a chain")
    assert connected_components(edges).where("component = 0").count() == 2000
    assert len(jobs.getJobIdsForGroup("chain")) < 400
    spark.sparkContext.setJobGroup("", "")


def test_long_and_tiny_hex_floats(spark):
    texts = ["0x1.fffffffffffffp-1023", "0x1.00000000000008000001p0", "0x1.00000000000008000000p0", "-0x0.0000000000000000123456789abcdef012p+70", "0x1p-1074", "0x1p1023", "0x1p1024"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", lenient_float("t").alias("v")).collect()
    assert {r["t"]: r["v"] for r in got} == {t: float.fromhex(t) if t != "0x1p1024" else float("inf") for t in texts}


def test_ratings_too_large_for_exact_means_are_still_compared(spark):
    movies = spark.createDataFrame([(1, "a", 2000, 8.0), (2, "b", 2000, 1e25), (3, "c", 2000, 2.0), (4, "d", 2000, 4.0)], SCHEMAS["movies"])
    genres = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y"), (4, "y")], SCHEMAS["genres"])
    assert [tuple(r) for r in catalog.above_genre_average(genres, movies).collect()] == [("b", "x", 1e25, 5e24), ("d", "y", 4.0, 3.0)]


def test_deep_pages_continue_the_first_ones(spark, monkeypatch):
    movies = read_table(spark, str(data_dir() / "odd"), "movies")
    first = [catalog.movie_listing_page(movies, page, 70).collect() for page in (1, 4)]
    monkeypatch.setattr(catalog, "FIRST_MOVIES", 0)
    assert [sorted(catalog.movie_listing_page(movies, page, 70).collect()) for page in (1, 4)] == [sorted(rows) for rows in first]
