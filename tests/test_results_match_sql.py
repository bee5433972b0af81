"""Each job's result equals its DuckDB statement over the same tables.

Run over the smallest scale and over the odd tables (nulls, repeated rows,
repeated keys, stray spaces and case in labels).
"""

import re

import pytest

from helpers import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from reelcat.plans import acceptance, audits, catalog, collection

PAIRS = [
    (catalog.avg_genres, catalog.GENRE_MEANS_SQL),
    (catalog.avg_genres_rated_only, catalog.GENRE_RATED_MEANS_SQL),
    (catalog.top_actors, catalog.TOP_ACTORS_SQL),
    (catalog.co_stars, catalog.COSTAR_NAME_PAIRS_SQL),
    (catalog.costar_pairs_by_id, catalog.COSTAR_ID_PAIRS_SQL),
    (catalog.above_genre_average, catalog.ABOVE_GENRE_MEAN_SQL),
    (catalog.top_actors_by_genre, catalog.TOP_ACTORS_PER_GENRE_SQL),
    (catalog.movie_cast_size, catalog.CAST_SIZE_SQL),
    (catalog.movies_without_genre, catalog.MOVIES_WITHOUT_GENRE_SQL),
    (catalog.actor_filmography_counts, catalog.FILMOGRAPHY_COUNTS_SQL),
    (catalog.genre_rating_stats, catalog.GENRE_RATING_SPREAD_SQL),
    (catalog.genre_movie_rank, catalog.GENRE_PODIUM_SQL),
    (catalog.yearly_rating_trend, catalog.YEARLY_TREND_SQL),
    (catalog.movies_in_both_genres, catalog.MOVIES_IN_BOTH_GENRES_SQL),
    (catalog.genre_cooccurrence, catalog.GENRE_PAIRS_SQL),
    (catalog.actor_genre_profile, catalog.ACTOR_GENRE_PROFILE_SQL),
    (catalog.role_name_frequency, catalog.ROLE_NAME_COUNTS_SQL),
    (catalog.movies_filtered, catalog.MOVIE_SEARCH_SQL),
    (catalog.catalog_coverage, catalog.CATALOG_COVERAGE_SQL),
    (catalog.genre_decade_matrix, catalog.GENRE_DECADE_GRID_SQL),
    (catalog.actors_without_credits, catalog.UNCREDITED_ACTORS_SQL),
    (catalog.rank_band_counts, catalog.RANK_BANDS_SQL),
    (catalog.remake_title_groups, catalog.SHARED_TITLES_SQL),
    (catalog.costar_degree, catalog.COSTAR_DEGREE_SQL),
    (catalog.costar_reach, catalog.COSTAR_REACH_SQL),
    (catalog.movie_rank_percentile, catalog.RANK_PERCENTILE_SQL),
    (catalog.movie_genre_list, catalog.GENRE_LISTS_SQL),
    (catalog.gender_share_by_genre, catalog.GENDER_SHARE_SQL),
    (catalog.movies_per_year, catalog.RELEASES_PER_YEAR_SQL),
    (catalog.prolific_actors, catalog.PROLIFIC_ACTORS_SQL),
    (catalog.movie_rank_listing, catalog.RANKED_MOVIES_SQL),
    (catalog.movie_listing_page, catalog.RANKED_MOVIES_PAGE_SQL),
    (catalog.actor_name_search, catalog.NAME_PREFIX_SQL),
    (catalog.genres_normalized, catalog.NORMALIZED_GENRES_SQL),
    (collection.collection_enriched, collection.ENRICHED_COLLECTION_SQL),
    (collection.collection_by_genre, collection.COLLECTION_GENRES_SQL),
    (collection.collection_by_decade, collection.COLLECTION_DECADES_SQL),
    (collection.collection_rating_gap, collection.RATING_GAP_SQL),
    (collection.collection_genre_affinity, collection.GENRE_AFFINITY_SQL),
    (collection.collection_lookup, collection.TAGGED_ENTRIES_SQL),
    (collection.collection_location_summary, collection.LOCATION_SUMMARY_SQL),
    (collection.collection_duplicate_owned, collection.DUPLICATE_OWNED_SQL),
    (collection.collection_activity_by_month, collection.MONTHLY_ACTIVITY_SQL),
    (collection.collection_tag_counts, collection.TAG_COUNTS_SQL),
    (collection.collection_edits_dedup, collection.DEDUPLICATED_EDITS_SQL),
    (collection.collection_edit_lateness, collection.EDIT_LATENESS_SQL),
    (collection.collection_rating_history, collection.RATING_HISTORY_SQL),
    (collection.collection_state_as_of, collection.COLLECTION_AS_OF_SQL),
    (collection.collection_apply_edits, collection.COLLECTION_AFTER_EDITS_SQL),
    (collection.collection_append, collection.APPENDED_ENTRIES_SQL),
    (collection.collection_bulk_delete, collection.COLLECTION_AFTER_DELETE_SQL),
    (collection.collection_bulk_update, collection.NORMALIZED_LOCATIONS_SQL),
    (collection.collection_versions, collection.ENTRY_VERSIONS_SQL),
    (collection.collection_dashboard, collection.DASHBOARD_SQL),
    (catalog.actor_career_gaps, catalog.CAREER_GAPS_SQL),
    (catalog.similar_movies, catalog.SIMILAR_MOVIES_SQL),
    (catalog.duplicate_movie_merge, catalog.SAME_MOVIES_SQL),
    (catalog.catalog_search_index, catalog.WORD_INDEX_SQL),
    (collection.ratings_when_given, collection.RATINGS_WHEN_GIVEN_SQL),
    (collection.collection_monthly_intake, collection.ENTRIES_WITH_OWN_IDS_SQL),
    (acceptance.sql_statements, acceptance.STATEMENT_RESULTS_SQL),
    (audits.foreign_key_audit, audits.ORPHAN_LINKS_SQL),
    (audits.column_profile, audits.COLUMN_PROFILE_SQL),
    (audits.duplicate_credit_audit, audits.REPEATED_CREDITS_SQL),
    (audits.missing_value_report, audits.MISSING_VALUES_SQL),
    (audits.namesake_groups, audits.NAMESAKES_SQL),
    (audits.genre_label_audit, audits.LABEL_VARIANTS_SQL),
    (audits.table_row_counts, audits.TABLE_SIZES_SQL),
]

FOLDERS = ["sf0.001", "odd"]


def _ordered(sql: str) -> bool:
    """True when the statement's outermost query sorts its rows."""
    return re.search(r"ORDER BY[^)]*$", sql.strip(), flags=re.S) is not None


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
def test_job_matches_sql(spark, folder, job, sql):
    path = str(data_dir() / folder)
    got = spark_rows(job(spark, path))
    want = duck_rows(duck(path), sql)
    assert_same_rows(got, want, ordered=_ordered(sql))
