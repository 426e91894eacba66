"""Every ratings job against the same result computed by DuckDB from plain SQL."""

import pytest

from oracle import assert_same
from quarry.plans import ratings

NAMES = [
    "referenced_readers", "rating_matrix", "ratings_cleaning_job", "rating_matrix_stats",
    "ratings_profile_report", "user_rating_histogram", "book_rating_histogram", "top_rated_books",
    "top_active_users", "valid_ratings", "active_band_users", "popular_books", "dense_ratings",
    "dedupe_books", "rating_split", "user_centered_ratings", "user_similarity", "user_neighbors",
    "ubcf_predictions", "ubcf_weighted_predictions", "ubcf_member_predictions", "item_similarity",
    "ibcf_predictions",
    "prediction_matrix", "accuracy_by_user", "ubcf_evaluation", "ibcf_evaluation", "error_histogram",
    "error_histogram_comparison", "model_error_comparison", "recommend_top_n",
    "top10_recommendation_export", "ibcf_top10_recommendation_export",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, folder, name):
    df = getattr(ratings, name)(spark, folder)
    assert_same(df, folder, getattr(ratings, name.upper() + "_SQL"))


def test_histogram_laws(spark, folder):
    raw = spark.read.parquet(f"{folder}/book_ratings.parquet")
    books = ratings.book_rating_histogram(spark, folder).collect()
    assert sum(r.num_ratings * r.bin_size for r in books) == raw.count()
    readers = spark.read.parquet(f"{folder}/readers.parquet")
    users = ratings.user_rating_histogram(spark, folder).collect()
    assert sum(r.num_ratings * r.bin_size for r in users) == raw.join(readers, "user_id").count()


def test_approx_distinct_within_five_percent(spark, folder):
    raw = spark.read.parquet(f"{folder}/book_ratings.parquet")
    exact = {"user": raw.select("user_id").distinct().count(), "isbn": raw.select("isbn").distinct().count()}
    for row in ratings.approx_distinct_keys(spark, folder).collect():
        assert abs(row.n_approx - exact[row.kind]) <= 0.05 * exact[row.kind]
