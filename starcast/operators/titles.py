"""Near-duplicate title detection. Duplicate listings split a movie's ratings and its fitted effect."""

from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    regexp_replace,
    split,
    translate,
    trim,
    when,
)

from starcast.operators.joins import lookup
from starcast.operators.ranking import top_k_per_group
from starcast.operators.set_similarity import find_similar_sets
from starcast.storage.scratch import materialize

SIMILARITY_THRESHOLD = Fraction(3, 5)
NGRAM_LENGTH = 3


def normalize_title(title_col: str) -> Column:
    """Lowercase ASCII letters and collapse and trim spaces, preserving the year, punctuation and non-ASCII text."""
    return trim(
        regexp_replace(
            translate(title_col, ascii_uppercase, ascii_lowercase), " +", " "
        )
    )


def find_near_duplicate_titles(
    movies: DataFrame, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return each ``movie_id`` with its ``n_matches``, and the ``match_id`` and ``similarity`` of its best match.

    Two movies match if their titles share at least ``threshold`` of their distinct code point trigrams.
    Ties are broken by the smaller id. Null titles and titles shorter than a trigram match nothing. Identical
    titles are counted and deduplicated before the similarity join, so they generate no extra pairs.
    """
    normalized = movies.select("movie_id", normalize_title("title").alias("name"))
    titles = _aggregate_distinct_titles(
        normalized.filter(f"length(name) >= {NGRAM_LENGTH}")
    )
    ngram_starts_sql = f"sequence(1, size(letters) - {NGRAM_LENGTH - 1})"
    ngrams = expr(
        f"transform({ngram_starts_sql}, start -> array_join(slice(letters, start, {NGRAM_LENGTH}), ''))"
    )
    similar_pairs = find_similar_sets(
        titles.withColumn("letters", split("name", "")), "first_id", ngrams, threshold
    )

    symmetric_pairs_sql = "inline(array(named_struct('own', one, 'far', other), named_struct('own', other, 'far', one)))"
    symmetric_pairs = materialize(
        similar_pairs.selectExpr(symmetric_pairs_sql, "similarity")
    )
    pairs_by_title = lookup(
        symmetric_pairs, titles.selectExpr("first_id AS far", "n_movies")
    ).groupBy(col("own").alias("first_id"))
    closest_match = F.min(_build_match_struct("similarity", "far")).alias("closest")
    match_stats = pairs_by_title.agg(
        F.sum("n_movies").alias("n_similar"), closest_match
    )
    title_matches = titles.join(match_stats, "first_id", "left").select(
        *titles.columns, "n_similar", "closest"
    )
    movie_matches = lookup(normalized, materialize(title_matches))

    exact_match = when(
        col("n_movies") > 1,
        _build_match_struct("1D", "if(movie_id = first_id, second_id, first_id)"),
    )
    return movie_matches.withColumn("best", least("closest", exact_match)).selectExpr(
        "movie_id",
        "coalesce(n_movies - 1, 0) + coalesce(n_similar, 0) AS n_matches",
        "best.movie_id AS match_id",
        "-best.negated AS similarity",
    )


def _aggregate_distinct_titles(normalized: DataFrame) -> DataFrame:
    """Materialize one row per ``name``, with its ``n_movies`` and its two smallest movie ids."""
    counts = normalized.groupBy("name").agg(count("*").alias("n_movies"))
    first_two_by_name = top_k_per_group(normalized, "name", ["movie_id"], 2).groupBy(
        "name"
    )
    smallest_ids = first_two_by_name.agg(
        F.min("movie_id").alias("first_id"), F.max("movie_id").alias("second_id")
    )
    return materialize(counts.join(smallest_ids, "name"))


def _build_match_struct(similarity_sql: str, movie_id_sql: str) -> Column:
    """Build a struct that sorts the best match first: highest similarity, then smallest movie id."""
    return expr(
        f"named_struct('negated', -{similarity_sql}, 'movie_id', {movie_id_sql})"
    )
