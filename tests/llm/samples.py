"""Synthetic documents for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.frames import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key size target repeats weight epoch finish queued row lot shard piece length offset sequence_id node bucket "
    "component fingerprint spans terms entity views odds score keep label block words host path rule verdict "
    "template parsed scores rank query_id distances dimensions resource serial salt outcome count place"
).split()


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Return random words of one to three syllables."""
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, source) tuples, with extra conflicting columns."""
    full_rows = (
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in rows
    )
    return with_conflicting_columns(make_df(spark, full_rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
