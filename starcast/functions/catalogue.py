"""Column expressions for parsing movie titles and genres."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    expr,
    split,
    transform,
    trim,
)


def release_year(title: str) -> Column:
    """Extract the year from the four ASCII digits before the title's last character, as in ``Alpha (1995)``.

    Parsing is purely positional: the parentheses and the year range are not validated. Returns null
    if the title does not have four digits at that position.
    """
    digits = f"substring({title}, -5, 4)"
    return expr(
        f"CASE WHEN {digits} RLIKE '[0-9]{{4}}' THEN try_cast({digits} AS INT) END"
    )


def genre_labels(genres: str) -> Column:
    """Split a pipe-delimited string such as ``Caper|Farce`` into distinct, trimmed, non-empty labels."""
    return array_distinct(
        array_remove(transform(split(genres, r"\|"), lambda label: trim(label)), "")
    )
