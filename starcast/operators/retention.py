"""User retention between years, estimated from intersections and differences of theta sketches.

A theta sketch retains the smallest hashes of a set. The ratings are scanned once and never shuffled, and
any two years are then compared using two sketches of bounded size, regardless of the number of users.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from starcast.functions.calendar import utc_year
from starcast.sources.tables import filter_rated
from starcast.storage.scratch import materialize

# With 2^17 entries, a count's standard error is at most 0.3% of both years' users; smaller sets are counted exactly.
LG_NOMINAL_ENTRIES = 17


def build_yearly_user_sketches(
    ratings: DataFrame, lg_nominal_entries: int = LG_NOMINAL_ENTRIES
) -> DataFrame:
    """Return one row per UTC ``year`` with a theta sketch of the ``users`` who rated in that year."""
    user_sketch = expr(f"theta_sketch_agg(user_id, {lg_nominal_entries:d}) AS users")
    return filter_rated(ratings).groupBy(utc_year("ts").alias("year")).agg(user_sketch)


def merge_user_sketches(
    sketches_df: DataFrame, lg_nominal_entries: int = LG_NOMINAL_ENTRIES
) -> DataFrame:
    """Union the sketches of each year, for example to merge stored sketches with those of new ratings."""
    return sketches_df.groupBy("year").agg(
        expr(f"theta_union_agg(users, {lg_nominal_entries:d}) AS users")
    )


def estimate_user_retention(sketches_df: DataFrame) -> DataFrame:
    """Estimate the number of retained, gained and churned users for each pair of years in ``sketches_df``."""
    materialized_df = materialize(sketches_df)
    years = lit([year for (year,) in materialized_df.select("year").collect()]).cast(
        "array<int>"
    )
    year_pairs_df = (
        materialized_df.toDF("from_year", "before")
        .withColumn("to_year", explode(years))
        .filter("from_year < to_year")
    )
    return year_pairs_df.join(
        materialized_df.toDF("to_year", "after"), "to_year"
    ).selectExpr(
        "from_year",
        "to_year",
        "theta_sketch_estimate(theta_intersection(before, after)) AS kept_users",
        "theta_sketch_estimate(theta_difference(after, before)) AS gained_users",
        "theta_sketch_estimate(theta_difference(before, after)) AS lost_users",
    )
