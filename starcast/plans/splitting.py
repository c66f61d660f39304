"""Jobs that split the ratings into train, test and validation sets, and audit the splits."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import audits, splits
from starcast.operators.features import with_catalogue
from starcast.operators.partitions import repartition_if_small
from starcast.plans.inputs import load_non_null_ratings
from starcast.sources.tables import read_table, filter_rated
from starcast.storage.scratch import frees_scratch
from starcast.storage.versions import publish


@frees_scratch
def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag an exact, seeded 10% sample of each rating quartile bin as held out."""
    return _split_for_single_pass(splits.stratified_split, spark, data_dir)


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag about 10% of the ratings as held out by hash, so assignments are stable as the table grows."""
    return splits.split_by_hash(read_table(spark, data_dir, "ratings"))


@frees_scratch
def covered_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write development and validation sets such that every validation user and movie occurs in development."""
    holdout = _split_for_single_pass(splits.covered_holdout, spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    datasets = {"development": holdout.development, "validation": holdout.validation}
    return splits.union_splits(
        publish(
            {name: with_catalogue(df, movies) for name, df in datasets.items()},
            output_dir,
        )
    )


@frees_scratch
def holdout_returned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled ratings that are moved back to development because their user or movie would be unseen."""
    return _split_for_single_pass(splits.covered_holdout, spark, data_dir).returned


@frees_scratch
def three_way_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write train, test and validation sets of about 81%, 9% and 10% as separate tables."""
    datasets = _split_for_single_pass(splits.three_way_split, spark, data_dir)
    return splits.union_splits(publish(datasets._asdict(), output_dir))


@frees_scratch
def split_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three splits, and count their rows that are unseen in, or leak from, the train set."""
    return audits.compute_split_balance(
        splits.three_way_split(load_non_null_ratings(spark, data_dir))
    )


def _split_for_single_pass[T](
    split: Callable[..., T], spark: SparkSession, data_dir: str
) -> T:
    """Split the ratings for a single pass. If they are small enough to repartition, materializing beats rehashing."""
    scan = filter_rated(read_table(spark, data_dir, "ratings"))
    ratings = repartition_if_small(scan)
    return split(ratings, read_once=ratings is scan)
