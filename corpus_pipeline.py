"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages but the last return exactly the document columns, so
extra columns are dropped. Empty input produces empty output. See the operator docstrings for how
nulls, empty texts and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from starcast.llm import jobs
from starcast.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from starcast.llm.cotraining import co_train
from starcast.llm.near_duplicates import drop_near_duplicates
from starcast.llm.packing import pack_pieces
from starcast.llm.sanitisation import sanitise
from starcast.storage.scratch import discard, frees_scratch, materialize


@frees_scratch
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier co-trained on the ``labels`` table."""
    model = co_train(docs, read_corpus_table(spark, sf_dir, "labels"))
    return model.score(docs).filter("keep").select(*DOCUMENT_COLUMNS)


@frees_scratch
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


@frees_scratch
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them, and update ``n_chars`` where the text changed."""
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("n_chars"))
    return (
        sanitise(docs.select(*DOCUMENT_COLUMNS))
        .withColumn("n_chars", n_chars)
        .drop("spans")
    )


@frees_scratch
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the mixture weights, emitting each one zero, one or two times."""
    return jobs.build_production_mix(docs).apply(docs)


@frees_scratch
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the pieces of every row, including duplicates, into training sequences with their token ``ids``."""
    packed_df = pack_pieces(jobs.build_production_pieces(docs), jobs.SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_df = materialize(stage(spark, docs, sf_dir))
        discard(docs)
        docs = result_df
    return docs
