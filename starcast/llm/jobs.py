"""Jobs that run the corpus operators with production settings on a directory of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    floor,
    length,
    sha2,
    size,
    transform,
    when,
)

from starcast.llm import (
    bpe,
    conversations,
    mixing,
    revisits,
    style_tree,
    url_filter,
    warc,
)
from starcast.llm.corpus import read_corpus_table
from starcast.llm.cosine_search import nearest_by_cosine
from starcast.llm.cotraining import co_train
from starcast.llm.hard_negatives import mine_hard_negatives
from starcast.llm.identifiers import IDENTIFIER_KINDS
from starcast.llm.merge_list import MergeList
from starcast.llm.near_duplicates import near_duplicate_classes
from starcast.llm.packing import pack_pieces
from starcast.llm.pivot_search import PivotIndex
from starcast.llm.sanitisation import sanitise
from starcast.llm.tokens import Pieces, tokenize_to_pieces
from starcast.llm.vectors import is_finite
from starcast.storage.scratch import frees_scratch

SITE_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)
SOURCE_WEIGHT_CYCLE = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
NUM_NEIGHBOURS = 5
# Vectors whose id is a multiple of the stride are used as search queries or as hard-negative mining anchors.
QUERY_STRIDE = 50
ANCHOR_STRIDE = 100
INTEGER_SCALE = 256


@frees_scratch
def resolve_revisits(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the web archives under a path and resolve each "not modified" capture to its original content."""
    return revisits.resolve_revisits(warc.read_archives(spark, archive_path))


@frees_scratch
def filter_urls(spark: SparkSession, data_dir: str, list_path: str) -> DataFrame:
    """Check each page's URL against the site rules and a block list (a text file with one URL per line)."""
    block_list = spark.read.schema("url string").text(list_path)
    return url_filter.filter_urls(
        read_corpus_table(spark, data_dir, "pages"), block_list, SITE_RULES
    )


@frees_scratch
def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources and return each document's ``size`` in words, source size and target, and words ``taken``."""
    mix = build_production_mix(read_corpus_table(spark, data_dir, "documents"))
    taken_expr = "size * repeats AS taken"
    return mix.documents.selectExpr(
        "doc_id", "size", "source_size", "target", taken_expr, "source", "repeats"
    )


@frees_scratch
def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and token id checksum."""
    pieces = build_production_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", "ids_crc32"),
        SEQUENCE_TOKENS,
    )


@frees_scratch
def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitise each document and return its identifier counts and digest, all spans, and the sanitised text."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitise(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        "text",
    )


@frees_scratch
def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train on ``labels`` and return each document's per-view scores, combined score and ``keep`` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = co_train(docs, read_corpus_table(spark, data_dir, "labels")).score(docs)
    return scored.select("doc_id", "score", "keep", "content_score", "metadata_score")


@frees_scratch
def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag each cluster's representative."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents")).drop(
        "key"
    )


@frees_scratch
def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for every fiftieth id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_by_cosine(_select_queries(vectors), vectors, NUM_NEIGHBOURS)


@frees_scratch
def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text and its length in code points."""
    extracted = style_tree.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


@frees_scratch
def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five highest inner products for every fiftieth id, quantising each component x to floor(256 x)."""
    vectors = _quantise_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return PivotIndex.build(vectors).search(_select_queries(vectors), NUM_NEIGHBOURS)


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the byte-level tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.encode_texts(
        read_corpus_table(spark, data_dir, "documents"),
        _load_byte_merges(tokenizer_dir),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document and return its token count and digests of the ids and decoded text."""
    decoded = bpe.decode_ids(
        encode_documents(spark, data_dir, tokenizer_dir),
        _load_byte_merges(tokenizer_dir),
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


@frees_scratch
def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine training triplets: five positives for every hundredth id, and five hard negatives per positive."""
    return mine_production_triplets(read_corpus_table(spark, data_dir, "embeddings"))


@frees_scratch
def repair_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation turns after the minimum-cost edits that make user and assistant roles alternate."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return conversations.get_repaired_turns(conversations.repair_conversations(turns))


@frees_scratch
def audit_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's validation errors, repair edits and repair cost."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return conversations.build_repair_report(conversations.repair_conversations(turns))


def mine_production_triplets(vectors: DataFrame) -> DataFrame:
    """Mine hard negatives for every hundredth id of labelled ``vectors``, quantising components to floor(256 x)."""
    quantised = _quantise_embeddings(vectors)
    return mine_hard_negatives(
        quantised.filter(col("vec_id") % ANCHOR_STRIDE == 0), quantised
    )


def build_production_mix(docs: DataFrame) -> mixing.MixResult:
    """Mix ``docs`` with a budget of 1.5 times their word count, cyclic weights 3, 1, 2 and at most two epochs."""
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE),
        MIX_BUDGET_SHARE,
        MAX_EPOCHS,
    )


def build_production_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> Pieces:
    """Tokenize ``docs`` into pieces of at most ``SEQUENCE_TOKENS``, with their ``ids`` and ``ids_crc32`` checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = _tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    return tokenize_to_pieces(
        docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT, word_wise=True
    )


def _select_queries(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_STRIDE == 0)


def _quantise_embeddings(vectors: DataFrame) -> DataFrame:
    quantised = transform(
        "embedding",
        lambda x: when(is_finite(x), floor(x.cast("double") * INTEGER_SCALE)),
    )
    return vectors.withColumn("embedding", quantised)


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _load_byte_merges(tokenizer_dir: str | None) -> MergeList:
    return MergeList.load(_tokenizer_path(tokenizer_dir, BYTE_TOKENIZER_FILE))
