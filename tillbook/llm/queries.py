"""Queries that run the text operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality) and ``benchmark``
(item_id, text). Each query reads its input tables in full.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from tillbook.llm.common.columns import assign_fold
from tillbook.llm.credentials import find_credentials
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.jaccard.join import find_near_duplicate_components
from tillbook.llm.jaccard.shingles import Similarity
from tillbook.llm.line_chunks import remove_repeated_chunks
from tillbook.llm.packing.islands import pack_pieces
from tillbook.llm.packing.pieces import tokenize_into_pieces
from tillbook.llm.pitman_yor.scoring import score_documents
from tillbook.llm.pitman_yor.training import train_language_model
from tillbook.llm.quality import train_quality_model
from tillbook.llm.token_counts import count_tokens

NEAR_DUPLICATE_SIMILARITY = Similarity(width=3, percent=90)
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2_048


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained with one of seven folds ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = assign_fold("doc_id", 7).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained with one of three folds ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = assign_fold("doc_id", 3).eqNullSafe(1)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that also appear in an earlier document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_chunks(docs.select("doc_id", "text"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str = COUNTING_TOKENIZER,
    max_tokens: int = 4_096,
) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those exceeding ``max_tokens``."""
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )
    over_limit = (col("n_tokens") > max_tokens).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str = PACKING_TOKENIZER,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack document pieces into sequences of ``capacity`` tokens and return their positions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path, capacity, with_ids=False), capacity
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its connected component of exact and near duplicates."""
    return find_near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong matches."""
    credentials_df = find_credentials(read_corpus_table(spark, data_dir, "documents"))
    strong_spans = F.filter("spans", lambda span: span["strong"])

    def count_strong_spans(kind: str) -> Column:
        matching_spans = F.filter(strong_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return concat_ws(":", span["kind"], span["start"], span["end"])

        return array_join(transform(spans, format_span), ",")

    return credentials_df.select(
        "doc_id",
        *map(count_strong_spans, ["assign", "access", "hex"]),
        sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a digest of the matched item ids."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
