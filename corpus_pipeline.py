"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. All stages but the last preserve the input columns, including any extra ones.
Empty input produces empty output. See each operator for its edge-case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from tillbook.llm.decontamination import decontaminate
from tillbook.llm.jaccard.join import drop_near_duplicates
from tillbook.llm.jaccard.shingles import Similarity
from tillbook.llm.line_chunks import remove_repeated_chunks
from tillbook.llm.packing.islands import pack_pieces
from tillbook.llm.packing.pieces import tokenize_into_pieces
from tillbook.llm.quality import train_quality_model
from tillbook.llm.queries import PACKING_TOKENIZER, SEQUENCE_TOKENS, read_corpus_table
from tillbook.sources.scratch import replace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled subset of ``docs`` and drop the rows it rejects.

    Null text is scored as empty, and duplicate rows score the same. With no labels, keep all rows.
    """
    return train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines, drop documents left blank, and update ``n_chars``.

    Rows with no lines removed pass through unchanged, including those with null or empty text.
    """
    passthrough_struct = struct("*").withField("text", lit("")).alias("row")
    deduplicated_df = remove_repeated_chunks(
        docs.select("doc_id", "text", passthrough_struct)
    )
    is_modified = col("removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, n_chars).otherwise(col("row.n_chars"))
        )
    filtered_df = deduplicated_df.filter(~is_modified | col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard >= 80% on five-word shingles).

    Rows with no words or a null id are kept, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, Similarity(width=5, percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its sequence and offset. Null text counts as empty."""
    pieces_df = tokenize_into_pieces(
        docs, PACKING_TOKENIZER, SEQUENCE_TOKENS, with_ids=False
    )
    return pack_pieces(pieces_df, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result under ``spark.checkpoint.dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = replace(docs, stage(spark, docs, sf_dir), name)
    return docs
