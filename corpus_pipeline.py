"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes
the full output of the previous stage. All but the last preserve the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.names import column, get_unique_column_name
from shelfline.llm.bpe import encode_texts
from shelfline.llm.decontamination import drop_contaminated
from shelfline.llm.language import fit_languages, filter_known_languages
from shelfline.llm.near_duplicates import drop_near_duplicates
from shelfline.llm.queries import (
    NEAR_DUPLICATE_SETTINGS,
    read_table,
    get_tokenizer_path,
)
from shelfline.llm.repeats import remove_repeated_passages
from shelfline.operators.combine import with_pushdown_barrier
from shelfline.sources.scratch import Scratch


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labelled languages.

    Detection is content-based, so a document with a null or incorrect label may be kept. Null texts
    and texts without letters are dropped. If there are no labels to train on, all rows are dropped.
    """
    return filter_known_languages(docs, fit_languages(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SETTINGS)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty as a result.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged.
    """
    row_col = get_unique_column_name("_row", docs)
    text_col = get_unique_column_name("_text", docs)
    packed = docs.select(
        "doc_id", "text", F.struct(*map(column, docs.columns)).alias(row_col)
    )
    is_fully_removed = F.expr("n_removed > 0 AND n_removed = n_words")
    deduplicated = with_pushdown_barrier(
        remove_repeated_passages(packed), "emptied", is_fully_removed
    ).filter("NOT emptied")
    unpacked = deduplicated.select(
        f"{row_col}.*", F.when(F.col("n_removed") > 0, F.col("text")).alias(text_col)
    )
    n_chars = F.coalesce(
        F.length(text_col).cast(docs.schema["n_chars"].dataType), "n_chars"
    )
    return unpacked.withColumns(
        {"text": F.coalesce(text_col, "text"), "n_chars": n_chars}
    ).drop(text_col)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and the token count, ``n_tokens``. A null text has no tokens."""
    encoded = encode_texts(docs, get_tokenizer_path())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = Scratch(spark)
    for _, stage in STAGES:
        scratch = Scratch(spark)
        with previous_scratch:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        previous_scratch = scratch
    return docs
