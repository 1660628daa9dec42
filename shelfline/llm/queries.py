"""Queries that run the corpus operators over full Parquet tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id,
embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import bpe, language, quality, sharding, top_k, toxicity
from shelfline.llm.batches import sanitize_text
from shelfline.llm.decontamination import find_contamination
from shelfline.llm.near_duplicates import SimHashSettings, find_near_duplicates
from shelfline.llm.repeats import remove_repeated_passages
from shelfline.llm.url_filter import ALLOW, BLOCK, classify_urls
from shelfline.session import literal_frame

NEAR_DUPLICATE_SETTINGS = SimHashSettings(shingle_words=3, max_distance=3)
TOKENIZER_FILE = "word_bpe_49k.json"
# URL filter rules for the crawl: (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``. The table may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Reproducible across engines; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.array_distinct("hits.term").alias("terms"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination, reporting matched items and positions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
        "matches",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(tokenizer_dir)
    )
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.expr("array_join(token_ids::array<string>, ' ')"), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SETTINGS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching URL rule. Unmatched pages are allowed."""
    rules = literal_frame(spark, URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules).drop("url")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    return language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        "bits_per_byte",
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, keeping identical texts adjacent."""
    text = sanitize_text("text")
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    assignments = sharding.assign_shards(
        entries,
        sharding.ShardSettings(shards),
        F.col("size"),
        F.col("text_hash"),
        F.col("doc_id"),
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn(
        "embedding", top_k.quantize(F.col("embedding"), 256)
    )
    return top_k.exact_top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document and flag the well-formed ones, holding out a fifth of the labels.

    The ``quality`` and ``toxic`` labels map to three grades: 0 is low quality, 1 is well-formed
    but toxic, and 2 is well-formed and non-toxic.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    grade = F.expr("CASE quality WHEN 0 THEN 0 WHEN 1 THEN 2 - toxic END")
    ratings = labels.withColumn("grade", grade)
    graded = quality.score_quality(
        docs, quality.fit_quality(docs, ratings, grades=3), min_grade=1
    )
    return graded.select(
        "doc_id",
        held_out.alias("held_out"),
        "expected_grade",
        "tail_probability",
        (F.col("tail_probability") >= 0.5).alias("keep"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages already seen in an earlier document and hash each remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(sanitize_text("text"), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)
