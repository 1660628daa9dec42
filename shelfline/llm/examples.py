"""Sample a bounded number of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.names import column
from shelfline.llm.batches import sanitize_text
from shelfline.operators.joins import join_lookups
from shelfline.sources.scratch import Scratch

_OVERSAMPLE_MARGIN = 100


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    num_classes: int,
    max_examples: int,
    scratch: Scratch,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return at most ``max_examples`` rows of ``text`` and ``label``, sampled by id hash.

    Labels that are null or outside ``[0, num_classes - 1]`` are ignored. Duplicate ids are resolved
    by taking the rounded mean of their labels and the lexicographically greatest text.
    """
    raw_labels = labels.select(column(id_col), column(label_col).try_cast("int")).toDF(
        "id", "label"
    )
    valid_labels = scratch.keep(
        raw_labels.filter(F.col("label").between(0, num_classes - 1))
        .groupBy("id")
        .agg(F.round(F.avg("label")).cast("int").alias("label"))
        .join(docs.select(column(id_col).alias("id")).distinct(), "id", "semi")
    )
    # Prefilter to the lowest hashes, about twice the sample size, as ranking runs in a single task.
    sample_key = F.xxhash64("id") / 2.0**64 + 0.5
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() <= 2 * max_examples + _OVERSAMPLE_MARGIN
    )
    sampled_labels = candidates.orderBy(sample_key, "id").limit(max_examples)
    texts = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    labelled = join_lookups(texts, scratch.keep(sampled_labels))
    return (
        labelled.groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )
