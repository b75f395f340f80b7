"""Size-bounded stratified sampling of labelled texts for classifier training."""

from collections import defaultdict
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from ledgerhound.distributed.ordering import first_per_key, top_n_per_key


def sample_texts_by_label(
    examples: DataFrame, max_rows: int, max_chars: int
) -> dict[Any, list[str]]:
    """Deterministically sample texts for each label from ``doc_id, text, label`` rows.

    ``max_rows`` and ``max_chars`` are split equally across labels. Texts are never truncated,
    so a label's last text may exceed its character budget. Rows with a null value or empty
    text are skipped, and duplicate rows are sampled at most once.
    """
    valid_examples = (
        examples.select("doc_id", "text", "label").dropna().filter("text <> ''")
    )
    hashed_examples = valid_examples.select(
        "label", xxhash64("doc_id", "text").alias("draw"), "text"
    )
    num_labels = examples.select("label").dropna().distinct().count()
    if num_labels > max_rows:
        raise ValueError(f"A sample of {max_rows} rows cannot hold {num_labels} labels")
    if not num_labels:
        return {}

    text_lengths = hashed_examples.groupBy("label", "draw").agg(
        F.max(length("text")).alias("chars")
    )
    preceding_chars = F.sum("chars").over(
        Window.partitionBy("label").orderBy("draw")
    ) - col("chars")
    sampled_keys = (
        top_n_per_key(text_lengths, ["label"], ["draw"], max_rows // num_labels)
        .select("label", "draw", preceding_chars.alias("used"))
        .filter(col("used") < max_chars / num_labels)
    )
    sampled_examples = hashed_examples.join(
        broadcast(sampled_keys), ["label", "draw"], "left_semi"
    )
    texts_by_label = defaultdict(list)
    for label, _, text in sorted(
        first_per_key(sampled_examples, ["label", "draw"], ["text"]).collect()
    ):
        texts_by_label[label].append(text)
    return dict(texts_by_label)
