"""Pipeline from raw documents to packed training sequences, writing Parquet after each stage."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.distributed.scratch import release_tables, scratch_scope
from ledgerhound.llm import stages
from ledgerhound.llm.corpus import load, settled

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, retaining only the latest output on disk."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as retain:
            result = retain(settled(stage(spark, docs, sf_dir)))
        release_tables(docs)
        docs = result
    return docs
