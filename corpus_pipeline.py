"""Pipeline that turns raw documents into a shuffled, weighted mix of token ids for training.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Its result is written
to Parquet and read back, so no stage is recomputed or depends on the executors that ran another.

Every stage reads the full text, treats null text as empty, and evaluates rows with null or duplicate ids
individually. All stages but the last return exactly their input columns, regardless of column names, and empty
input produces empty output. Usage: ``python corpus_pipeline.py run DATA --output-dir TOKENS``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from milkshed.cli import main
from milkshed.llm.decontamination import drop_contaminated
from milkshed.llm.mixing import mix_sources
from milkshed.llm.quality import drop_low_quality
from milkshed.llm.queries import (
    fit_quality_classifier,
    ensure_min_partitions,
    read_table,
    store_and_audit_tokens,
)
from milkshed.llm.simhash import drop_near_duplicates
from milkshed.sources.folders import materialize, create_scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. Keep all documents if there are no labels."""
    docs = ensure_min_partitions(docs)
    return drop_low_quality(
        docs, fit_quality_classifier(spark, docs, data_dir), threshold=0.3
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id in each group of near-duplicates. Null and blank texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain text from a ``benchmark`` item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to weight each source by the square root of its size in bytes, then shuffle them.

    Upsampled documents keep their ids. A null source is treated as a separate source.
    """
    return mix_sources(docs, exponent=0.5, annotate=False)


def tokenize(
    spark: SparkSession, docs: DataFrame, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids in mix order and return a per-row summary of the written data."""
    return store_and_audit_tokens(docs, by_doc_id=False, output_dir=output_dir)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", tokenize),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write the tokens to ``output_dir`` (scratch space by default).

    Each stage's output is deleted once the next stage completes, so at most two occupy scratch space at a time.
    """
    docs = read_table(spark, data_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_dir(spark, name)
        extra_args = [output_dir] if stage is tokenize else []
        docs = materialize(stage(spark, docs, data_dir, *extra_args), stage_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
