"""Entry points that run each corpus operator on the full tables in a directory, with production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding). Operators that train a model exclude a fixed fraction of
the documents from training and flag them as ``held_out`` for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from milkshed.llm.decontamination import find_contamination
from milkshed.llm.language import identify_language, train_language_identifier
from milkshed.llm.language_model import score_documents
from milkshed.llm.mixing import mix_sources
from milkshed.llm.neighbours import nearest_neighbours
from milkshed.llm.quality import (
    QualityClassifier,
    score_quality,
    train_quality_classifier,
)
from milkshed.llm.sharding import shard_documents
from milkshed.llm.simhash import simhash_components
from milkshed.llm.suffixes import remove_duplicate_substrings
from milkshed.llm.tasks import utf8_bytes
from milkshed.llm.token_store import write_token_store
from milkshed.sources.folders import create_scratch_path
from milkshed.sources.inputs import input_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition the documents if the input files yield too few partitions to use every core."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs
        if docs.rdd.getNumPartitions() >= parallelism
        else docs.repartition(parallelism, "doc_id")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    ).orderBy("query_id", "rank")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, training on 75% of the documents."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    is_held_out = in_fold(4, 2)
    predictions_df = identify_language(
        docs, train_language_identifier(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 2."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    components_df = simhash_components(docs, shingle_words=3, max_distance=2)
    return components_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def fit_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    """Train the quality classifier on ``docs``, excluding the labels of the held-out 20%."""
    return train_quality_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(5, 0))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the 0.3 threshold."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    scored_df = score_quality(
        docs, fit_quality_classifier(spark, docs, data_dir), threshold=0.3
    )
    return scored_df.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the match count, the closest item and its word edit distance."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    contamination_df = find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    closest_match_exprs = [
        f"get(leaks, 0).{name} AS {name}" for name in ("item_id", "edit_distance")
    ]
    return contamination_df.selectExpr(
        "doc_id", "contaminated", "size(leaks) AS n_items", *closest_match_exprs
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight size-balanced shards and return each one's shard, slot, size and text checksum."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(utf8_bytes())
    )
    shard_exprs = [
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    ]
    return shard_documents(docs, shards=8).selectExpr(
        "doc_id", "size", "text_crc32", *shard_exprs
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return removal counts and a hash of the remainder."""
    deduped_df = remove_duplicate_substrings(
        ensure_min_partitions(read_table(spark, data_dir, "documents")), length=50
    )
    return deduped_df.select(
        "doc_id",
        length(utf8_bytes()).cast("long").alias("n_bytes"),
        (length(utf8_bytes()) - length("kept")).cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus at the same size, weighting each source by the square root of its bytes."""
    return mix_sources(read_table(spark, data_dir, "documents"), exponent=0.5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under word-count and recurrent models trained on 80% of the corpus."""
    scores_df = score_documents(
        ensure_min_partitions(read_table(spark, data_dir, "documents")),
        learn_from=~in_fold(5, 1),
    )
    metric_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores_df.selectExpr("doc_id", "NOT learned AS held_out", *metric_cols)


def store_and_audit_tokens(
    docs: DataFrame,
    by_doc_id: bool,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store, read it back, and return each document's position, length and checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    path = output_dir or create_scratch_path(docs.sparkSession, "tokens")
    stored_df = write_token_store(
        docs, path, tokenizer_file, END_OF_DOCUMENT, by_doc_id
    ).scan(docs.sparkSession)
    return stored_df.select(
        "doc_id",
        "start",
        "n_tokens",
        crc32("ids").alias("ids_crc32"),
        "position",
        "n_bytes",
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids in ``doc_id`` order and return per-document metadata read back from the files."""
    return store_and_audit_tokens(
        read_table(spark, data_dir, "documents"), True, output_dir, tokenizer_dir
    )


COMMANDS = {
    job.__name__: job
    for job in (
        embedding_neighbours,
        document_languages,
        near_duplicate_groups,
        document_quality,
        benchmark_contamination,
        document_shards,
        repeated_passages,
        source_mix,
        language_model_scores,
        token_files,
    )
}
