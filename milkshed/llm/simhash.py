"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a binary trie self-join."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, isnull, lit, struct
from xxhash import xxh64_digest

from milkshed.llm.components import connected_components
from milkshed.llm.tasks import (
    join_by_row_key,
    skew_aware_lookup,
    number_duplicate_ids,
    spare_name,
    utf8_bytes,
)
from milkshed.llm.texts import split_overlapping_chunks
from milkshed.llm.trie_join import FINGERPRINT_BITS, SUBTRIE_LEAVES, build_hamming_edges
from milkshed.operators.joins import materialize_lookup
from milkshed.sources.folders import materialize

HASH_SEED = 42


def simhash_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the bitwise majority of the XXH64 hashes of a text's word shingles, as a signed integer.

    A bit is set if more than half of the hashes have it set. Words are split on ASCII whitespace with A to Z
    lowercased, and every occurrence of a shingle counts. A text with fewer than ``shingle_words`` words is
    hashed as a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for chunk in split_overlapping_chunks(text, overlap=shingle_words - 1):
        words = chunk.lower().split()
        shingles = map(
            b" ".join, zip(*[words[offset:] for offset in range(shingle_words)])
        )
        digests = np.frombuffer(
            b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8
        )
        bits = np.unpackbits(digests).reshape(-1, FINGERPRINT_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(bits)
    if not num_shingles and (words := text.lower().split()):
        return int.from_bytes(xxh64_digest(b" ".join(words), HASH_SEED), signed=True)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    subtrie_leaves: int = SUBTRIE_LEAVES,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its full ``text``, and its ``component_id``.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``, and each connected
    component is labelled with its smallest id. Fingerprints are deduplicated first, so exact duplicates add
    no cost to the self-join.

    Null and blank texts share fingerprint 0. Duplicate input rows produce duplicate output rows. A row with a
    null id is connected like any other but never supplies a component's label. Very long texts are hashed in
    chunks. Empty input gives empty output. Other columns are ignored.
    """
    assigned_df = _assign_representatives(
        docs, lit(0), shingle_words, max_distance, subtrie_leaves
    )
    return assigned_df.selectExpr(
        "row.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, the one with the smallest ``doc_id``, from each of the ``simhash_components``.

    Each row is fingerprinted from its own text, even if its id is duplicated. Null ids sort last, and ties on id
    are broken by a hash of the text. Null and blank texts form one component. All columns are returned unchanged.
    """
    dup_index_col = spare_name("repeat")
    numbered_df = number_duplicate_ids(docs, dup_index_col)
    assigned_df = _assign_representatives(
        numbered_df, col(dup_index_col), shingle_words, max_distance, SUBTRIE_LEAVES
    )
    duplicates_df = materialize_lookup(
        assigned_df.filter("row != leader").select("row.doc_id", "row.repeat")
    )
    return join_by_row_key(numbered_df, dup_index_col, duplicates_df, "left_anti").drop(
        dup_index_col
    )


def _assign_representatives(
    docs: DataFrame,
    dup_index: Column,
    shingle_words: int,
    max_distance: int,
    subtrie_leaves: int,
) -> DataFrame:
    """Return each ``row`` key (id and duplicate index), its ``fingerprint`` and its component's smallest key."""

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", dup_index.alias("repeat")
    )
    hashed_df = materialize(
        docs.select(
            row_key.alias("row"), fingerprint_udf(utf8_bytes()).alias("fingerprint")
        )
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min("row").alias("first"), count("*").alias("n")
        )
    )
    connected_df = connected_components(
        build_hamming_edges(distinct_df, max_distance, subtrie_leaves)
    )
    members_df = materialize(
        distinct_df.join(
            connected_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    representatives_df = members_df.groupBy("component").agg(
        F.min("first").alias("leader"), count("*").alias("size")
    )
    assigned_df = skew_aware_lookup(
        members_df, materialize(representatives_df), "component", "size"
    ).select("fingerprint", "leader")
    components_df = distinct_df.join(assigned_df, "fingerprint", "left")
    components_df = components_df.select(
        "fingerprint", "n", coalesce("leader", "first").alias("leader")
    )
    return skew_aware_lookup(hashed_df, materialize(components_df), "fingerprint", "n")
