"""Benchmark decontamination: detect documents that contain an exact or approximate copy of a test item."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode_outer,
    length,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from milkshed.llm.cgk import PassageIndex
from milkshed.llm.tasks import (
    join_by_row_key,
    number_duplicate_ids,
    broadcast_model,
    spare_name,
    utf8_bytes,
)
from milkshed.llm.texts import iter_chunk_batches, split_words
from milkshed.operators.joins import materialize_lookup, union_by_name
from milkshed.sources.folders import materialize

BLOCK_BYTES = 4 << 20

_LEAKS_TYPE = "array<struct<edit_distance: int, item_id: long>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([("edit_distance", pa.int32()), ("item_id", pa.int64())])
)
_ASCII_PUNCTUATION_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


def split_normalized_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into case-folded words without punctuation, returning the words and each text's offset.

    In scripts that are written without spaces, each character is treated as a word.
    """
    casefolded = [
        text.decode(errors="replace")
        .casefold()
        .encode()
        .translate(_ASCII_PUNCTUATION_TO_SPACES)
        for text in texts
    ]
    normalized = pa.array(casefolded, pa.binary()).view(pa.string())
    normalized = pc.replace_substring_regex(
        normalized, f"({_UNSPACED_SCRIPTS})|{_NON_ASCII_PUNCTUATION}", r" \1 "
    )
    return split_words(normalized)


class BenchmarkIndex:
    """A word-level approximate match index over one block of benchmark items."""

    def __init__(
        self,
        item_ids: np.ndarray,
        words: pa.Array,
        lengths: np.ndarray,
        rate: float,
        recall: float,
    ):
        encoded = words.dictionary_encode()
        max_edits = (lengths * rate + 1e-9).astype(int)
        self._item_ids = item_ids.tolist()
        self._vocabulary = encoded.dictionary
        self._longest_quote = int((lengths + max_edits).max())
        self._index = PassageIndex(
            encoded.indices.to_numpy() + 1, lengths, max_edits, recall, seed=0
        )

    def leaks(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        """Return, for each text, the (edit distance, item id) of every matching benchmark item."""
        distances = [{} for _ in range(len(texts))]
        # Each word lookup scans the whole vocabulary, so scale the batch size with it to amortize the cost.
        batch_bytes = max(1 << 19, 64 * len(self._vocabulary))
        prev_row, overlap = None, None
        for rows, batch in iter_chunk_batches(texts, batch_bytes):
            words, offsets = split_normalized_words(batch)
            symbols = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1
            if rows[0] == prev_row:
                # This text continues from the previous batch; prepend its tail, as a match may span the boundary.
                symbols = np.concatenate([overlap, symbols])
                offsets[1:] += len(overlap)
            prev_row = rows[-1]
            overlap = symbols[offsets[-2] :][-self._longest_quote :]
            for chunk_idx, item_idx, distance in self._index.find(symbols, offsets):
                min_distances = distances[rows[chunk_idx]]
                min_distances[item_idx] = min(
                    distance, min_distances.get(item_idx, distance)
                )
        return [
            [
                (distance, self._item_ids[item_idx])
                for item_idx, distance in min_distances.items()
            ]
            for min_distances in distances
        ]


@dataclass(frozen=True)
class ContaminationSearch:
    """Match criteria and search settings for detecting benchmark contamination.

    A text matches an item if a contiguous span of its words can be obtained by inserting, deleting or
    substituting at most ``max_edit_rate`` of the item's words, ignoring case and punctuation. A window sized
    to the item slides over the text word by word; windows that collide with the item under the CGK embedding
    (see ``cgk``) are then verified exactly. There are no false positives, exact copies are always found, and
    the number of hash tables is chosen to reach ``target_recall`` on copies with the maximum number of edits.

    Items with a null ``item_id`` or fewer than ``min_words`` words are uninformative and are skipped. Items
    are deduplicated by ``text``, keeping the smallest id. The benchmark is indexed and broadcast in blocks
    of about ``block_bytes``, one at a time, and each block scans the texts once.
    """

    max_edit_rate: float = 0.1
    target_recall: float = 0.95
    min_words: int = 5
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not (0 <= self.max_edit_rate <= 0.25 and 0 < self.target_recall < 1):
            raise ValueError(
                "max_edit_rate must lie in [0, 0.25] and target_recall in (0, 1)"
            )

    def with_leaks(
        self, docs: DataFrame, benchmark: DataFrame, output_col: str
    ) -> DataFrame:
        """Add a column with the ``edit_distance`` and ``item_id`` of each matching item, closest first."""
        valid_items = benchmark.filter("item_id IS NOT NULL")
        items = materialize(
            valid_items.groupBy(utf8_bytes().alias("text")).agg(
                F.min("item_id").alias("item_id")
            )
        )
        num_blocks = math.ceil(
            (items.agg(F.sum(length("text"))).first()[0] or 0) / self.block_bytes
        )
        if num_blocks <= 1:
            return docs.withColumn(output_col, sort_array(self._leaks_of(items)))

        repeat_col = spare_name("repeat")
        matches_col = spare_name("found")
        block_matches = []
        numbered = number_duplicate_ids(docs, repeat_col)
        for block in range(num_blocks):
            leaks = self._leaks_of(
                items.filter(pmod(xxhash64("text"), lit(num_blocks)) == block)
            )
            exploded = numbered.select(
                "doc_id",
                col(repeat_col).alias("repeat"),
                explode_outer(leaks).alias("leak"),
            )
            block_matches.append(materialize(exploded.filter("leak IS NOT NULL")))
        matches_by_row = materialize_lookup(
            union_by_name(block_matches)
            .groupBy("doc_id", "repeat")
            .agg(collect_list("leak").alias(matches_col))
        )
        joined = join_by_row_key(numbered, repeat_col, matches_by_row, "left")
        return joined.withColumn(
            output_col, sort_array(coalesce(matches_col, array()))
        ).drop(repeat_col, matches_col)

    def _leaks_of(self, block: DataFrame) -> Column:
        items = block.toArrow().sort_by("text")
        words, offsets = split_normalized_words(items["text"].to_pylist())
        lengths = np.diff(offsets)
        if not (has_min_words := lengths >= max(self.min_words, 1)).any():
            return array().cast(_LEAKS_TYPE)
        item_ids = items["item_id"].to_numpy()[has_min_words]
        words = words.filter(np.repeat(has_min_words, lengths))
        index = BenchmarkIndex(
            item_ids,
            words,
            lengths[has_min_words],
            self.max_edit_rate,
            self.target_recall,
        )
        get_index = broadcast_model(block.sparkSession, index)

        @arrow_udf(_LEAKS_TYPE)
        def find_leaks(texts: pa.Array) -> pa.Array:
            return pa.array(get_index().leaks(texts), _LEAKS_ARROW_TYPE)

        return find_leaks(utf8_bytes())


def find_contamination(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Run a ``ContaminationSearch`` with these settings on each full ``text``, adding ``leaks`` and ``contaminated``.

    Null and empty texts are clean, as is every text if the benchmark is empty. Very long texts are searched in
    overlapping chunks, and ties in edit distance are ordered by item id. All rows, including duplicates, and all
    other columns are preserved; existing columns with the two output names are overwritten. Empty input gives
    empty output. If the benchmark fits in one block, the documents are not shuffled.
    """
    docs_with_leaks = ContaminationSearch(**settings).with_leaks(
        docs, benchmark, "leaks"
    )
    return docs_with_leaks.withColumn("contaminated", size("leaks") > 0)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Return the rows that ``find_contamination`` would not flag, with all their columns unchanged."""
    leaks_col = spare_name("leaks")
    return (
        ContaminationSearch(**settings)
        .with_leaks(docs, benchmark, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )
