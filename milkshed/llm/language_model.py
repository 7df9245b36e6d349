"""Score documents with a gated recurrent unit (GRU) language model trained on the corpus itself.

Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. The network
(see ``gru``) reads and predicts symbols. The most frequent words have dedicated symbols. All other words are
hashed to shared symbols by prefix and suffix, and split each symbol's probability in proportion to their
training count plus 0.5. The model thus covers the full vocabulary, which remains a distributed table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from milkshed.llm import gru
from milkshed.llm.tasks import (
    MAX_TASKS,
    number_duplicate_ids,
    broadcast_model,
    utf8_bytes,
)
from milkshed.llm.texts import (
    HASH_MULTIPLIER,
    buffers,
    from_buffers,
    lower_ascii,
    sizes_to_offsets,
    iter_row_slices,
    split_words,
)
from milkshed.sources.folders import materialize

MAX_COMMON_WORDS = 1 << 19
TOKENS_PER_TASK = 1 << 21

_SMOOTHING = 0.5
_MAX_COMMON_WORD_LENGTH = 64
_BYTES_PER_BATCH = 8 << 20


@dataclass(frozen=True)
class NetworkConfig:
    """Network size and training hyperparameters.

    There are ``classes`` classes of ``classes`` symbols each, and half of all symbols are dedicated to single words.
    Training runs for one epoch, split into ``stages``. Within a stage, each task trains a model replica on its own
    documents, unrolled ``window`` steps at a time, and the replicas' weights are then averaged.
    """

    hidden: int = 16
    classes: int = 24
    window: int = 16
    stages: int = 4
    learning_rate: float = 0.03
    seed: int = 0

    @property
    def own_symbols(self) -> int:
        return self.classes**2 // 2


def score_documents(
    docs: DataFrame,
    learn_from: Column | None = None,
    config: NetworkConfig = NetworkConfig(),
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true (all by default), then score the full ``text`` of every row.

    Returns per row: ``doc_id``; ``learned``, whether it was in the training set; ``n_tokens``; ``n_known``, the
    number of tokens seen in training; ``train_tokens``; ``base_score``, the log10 probability under a unigram
    model with add-0.5 smoothing; and ``score``, the log10 probability under the recurrent model.

    Counts for the ``common_words`` most frequent words of up to 64 bytes are broadcast; the rest are joined.
    Only longer words, or words that are rare in training, can skew that join, which adaptive execution handles.

    A null text consists of just the end token. Each row is scored and counted separately, even with null or
    duplicate ids. The hidden state is carried across the whole text, whatever its length. With no training rows,
    all tokens are unknown. An empty input returns an empty result. Other columns are ignored.
    """
    is_training = lit(True) if learn_from is None else coalesce(learn_from, lit(False))
    texts = docs.select(
        "doc_id", is_training.alias("learned"), utf8_bytes().alias("text")
    )
    vocabulary = materialize(_count_words(texts.filter("learned"), config))
    lexicon = _Lexicon(vocabulary, config, common_words)
    encoded = materialize(_encode(texts, lexicon, config))
    weights = _train(encoded.filter("learned"), lexicon, config)

    rare_counts = encoded.select("row", explode("rare_words").alias("word")).join(
        vocabulary, "word"
    )
    rare_correction = F.sum(log10(col("n") / _SMOOTHING + 1))
    rare_counts = rare_counts.groupBy("row").agg(
        count("*").alias("n_rare"), rare_correction.alias("lift")
    )
    log_counts = col("log_counts") + coalesce("lift", lit(0.0))
    total_mass = lexicon.tokens + _SMOOTHING * (lexicon.distinct + 1)
    return (
        _score_symbols(encoded, weights, lexicon.masses)
        .join(rare_counts, "row", "left")
        .select(
            "doc_id",
            "learned",
            "n_tokens",
            (col("n_common") + coalesce("n_rare", lit(0))).alias("n_known"),
            lit(lexicon.tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * math.log10(total_mass)).alias("base_score"),
            (log_counts + col("log_odds")).alias("score"),
        )
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(lower_ascii(texts))


def _hash_spellings(words: pa.Array, config: NetworkConfig) -> np.ndarray:
    """Hash the first two bytes and the last byte of each word to a zero-based shared symbol index."""
    data, offsets = buffers(words)
    starts = offsets[:-1]
    last_positions = offsets[1:] - 1
    first, second, last = (
        data[pos].astype(np.uint64)
        for pos in (starts, np.minimum(starts + 1, last_positions), last_positions)
    )
    hashes = ((first << 16 | second << 8 | last) * HASH_MULTIPLIER >> 32).astype(
        np.int64
    )
    # Trailing punctuation strongly predicts the next word, so such words get a separate symbol range.
    n_shared = config.classes**2 - config.own_symbols
    n_punctuated = n_shared // 4
    return np.where(
        last < ord("A"),
        hashes % n_punctuated,
        n_punctuated + hashes % (n_shared - n_punctuated),
    )


def _count_words(texts: DataFrame, config: NetworkConfig) -> DataFrame:
    """Return each ``word`` with its count ``n`` and ``spelling`` hash. The empty word represents the end token."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_row_slices(batch["text"], 2 * _BYTES_PER_BATCH):
                words, counts = pc.value_counts(
                    _words(batch["text"][rows])[0]
                ).flatten()
                yield pa.record_batch(
                    {
                        "word": words,
                        "spelling": _hash_spellings(words, config),
                        "n": counts,
                    }
                )
                yield pa.record_batch(
                    {"word": [b""], "spelling": [0], "n": [rows.stop - rows.start]}
                )

    partial_counts = texts.select("text").mapInArrow(
        count_batches, "word binary, spelling long, n long"
    )
    return partial_counts.groupBy("word").agg(
        F.min("spelling").alias("spelling"), F.sum("n").alias("n")
    )


class _Lexicon:
    """The bounded, broadcastable part of the vocabulary: the common words and each symbol's smoothed count."""

    def __init__(self, vocabulary: DataFrame, config: NetworkConfig, common_words: int):
        n_dedicated = config.own_symbols
        totals = vocabulary.groupBy("spelling").agg(F.sum("n"), count("*")).collect()
        self.tokens = sum(row[1] for row in totals)
        self.distinct = sum(row[2] for row in totals)
        top_words = _top_words(
            vocabulary.filter(length("word").between(1, _MAX_COMMON_WORD_LENGTH)),
            max(common_words, n_dedicated),
        )
        self.words = top_words["word"].combine_chunks()
        self.counts = top_words["n"].to_numpy()
        self.ends = sum(
            row.n for row in vocabulary.filter(col("word") == lit(b"")).collect()
        )

        # Every symbol gets a 0.5 pseudocount, for an out-of-vocabulary word or for its dedicated word if it has one.
        self.masses = np.full(config.classes**2, _SMOOTHING)
        for spelling, n_tokens, n_distinct in totals:
            self.masses[n_dedicated + spelling] += n_tokens + _SMOOTHING * n_distinct
        counts = np.append(self.ends, self.counts[: n_dedicated - 1])
        spellings = np.append(0, _hash_spellings(self.words[: n_dedicated - 1], config))
        self.masses[: len(counts)] += counts
        np.subtract.at(
            self.masses, n_dedicated + spellings, counts + _SMOOTHING * (counts > 0)
        )


def _top_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` words, most frequent first. A count threshold avoids sorting the full vocabulary."""
    histogram = (
        vocabulary.groupBy("n").count().orderBy(desc("n")).limit(limit).toArrow()
    )
    eligible_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    words = vocabulary.filter(
        col("n") >= int(eligible_counts[-1]) if len(eligible_counts) else lit(False)
    )
    return (
        words.select("word", "n")
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )


def _encode(texts: DataFrame, lexicon: _Lexicon, config: NetworkConfig) -> DataFrame:
    """Encode each row as ``symbols``, with its token count statistics and the ``rare_words`` not in the lexicon."""
    get_lexicon = broadcast_model(texts.sparkSession, lexicon)
    n_dedicated = config.own_symbols

    def encode_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, word_offsets = _words(batch["text"])
        ranks = pc.index_in(words, get_lexicon().words).fill_null(-1).to_numpy()
        symbols = np.where(
            (ranks >= 0) & (ranks + 1 < n_dedicated),
            ranks + 1,
            n_dedicated + _hash_spellings(words, config),
        )
        symbols = np.insert(symbols.astype(np.uint16), word_offsets[1:], gru.END_TOKEN)
        counts = np.insert(
            np.append(get_lexicon().counts, 0)[ranks],
            word_offsets[1:],
            get_lexicon().ends,
        )
        offsets = word_offsets + np.arange(len(word_offsets))
        columns = {
            "symbols": from_buffers(symbols, offsets * symbols.itemsize),
            "n_common": np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64),
            "log_counts": np.add.reduceat(np.log10(counts + _SMOOTHING), offsets[:-1]),
            "rare_words": pa.ListArray.from_arrays(
                sizes_to_offsets(ranks < 0)[word_offsets], words.filter(ranks < 0)
            ),
        }
        return pa.record_batch(
            {name: batch[name] for name in ("doc_id", "learned", "draw")} | columns
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            encode_slice(batch[rows])
            for batch in batches
            for rows in iter_row_slices(batch["text"], _BYTES_PER_BATCH)
        )

    hashed = number_duplicate_ids(texts, "repeat").selectExpr(
        "bigint(doc_id) AS doc_id",
        "learned",
        "xxhash64(doc_id, repeat) AS draw",
        "text",
    )
    added_schema = (
        "symbols binary, n_common long, log_counts double, rare_words array<binary>"
    )
    encoded = hashed.mapInArrow(
        encode_batches, f"doc_id long, learned boolean, draw long, {added_schema}"
    )
    return encoded.withColumn("row", monotonically_increasing_id())


def _unpack_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = buffers(column)
    return data.view(np.uint16), offsets // 2


def _train(encoded: DataFrame, lexicon: _Lexicon, config: NetworkConfig) -> gru.Weights:
    """Train for one epoch. Hashes assign each document's stage, task and order, so retries are deterministic."""
    weights = gru.init_weights(
        lexicon.masses.reshape(config.classes, -1), config.hidden, config.seed
    )
    n_tasks = max(1, math.ceil(lexicon.tokens / config.stages / TOKENS_PER_TASK))
    for stage in range(config.stages):
        stage_docs = encoded.select("draw", "symbols").filter(
            pmod("draw", lit(config.stages)) == stage
        )
        task_id = pmod(xxhash64("draw"), lit(n_tasks)).cast("int")
        partitioned = stage_docs.withColumn("task", task_id).repartitionById(
            min(n_tasks, MAX_TASKS), "task"
        )
        weights = _train_stage(
            partitioned,
            weights,
            config.window,
            config.learning_rate * (1 - stage / config.stages),
        )
    return weights


def _train_stage(
    partitioned: DataFrame, weights: gru.Weights, window: int, learning_rate: float
) -> gru.Weights:
    def train_replica(documents: pa.Table) -> pa.Table:
        symbols, _ = _unpack_symbols(
            documents.sort_by("draw")["symbols"].combine_chunks()
        )
        params = gru.train(weights, symbols, window, learning_rate)
        return pa.table(
            {
                "number": np.arange(len(params)),
                "value": params,
                "tokens": np.full(len(params), len(symbols)),
            }
        )

    replicas = partitioned.groupBy("task").applyInArrow(
        train_replica, "number long, value float, tokens long"
    )
    averaged = (
        replicas.groupBy("number")
        .agg(expr("float(sum(double(value) * tokens) / sum(tokens)) AS value"))
        .toArrow()
    )
    return (
        weights.like(averaged.sort_by("number")["value"].to_numpy())
        if len(averaged)
        else weights
    )


def _score_symbols(
    encoded: DataFrame, weights: gru.Weights, masses: np.ndarray
) -> DataFrame:
    """Add ``log_odds``: the sum of log10(probability / smoothed count) over each document's symbols."""
    log_masses = np.log10(masses)

    @arrow_udf("double")
    def log_odds(documents: pa.Array) -> pa.Array:
        symbols, offsets = _unpack_symbols(documents)
        log_likelihoods = gru.log_likelihoods(weights, symbols, offsets) / math.log(10)
        return pa.array(
            log_likelihoods - np.add.reduceat(log_masses.take(symbols), offsets[:-1])
        )

    new_columns = {
        "log_odds": log_odds("symbols"),
        "n_tokens": expr("length(symbols) DIV 2"),
    }
    return encoded.withColumns(new_columns).drop("symbols", "rare_words")
