"""Language identification using multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from milkshed.llm.tasks import broadcast_model, spare_name, utf8_bytes
from milkshed.llm.texts import sizes_to_offsets, iter_chunk_batches

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 26

_SPACE = ord(" ")
_PLANES_WITH_LETTERS = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharacterNgrams:
    """A feature hasher that maps n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets.

    Text is lowercased, and any character other than a letter or combining mark is treated as a space.
    """

    longest: int = 3
    bits: int = 18

    @cached_property
    def _alphabet(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables giving each code point's normalized form and whether it is a letter."""
        characters = list(map(chr, range(_PLANES_WITH_LETTERS << 16)))
        categories = np.array(
            [unicodedata.category(character)[0] for character in characters]
        )
        lowercase = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )
        return (
            np.where(np.isin(categories, ["L", "M"]), lowercase, np.uint32(_SPACE)),
            categories == "L",
        )

    def batch(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the texts as a sparse feature matrix, and flag those that contain a letter.

        Returns the bucket for every n-gram length and position, the start position of each text, and the flags.
        """
        padding = " " * self.longest
        padded = [padding + text.decode(errors="replace") for text in texts]
        offsets = sizes_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer(
            "".join([*padded, padding]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        normalized, is_letter = (
            table.take(code_points, mode="clip") for table in self._alphabet
        )
        buckets = np.empty((self.longest, offsets[-1]), np.intp)
        hashes = np.zeros(offsets[-1], np.uint32)
        for length in range(self.longest):
            hashes = (
                hashes ^ normalized[length : length + len(hashes)]
            ) * _HASH_MULTIPLIER
            buckets[length] = hashes >> (32 - self.bits)
        return buckets, offsets[:-1], np.logical_or.reduceat(is_letter, offsets[:-1])


@dataclass(frozen=True)
class LanguageIdentifier:
    """A naive Bayes model with a log prior and a row of n-gram bucket log probabilities for each language."""

    ngrams: CharacterNgrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        log_joint = np.tile(self.log_priors[:, None], len(texts))
        has_letter = np.zeros(len(texts), bool)
        for rows, batch in iter_chunk_batches(texts):
            buckets, starts, chunk_has_letter = self.ngrams.batch(batch)
            has_letter[rows[chunk_has_letter]] = True
            for scores, weights in zip(log_joint, self.log_probabilities):
                np.add.at(
                    scores,
                    rows,
                    np.add.reduceat(
                        weights.take(buckets).sum(axis=0), starts, dtype=float
                    ),
                )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=0)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def train_language_identifier(
    docs: DataFrame, longest_ngram: int = 3, bits: int = 18, smoothing: float = 0.001
) -> LanguageIdentifier:
    """Train a model from the n-gram counts of each full ``text`` per ``lang``. Rows with a null ``lang`` are ignored.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over all buckets. Unlike
    a pseudocount, it gives an unseen n-gram the same probability in high- and low-resource languages.
    Only aggregated counts are collected. Raises ``ValueError`` if the model would exceed ``MAX_MODEL_CELLS`` entries.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", utf8_bytes().alias("text")
    )
    max_languages = MAX_MODEL_CELLS >> bits
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"a model with {bits} bits holds at most {max_languages} languages; use fewer bits"
        )
    languages = list(doc_counts)
    get_ngrams = broadcast_model(
        docs.sparkSession, CharacterNgrams(longest_ngram, bits)
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                bucket_counts = np.zeros(1 << bits, np.int64)
                for _, texts in iter_chunk_batches(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    bucket_counts += np.bincount(
                        get_ngrams().batch(texts)[0].ravel(), minlength=1 << bits
                    )
                nonzero = np.flatnonzero(bucket_counts)
                yield pa.record_batch(
                    {
                        "cell": (languages.index(language.as_py()) << bits) + nonzero,
                        "n": bucket_counts[nonzero],
                    }
                )

    cell_counts = (
        labelled.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << bits), np.float32)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    probabilities = (1 - smoothing) * counts / counts.sum(
        axis=1, keepdims=True
    ) + smoothing / (1 << bits)
    log_priors = np.log(
        [doc_count / sum(doc_counts.values()) for doc_count in doc_counts.values()]
    )
    return LanguageIdentifier(
        CharacterNgrams(longest_ngram, bits),
        languages,
        log_priors,
        np.log(probabilities),
    )


def identify_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full ``text``, and ``score``, its probability.

    Texts that are null or contain no letters get ``und`` and 0, as does every text if the model has no languages.
    Ties go to the language that sorts first. Very long texts are scored in chunks and the scores summed. All rows,
    including duplicates, and all other columns are preserved; existing columns with the two output names are
    overwritten. Empty input gives empty output. No shuffle is required.
    """
    get_identifier = broadcast_model(docs.sparkSession, identifier)

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = get_identifier().predict(texts)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    prediction_col = spare_name("verdict")
    predicted = docs.withColumn(prediction_col, predict(utf8_bytes()))
    return predicted.withColumns(
        {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)
