"""Binary storage for token ids, compressed per document with a shared zstandard dictionary.

A store is a directory containing:

* ``dictionary.zstd``: the dictionary, trained on the serialized token ids of a sample of the documents.
* ``NAME.bin``, one per part: ``MAGIC``, the dictionary's SHA-256, and then one zstandard frame per document,
  containing its token ids as little-endian unsigned integers.
* ``NAME.idx``, in Parquet: each document's ``doc_id``, its frame's ``offset`` and ``n_bytes``, and ``n_tokens``.
* ``manifest.json``: the dictionary's hash, the token id dtype, and the ordered list of parts.

The manifest is written last and lists only the output of successful tasks, so a lost executor or an aborted job
never exposes partial data to readers. Random access to a document takes a single small read.
"""

import hashlib
import json
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    spark_partition_id,
    xxhash64,
)

from milkshed.llm.histogram_sort import RANGE_BYTES, compute_balanced_ranges
from milkshed.llm.tasks import number_duplicate_ids, broadcast_model, utf8_bytes
from milkshed.llm.texts import sizes_to_offsets, iter_row_slices, run_starts
from milkshed.llm.tokenizing import TextEncoder
from milkshed.sources.folders import SharedPath

MAGIC = b"MSTOKEN1"
DICTIONARY_FILE = "dictionary.zstd"
MANIFEST_FILE = "manifest.json"
DICTIONARY_BYTES = 112 << 10
SAMPLE_DOCUMENTS = 2000

_MAX_SAMPLE_BYTES = 8 << 10
_SAMPLE_TO_DICTIONARY_RATIO = 10
_LEAST_SAMPLES = 16
_LEAST_DICTIONARY_BYTES = 1 << 10
_COMPRESSION_LEVEL = 3
_TEXT_BYTES_PER_BATCH = 2 << 20
_TOKENS_PER_BATCH = 1 << 21
_MAX_DOC_ID = (1 << 63) - 1
_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


@dataclass(frozen=True)
class PartMetadata:
    """Name and summary statistics of one part (a ``.bin`` file and its ``.idx`` file)."""

    name: str
    n_docs: int
    n_tokens: int
    min_doc_id: int | None
    max_doc_id: int | None


@dataclass(frozen=True)
class PartFormat:
    """Reader and writer for the part files of a store."""

    path: str
    dictionary: bytes
    id_type: str

    @property
    def header(self) -> bytes:
        return MAGIC + hashlib.sha256(self.dictionary).digest()

    def write(self, documents: Iterable[tuple[int | None, np.ndarray]]) -> PartMetadata:
        """Write documents to a uniquely named part, so that attempts of the same task never collide."""
        name = f"part-{uuid.uuid4().hex}"
        fs = _open_directory(self.path)
        entries = []
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dictionary, write_checksum=True
        )
        with fs.open_output_stream(f"{name}.bin", buffer_size=1 << 20) as file:
            offset = file.write(self.header)
            for doc_id, ids in documents:
                size = file.write(compressor.compress(ids))
                entries.append((doc_id, offset, size, len(ids)))
                offset += size
        index = pa.table(list(map(list, zip(*entries))), _INDEX_SCHEMA)
        pq.write_table(index, f"{name}.idx", filesystem=fs)
        id_range = pc.min_max(index["doc_id"]).as_py()
        return PartMetadata(
            name,
            len(index),
            pc.sum(index["n_tokens"]).as_py(),
            id_range["min"],
            id_range["max"],
        )

    def index(self, name: str) -> pa.Table:
        with _open_directory(self.path).open_input_file(f"{name}.idx") as file:
            return pq.ParquetFile(file).read(use_threads=False)

    def read(self, name: str, entries: pa.Table) -> list[np.ndarray]:
        """Return the token ids for consecutive index entries of a part, using a single range read."""
        offsets = entries["offset"].to_pylist()
        sizes = entries["n_bytes"].to_pylist()
        with _open_directory(self.path).open_input_file(f"{name}.bin") as file:
            if file.read(len(self.header)) != self.header:
                raise ValueError(
                    f"{self.path}/{name}.bin was not written with this store's dictionary"
                )
            frames = memoryview(file.read_at(sum(sizes), offsets[0]))
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        bounds = pairwise(accumulate(sizes, initial=0))
        return [
            np.frombuffer(decompressor.decompress(frames[start:end]), self.id_type)
            for start, end in bounds
        ]


def _open_directory(path: str) -> FileSystem:
    fs, base_path = FileSystem.from_uri(path if ":/" in path else os.path.abspath(path))
    return SubTreeFileSystem(base_path, fs)


class TokenStore:
    """Read-only view of a committed token store."""

    def __init__(self, path: str):
        manifest, dictionary = (
            _read_file(path, name) for name in (MANIFEST_FILE, DICTIONARY_FILE)
        )
        manifest = json.loads(manifest)
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {path} is not the one that the store was written with"
            )
        self.format = PartFormat(path, dictionary, manifest["id_type"])
        self.parts = [PartMetadata(**part) for part in manifest["parts"]]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with ``doc_id``, reading and decompressing only its frame."""
        for part in self.parts:
            if (
                part.min_doc_id is not None
                and part.min_doc_id <= doc_id <= part.max_doc_id
            ):
                if len(
                    entries := self.format.index(part.name).filter(
                        pc.field("doc_id") == doc_id
                    )
                ):
                    return self.format.read(part.name, entries[:1])[0]
        raise KeyError(doc_id)

    def scan(self, spark: SparkSession) -> DataFrame:
        """Return one row per document: ``doc_id``, ``position`` (global document index), ``start`` (global token
        offset), ``n_tokens``, ``n_bytes`` (compressed size) and ``ids`` (little-endian unsigned 32-bit integers).
        """
        get_format = broadcast_model(spark, self.format)

        def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part_id in (
                part_id for batch in batches for part_id in batch["id"].to_pylist()
            ):
                name, doc_offset, token_offset = get_part_offsets()[part_id]
                index = get_format().index(name)
                starts = sizes_to_offsets(index["n_tokens"].to_numpy())[:-1]
                for first, end in pairwise(
                    [*run_starts(starts // _TOKENS_PER_BATCH), len(index)]
                ):
                    documents = get_format().read(name, index[first:end])
                    columns = {
                        "doc_id": index["doc_id"][first:end].combine_chunks(),
                        "position": np.arange(first, end) + doc_offset,
                        "start": starts[first:end] + token_offset,
                        "n_tokens": [len(ids) for ids in documents],
                        "n_bytes": index["n_bytes"][first:end].combine_chunks(),
                        "ids": [ids.astype("<u4").tobytes() for ids in documents],
                    }
                    yield pa.record_batch(columns)

        doc_offsets = accumulate((part.n_docs for part in self.parts), initial=0)
        token_offsets = accumulate((part.n_tokens for part in self.parts), initial=0)
        get_part_offsets = broadcast_model(
            spark,
            list(zip([part.name for part in self.parts], doc_offsets, token_offsets)),
        )
        schema = "doc_id long, position long, start long, n_tokens long, n_bytes long, ids binary"
        return spark.range(
            len(self.parts), numPartitions=len(self.parts) or 1
        ).mapInArrow(read_parts, schema)


def _read_file(path: str, name: str) -> bytes:
    with _open_directory(path).open_input_file(name) as file:
        return file.read()


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_doc_id: bool = True,
    part_bytes: int = RANGE_BYTES,
) -> TokenStore:
    """Tokenize each ``text`` in full, append ``end_id``, and write a new store to a directory shared by all executors.

    Documents are sorted by ascending ``doc_id`` and split into parts of about ``part_bytes`` of text. If
    ``by_doc_id`` is false, they keep the order of their input files or partitions and no shuffle is needed.

    A null text is stored as ``end_id`` alone. Null ids sort last. Rows are not deduplicated, and rows with the
    same id are ordered by a hash of their text. Each text is a single frame regardless of its length. Empty input
    produces a store with no parts. Other columns are ignored.
    """
    spark = docs.sparkSession
    output_dir = SharedPath(docs.sparkSession, path)
    if output_dir.names("*"):
        raise FileExistsError(
            f"{path} is not empty, and a token store is never written over"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    texts = docs.select(col("doc_id").cast("long"), utf8_bytes().alias("text"))
    id_type = (
        "<u2"
        if max(end_id, *encoder.tokenizer.get_vocab().values()) < 1 << 16
        else "<u4"
    )
    samples = [
        ids.tobytes()
        for ids in _encode_token_ids(
            encoder, _sample_short_texts(texts), end_id, id_type
        )
    ]
    part_format = PartFormat(output_dir.uri(), _train_dictionary(samples), id_type)
    (output_dir / DICTIONARY_FILE).create_bytes(part_format.dictionary)
    get_encoder_and_format = broadcast_model(
        spark, (TextEncoder(tokenizer_json), part_format)
    )

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, int | None, np.ndarray]]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                ids = _encode_token_ids(
                    get_encoder_and_format()[0],
                    batch["text"][row_slice],
                    end_id,
                    id_type,
                )
                yield from zip(
                    batch["place"][row_slice].to_pylist(),
                    batch["doc_id"][row_slice].to_pylist(),
                    ids,
                )

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_key, documents in groupby(
            encode_documents(batches), key=lambda document: document[0]
        ):
            part = get_encoder_and_format()[1].write(
                document[1:] for document in documents
            )
            yield pa.record_batch(
                {"place": [part_key], "part": [json.dumps(asdict(part))]}
            )

    partitioned = (
        _partition_by_doc_id(texts, part_bytes)
        if by_doc_id
        else _partition_by_input_order(texts)
    )
    written_parts = sorted(
        partitioned.mapInArrow(write_parts, "place string, part string").collect()
    )
    manifest = {
        "dictionary_sha256": hashlib.sha256(part_format.dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        "id_type": id_type,
        "end_id": end_id,
        "parts": [json.loads(row.part) for row in written_parts],
    }
    (output_dir / MANIFEST_FILE).create_text(json.dumps(manifest))
    return TokenStore(part_format.path)


def _partition_by_doc_id(texts: DataFrame, part_bytes: int) -> DataFrame:
    """Range-partition and sort by ``doc_id``, balancing bytes. ``place`` is the part key and sorts in part order."""
    texts = number_duplicate_ids(texts, "repeat")
    sort_key = (
        coalesce("doc_id", lit(_MAX_DOC_ID)),
        expr(f"IF(doc_id IS NULL, repeat, repeat - {_MAX_DOC_ID})"),
    )
    ranges = compute_balanced_ranges(
        texts, *sort_key, length("text") + 1, tolerance=0.2, range_bytes=part_bytes
    )
    partitioned = texts.withColumn(
        "range", ranges.locate(texts.sparkSession, *sort_key)
    ).repartitionById(len(ranges), "range")
    sorted_df = partitioned.sortWithinPartitions(*sort_key)
    return sorted_df.select(
        format_string("%010d", "range").alias("place"), "doc_id", "text"
    )


def _partition_by_input_order(texts: DataFrame) -> DataFrame:
    input_split = (input_file_name(), input_file_block_start(), spark_partition_id())
    return texts.withColumn("place", format_string("%s %020d %010d", *input_split))


def _sample_short_texts(texts: DataFrame) -> pa.Array:
    """Sample up to ``SAMPLE_DOCUMENTS`` short texts. Long texts gain little from a dictionary and would dominate it."""
    short_texts = texts.filter(length("text") <= _MAX_SAMPLE_BYTES).select(
        xxhash64("doc_id", "text").alias("draw"), "text"
    )
    # Compute the hash cutoff first, so that each task does not have to send its own top-N texts.
    cutoff = (
        short_texts.select("draw")
        .orderBy("draw")
        .limit(SAMPLE_DOCUMENTS)
        .agg(F.max("draw"))
        .first()[0]
    )
    return (
        short_texts.filter(col("draw") <= cutoff)
        .orderBy("draw")
        .limit(SAMPLE_DOCUMENTS)
        .toArrow()["text"]
        .combine_chunks()
    )


def _encode_token_ids(
    encoder: TextEncoder, texts: pa.Array, end_id: int, id_type: str
) -> list[np.ndarray]:
    """Return each text's token ids followed by ``end_id``, in the on-disk dtype."""
    encoded = encoder.encode(texts.cast(pa.binary()))
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy().astype(id_type), offsets[1:], end_id)
    return [
        ids[start:end]
        for start, end in pairwise((offsets + np.arange(len(offsets))).tolist())
    ]


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to a raw-content dictionary if there is too little sample data."""
    size = min(sum(map(len, samples)) // _SAMPLE_TO_DICTIONARY_RATIO, DICTIONARY_BYTES)
    if len(samples) < _LEAST_SAMPLES or size < _LEAST_DICTIONARY_BYTES:
        return MAGIC + b"".join(samples)[-DICTIONARY_BYTES:]
    return zstandard.train_dictionary(
        size, samples, k=256, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()
