"""Tests that token IDs read back from the store match the tokenizer's output exactly."""

import json
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milkshed.llm.queries import TOKENIZER_FILE, token_files
from milkshed.llm.token_store import TokenStore, write_token_store
from milkshed.llm.tokenizing import TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_input_rows, collect_rows

BY_WORDS, BY_BYTES = (
    Path(os.environ["TOKENIZER_DIR"]) / name
    for name in (TOKENIZER_FILE, "byte_bpe_50k.json")
)
TOKENIZER = Tokenizer.from_file(str(BY_WORDS))
ENCODER = TextEncoder(BY_WORDS.read_text(encoding="utf-8"))
FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "the",
    *"aZ 1.'=_\n\x1c\x7f̸́ KİΣ中",
]


def reference_token_ids(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def read_stored_rows(spark, store):
    rows = sorted(collect_rows(store.scan(spark), "position", "doc_id", "start", "ids"))
    assert [position for position, *_ in rows] == list(range(len(rows)))
    assert [row[2] for row in rows] == list(
        accumulate((len(row[3]) // 4 for row in rows), initial=0)
    )[:-1]
    return [(doc_id, np.frombuffer(ids, "<u4").tolist()) for _, doc_id, _, ids in rows]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference(texts):
    assert ENCODER.goes_by_words
    encoded = ENCODER.encode(pa.array([text.encode() for text in texts], pa.binary()))
    assert encoded.to_pylist() == [reference_token_ids(text)[:-1] for text in texts]


def test_whitespace_and_case_sensitive_tokenizer_encodes_whole_texts():
    encoder = TextEncoder(BY_BYTES.read_text(encoding="utf-8"))
    text = "Two  Spaces, kept."
    assert not encoder.goes_by_words
    expected = Tokenizer.from_file(str(BY_BYTES)).encode(text).ids
    assert encoder.encode(pa.array([text.encode()])).to_pylist() == [expected]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed, 60) for seed in range(200)],
        generate_text(0, 60_000),
    ]
    edge_case_rows = [
        {"doc_id": None, "text": "no id"},
        {"doc_id": 3, "text": "one"},
        {"doc_id": -5, "text": "first"},
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts + edge_case_rows)
    ).repartition(3)
    store = write_token_store(
        docs, str(tmp_path / "a store"), str(BY_WORDS), 1, part_bytes=20_000
    )
    expected = sorted(
        [*enumerate(texts), (3, "one"), (-5, "first")], key=lambda row: row[0]
    ) + [(None, "no id")]
    assert read_stored_rows(spark, store) == [
        (doc_id, reference_token_ids(text)) for doc_id, text in expected
    ]

    reopened = TokenStore(str(tmp_path / "a store"))
    assert len(reopened.parts) > 3 and reopened.document(
        150
    ).tolist() == reference_token_ids(texts[150])
    with pytest.raises(KeyError):
        reopened.document(999)
    ((size_with_dictionary,),) = collect_rows(
        store.scan(spark).filter("doc_id BETWEEN 10 AND 209").groupBy().sum("n_bytes")
    )
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(reference_token_ids(text), "<u2")))
        for text in texts[10:210]
    )
    assert size_with_dictionary < 0.8 * size_without_dictionary


def test_skewed_doc_id_is_split_across_parts(spark, tmp_path):
    docs = make_documents_df(spark, [{"doc_id": 7, "text": "x" * 99}] * 400)
    store = write_token_store(docs, str(tmp_path), str(BY_WORDS), 1, part_bytes=10_000)
    assert (
        sum(part.n_docs for part in store.parts) == 400
        and max(part.n_docs for part in store.parts) <= 120
    )


def test_preserves_input_order_when_not_sorting_by_doc_id(spark, tmp_path):
    texts = [generate_text(seed, 1 + seed**2 // 50) for seed in range(100)]
    docs_with_sort_key = make_documents_df(spark, texts).selectExpr(
        "*", "-doc_id % 7 AS turn"
    )
    docs_with_sort_key.repartitionByRange(7, "turn").sortWithinPartitions(
        "turn", "doc_id"
    ).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs")).coalesce(2)
    store = write_token_store(
        docs, str(tmp_path / "store"), str(BY_WORDS), 1, by_doc_id=False
    )
    expected_order = sorted(range(100), key=lambda doc_id: -(doc_id % 7))
    assert read_stored_rows(spark, store) == [
        (doc_id, reference_token_ids(texts[doc_id])) for doc_id in expected_order
    ]


def test_store_rejects_overwrite_and_mismatched_dictionary(spark, tmp_path):
    docs = make_documents_df(spark, ["just one text"])
    assert (
        write_token_store(docs, str(tmp_path), str(BY_WORDS), 70_000).document(0)[-1]
        == 70_000
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), str(BY_WORDS), 1)
    (part,) = tmp_path.glob("*.bin")
    part.write_bytes(
        part.read_bytes().replace(
            bytes.fromhex(read_manifest(tmp_path)["dictionary_sha256"]), bytes(32)
        )
    )
    with pytest.raises(ValueError, match="not written with this store's dictionary"):
        TokenStore(str(tmp_path)).document(0)
    (tmp_path / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="not the one"):
        TokenStore(str(tmp_path))


def read_manifest(store_dir):
    return json.loads((store_dir / "manifest.json").read_text())


def test_empty_input_produces_empty_store(spark, tmp_path):
    assert (
        read_stored_rows(
            spark,
            write_token_store(
                make_documents_df(spark, []), str(tmp_path), str(BY_WORDS), 1
            ),
        )
        == []
    )


def test_token_files_match_reference_on_sample_data(spark, small_dir):
    docs = sorted(
        (row["doc_id"], reference_token_ids(row["text"]))
        for row in read_input_rows(small_dir, "documents")
    )
    starts = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(docs, starts)
    ]
    assert_same_rows(
        token_files(spark, small_dir).select(
            "doc_id", "start", "n_tokens", "ids_crc32"
        ),
        expected,
    )
