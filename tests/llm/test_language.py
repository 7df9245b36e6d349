"""Test language identification against a count-based reference, and its accuracy on held-out documents."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from milkshed.llm.language import identify_language, train_language_identifier
from milkshed.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

TRAINING_DOCS = [
    {"text": generate_text(seed, 40, lang), "lang": lang}
    for lang in SYLLABLES
    for seed in range(5 + 20 * (lang == "aa"))
]


@pytest.fixture(scope="module")
def identifier(spark):
    unlabelled_docs = [{"text": generate_text(0, 500, "cc"), "lang": None}]
    return train_language_identifier(
        make_documents_df(spark, TRAINING_DOCS + unlabelled_docs), bits=22
    )


def test_posteriors_match_naive_bayes_over_unhashed_ngrams(identifier):
    def extract_ngrams(text):
        padded = "   " + "".join(
            char if char.isalpha() else " " for char in text.lower()
        )
        return [
            (padded + "  ")[start : start + length]
            for length in (1, 2, 3)
            for start in range(len(padded))
        ]

    joint = {}
    for lang in SYLLABLES:
        lang_texts = [row["text"] for row in TRAINING_DOCS if row["lang"] == lang]
        counts = Counter(ngram for text in lang_texts for ngram in extract_ngrams(text))
        likelihoods = [
            0.999 * counts[ngram] / counts.total() + 0.001 / 2**22
            for ngram in extract_ngrams("i")
        ]
        joint[lang] = len(lang_texts) * math.prod(likelihoods)
    (predicted_lang,), (score,) = identifier.predict(pa.array([b"I"]))
    assert predicted_lang == max(joint, key=joint.get) and score == pytest.approx(
        joint[predicted_lang] / sum(joint.values()), rel=1e-4
    )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, identifier):
    long_text = generate_text(1, 50_000, "aa") + " " + generate_text(2, 120_000, "cc")
    texts = [
        None,
        "",
        " 12 -- 😀",
        generate_text(99, 8, "bb").upper(),
        {"doc_id": None, "text": generate_text(98, 8)},
        long_text,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    result = collect_rows(
        identify_language(docs_df, identifier), "lang_pred", "score", "`a.b`"
    )
    assert [lang for lang, *_ in result] == ["und", "und", "und", "bb", "aa", "cc"]
    assert [round(score, 3) for _, score, _ in result] == [0, 0, 0, 1, 1, 1] and result[
        0
    ][2] == "mine"


def test_handles_ties_and_empty_tables(spark):
    same_text_df = make_documents_df(
        spark, [{"text": "same", "lang": "zz"}, {"text": "same", "lang": "yy"}]
    )
    tied_df = identify_language(same_text_df, train_language_identifier(same_text_df))
    assert collect_rows(tied_df, "lang_pred", "score") == [("yy", 0.5)] * 2
    empty_model = train_language_identifier(make_documents_df(spark, []))
    assert (
        collect_rows(identify_language(same_text_df, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert identify_language(make_documents_df(spark, []), empty_model).collect() == []


def test_held_out_accuracy(spark, medium_dir):
    result_df = document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    ((count, accuracy),) = collect_rows(
        result_df.filter("held_out").selectExpr(
            "count(*)", "avg(int(lang = lang_pred))"
        )
    )
    assert count > 200 and accuracy > 0.98
