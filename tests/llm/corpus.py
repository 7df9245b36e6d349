"""Small test corpora. All texts are synthetic, and the unusual and malformed ones are intentional."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["ka", "to", "mi", "ra", "su", "ne", "ho", "yu"],
    "bb": ["sch", "ung", "ver", "keit", "ein", "zu", "lich", "ü"],
    "cc": ["про", "ст", "ни", "ка", "ов", "ть", "же", "мы"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS",
    "1234 5678 !!!",
    "nul\x00byte and no-break spaces \x1c\x85",
    "İstanbul ΣΟΦΟΣ Straße é 😀 中文",
    "a" * 3000,
    "again " * 700,
]


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(f"{seed}")
    words = []
    starts_sentence = True
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        word = word.capitalize() if starts_sentence else word
        starts_sentence = rng.random() < 0.12
        words.append(word + "." * starts_sentence)
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None | dict]
) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0, from texts or dicts of column values."""
    rows = [text if isinstance(text, dict) else {"text": text} for text in texts]
    return make_df(
        spark,
        [{"doc_id": doc_id} | row for doc_id, row in enumerate(rows)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns, or need quoting."""
    column_names = """score lang_pred predicted fingerprint n size shard slot range copy count kept leaks place draw row
        repeat a.b"""
    return docs_df.withColumns({name: lit("mine") for name in column_names.split()})
