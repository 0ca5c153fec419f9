"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir, make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Edge cases for text splitting and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  padded   with\tmixed \n\n white space \n",
    "no\u00a0break \u00a0 and\u2003 wide\u3000\u3000 spaces\x85 \x1c here",
    "Straße İstanbul ÉCOLE 東京 タワー 🙂🙃 e\u0301",
    "nul\x00byte it's we'll 'd 1234567 3.14 !!! <|endoftext|>",
    "x" * 70_000,
    "ab " * 30_000,
]

EDGE_CASE_BATCHES = st.lists(
    st.text(" \n\t\r\xa0\x85\u2003\u3000\u1680\x1c'stlrea1.,é東À", max_size=30),
    max_size=8,
)

# Column names that operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "document document_key row place copy copies size weight target chance block lot hash chunk "
    "recipe keeper kept group fingerprint bucket mask guess ticket sender lane start ends number "
    "count terms ids spans host first.name"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 400) -> str:
    """Generate lines of random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary * rng.random() ** 2) for _ in range(num_words))
    return "".join(f"w{word_id}" + rng.choice("       \n") for word_id in word_ids)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, rows with null, negative or duplicate IDs, and duplicate rows."""
    rows = list(enumerate(EDGE_CASE_TEXTS, start=1000))
    duplicate_text = generate_text(-1, 60)
    rows += [
        (None, duplicate_text),
        (None, generate_text(-2, 40)),
        (None, None),
        (-5, generate_text(-3, 30)),
    ]
    return rows + [
        (2000, duplicate_text),
        (2000, duplicate_text),
        (2000, generate_text(-4, 50)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def documents(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(make_df(spark, schema, rows).repartition(3))


def load_sample_documents(scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/documents.parquet").to_pylist()


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def has_no_python_udfs(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(marker in plan for marker in ("Python", "Pandas", "Arrow"))
