"""Helpers for generating synthetic test documents."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.sources.literals import create_literal_df

# Null, blank and very short texts, unusual whitespace, and non-Latin characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n\n",
    "x",
    "É é\u00a0É\u2003ǅ \x1c\x00",
    "😀 𝒜𝒜 日本語\r\n",
    "a\nb\n",
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "start end count first row block shard size words digest cohort vector kind token rule a.b".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(n_words: int, seed: object) -> str:
    """Generate ``n_words`` words from random syllables. Different seeds produce distinct sentences."""
    rng = random.Random(str(seed))
    syllables = "an ber cho dé ek fu gil ha is jo ku lem mo nä or pi".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    for i in range(0, n_words, 12):
        words[i], words[i - 1] = words[i].capitalize(), words[i - 1] + "."
    return " ".join(words)


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(["foo", "bar"])
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text, lang, source)`` rows with up to three partitions."""
    return create_literal_df(
        spark, list(rows), "doc_id bigint, text string, lang string, source string"
    ).coalesce(3)


def documents(spark: SparkSession, texts: Mapping[int | None, str | None]) -> DataFrame:
    """Create a documents DataFrame from an id-to-text mapping, with a single language and source."""
    return table(spark, [(doc_id, text, "en", "web") for doc_id, text in texts.items()])


def add_edge_cases(docs: DataFrame) -> DataFrame:
    """Add duplicate rows, an all-null document, and extra columns with conflicting names."""
    null_row_df = table(docs.sparkSession, [(None, None, None, None)])
    combined_df = docs.union(docs.filter("doc_id % 3 = 0")).union(null_row_df)
    return combined_df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id
