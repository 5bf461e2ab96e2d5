"""Small test corpora and reference implementations of shared operator logic. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.tables import create_local_table

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id size count row spans words cut start score term position group rank prediction n_words a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "É é É",
    "12 34",
    "a\x00b \U0001f600",
    "x" * 70_000,
]


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "en"
) -> DataFrame:
    """Create a multi-partition DataFrame of documents with ids starting at 0."""
    rows = [
        (doc_id, text, lang, "made-up", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return create_local_table(spark, rows, DOCUMENT_COLUMNS).repartition(3)


def make_dirty_table(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Duplicate every row, then add a row with a null key and extra columns with conflicting names."""
    null_key_df = df.limit(1).withColumn(key, F.lit(None).cast("bigint"))
    return (
        df.union(df)
        .union(null_key_df)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.collect()
    by_id = {
        row[0]: (
            tuple(row[name] for name in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in rows
    }
    assert len(by_id) == len(rows)
    return by_id


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(2)
        )
    return words


def generate_synthetic_text(rng: random.Random, syllables: str, num_words: int) -> str:
    parts = syllables.split()
    return (
        " ".join(
            "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
        ).capitalize()
        + "."
    )


def find_connected_components(
    neighbours: dict[int, set[int]],
) -> dict[int, tuple[int, int]]:
    """Map each node to its component id (the smallest reachable node) and its degree."""
    component_ids: dict[int, int] = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack.extend(neighbours[node])
    return {node: (component_ids[node], len(neighbours[node])) for node in neighbours}
