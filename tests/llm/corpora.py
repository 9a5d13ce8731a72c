"""Small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row_key",
    "document",
    "rank",
    "variant",
    "host",
    "words",
    "spans",
    "block",
    "kept",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \x0b\x0c\r",
    "one",
    "Two Words",
    "ÉTÉ été ß İ K 😀 \u00a0 \u2003 nul\x00l \x1c \x85",
    "  leading and trailing  ",
]


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_text(seed: int, num_words: int, vocab_size: int = 2000) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "ta", "vo", "zé", "pa", "shu"]

    def random_word() -> str:
        word = "".join(
            syllables[int(digit)] for digit in str(rng.randrange(vocab_size))
        )
        return word + rng.choice([""] * 9 + [".", ","])

    return " ".join(random_word() for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def documents(spark: SparkSession, rows, sources=None) -> DataFrame:
    """Create a documents DataFrame from (id, text) rows, adding columns to test name collisions."""
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.array(sources or [None] * len(rows), pa.string()),
        }
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns)))
