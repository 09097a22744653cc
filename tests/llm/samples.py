"""Sample texts for the corpus tests. All texts, including names and addresses, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "Same words.",
    "Same words.",
    "It's  the dog's,   isn't it?  I'LL say\t\tso. \n\n\nWe've  ",
    "trailing space ",
    " leading\r\nwindows\r\n\r\nlines\x0b\x0c.",
    "no break   space  wide 　 \u0085 next line \x1c\x1f",
    "Grüße, ÉTÉ été ́mark ΟΔΟΣ İstanbul Привет, мир. 你好，世界。 नमस्ते 🙂🙂 𝔸𝔹",
    "12345 3.14 ½ ²  1,000,000 a1b2 _under_score_ [x] a|b <b>bold</b>",
    "before<|endoftext|>after  <|endoftext|>\n\n<|startoftext|> <|ENDOFTEXT|>",
    "nul\x00byte ﻿�",
    "!!! ??? ... --- 42",
]

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = """
    id tokens line lines leaf shape count text_hash dropped sketch buckets home first component range record
    prediction label draw place due rows row_hash start ids blocks vector keys
""".split()


def generate_words(
    count: int, seed: int, letters: str = "abcdefghiklmnoprstu"
) -> list[str]:
    """Generate random words of two to nine letters."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def generate_prose(count: int, seed: int) -> str:
    """Generate text of random words with a stop word or phrase before every third one."""
    stop_words = ("the", "a", "is", "of the")
    words = generate_words(count, seed)
    return " ".join(
        word if i % 3 else f"{stop_words[len(word) % 4]} {word}"
        for i, word in enumerate(words)
    )


LONG_TEXTS = [generate_prose(220_000, 99), "ab" * 20_000]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, one whose name needs quoting, and a map column."""
    names = [
        *INTERNAL_COLUMN_NAMES,
        *(f"_{name.upper()}" for name in INTERNAL_COLUMN_NAMES),
        "_lookup_0",
        "_size",
        "odd.name`",
    ]
    return docs.select(
        "*",
        *(F.lit(name).alias(name) for name in names),
        F.create_map(F.lit(1), F.lit(2)).alias("map"),
    )


def assert_extra_columns_preserved(
    result: DataFrame, docs: DataFrame, replaced: Sequence[str] = ()
) -> None:
    """Assert that the result starts with the columns of ``docs`` and that conflicting columns keep their values."""
    assert result.columns[: len(docs.columns)] == docs.columns
    assert len(set(result.columns)) == len(result.columns)
    row = result.first()
    extra_columns = docs.columns[docs.columns.index(INTERNAL_COLUMN_NAMES[0]) : -1]
    assert all(row[name] == name for name in extra_columns if name not in replaced)
