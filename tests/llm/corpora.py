"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.core.ragged import Ragged

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "mi", "to", "ru", "shi", "no", "ya", "ke", "su", "ha"],
    "br": ["bro", "gna", "est", "orm", "ull", "dre", "vad", "isk", "eng", "alt"],
    "zé": ["zé", "quo", "liè", "fau", "çin", "oux", "phé", "jà", "bli", "wez"],
}

# Column names that collide with the operators' internal columns or that need quoting.
CLASHING_NAMES = [
    "key",
    "row",
    "count",
    "score",
    "start",
    "ids",
    "kept",
    "spans",
    "a.b",
    "c d",
]

Row = tuple[int | None, str | None]


def words(seed: int, num_words: int, language: str = "ka") -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, language: str = "ka") -> str:
    """Generate ``num_words`` random words, grouped into eleven-word sentences."""
    tokens = words(seed, num_words, language)
    return " ".join(
        " ".join(tokens[i : i + 11]).capitalize() + "." for i in range(0, num_words, 11)
    )


def make_edge_case_rows() -> list[Row]:
    """Return duplicate rows, null and duplicate ids, and null, empty, blank, unusual and long texts."""
    return [
        (5, generate_text(1, 90)),
        (5, generate_text(1, 90)),
        (5, generate_text(2, 70)),
        (None, generate_text(3, 80)),
        (None, None),
        (-(2**62), None),
        (2**62, ""),
        (7, " \t\r\n\x0b\x0c "),
        (8, "1234 ... ?!"),
        (9, "naïve 日本語のテキスト 🙂   x\x00y it's <|endoftext|> "),
        (10, generate_text(4, 60_000)),
        (11, "a" * 5_000),
    ]


def table(
    spark: SparkSession, rows: Sequence[Row], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and the columns in ``CLASHING_NAMES``."""
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(
            num_partitions
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CLASHING_NAMES``."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def to_ragged(texts: Iterable[str | None]) -> Ragged:
    """Convert texts to the ragged array format used inside Spark tasks."""
    return Ragged.from_arrow(pa.array(list(texts), pa.string()))


def plain_words(text: str | None) -> list[bytes]:
    """Split text into words on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def reference_shingles(tokens: Sequence[bytes], width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles. Shorter non-empty input yields one shingle."""
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}
