"""Small synthetic corpora and the edge cases that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "naïve café 日本語 🙂 İstanbul K \u00a0 no-break\u2003em\x00nul \x1f\x85",
    "a" * 700,
    "ab " * 400,
]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with large, sparse IDs that increase in input order."""
    rows = [(doc_id(index), text) for index, text in enumerate(texts)]
    return table(spark, reversed(rows), "doc_id bigint, text string")


def doc_id(index: int) -> int:
    """Return the ID that `make_documents_df` assigns to the text at this index."""
    return (index - 2) * 10**15


def collect_in_doc_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, ordered by `doc_id`."""
    return [tuple(row) for row in df.orderBy("doc_id").select(*columns).collect()]


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate words of two to four syllables, so that no 5-gram repeats by chance."""
    syllables = "ba ko mi ré su tan vel üx do gri pha len".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_overlapping_texts(
    seed: int, count: int, max_passage_words: int
) -> list[str]:
    """Generate texts that mix new words with passages copied from earlier texts or themselves."""
    rng = random.Random(seed)
    texts = [generate_words(rng, 3 * max_passage_words)]
    for _ in range(count):
        words = generate_words(rng, rng.randint(1, 30))
        for _ in range(rng.randint(0, 3)):
            source = rng.choice([*texts, words])
            start = rng.randrange(len(source))
            words = words + source[start : start + rng.randint(1, max_passage_words)]
            words += generate_words(rng, rng.choice([0, 1, 10]))
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def plain_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    """Tokenize into runs of letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
