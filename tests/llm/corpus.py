"""Small test corpora. All words, sources and languages are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "sk ald vik orn hel str und ga".split(),
    "south": "ma ri llo ña ci ón te que".split(),
    "east": "ка ли мо ры ту не за ви".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "📈 確認 İK",
    "a\x00b\x0bc\x1cd\x85e",
    "<|endoftext|> é ﬁ  ▁",
]


def random_words(rng: random.Random, count: int, lang: str = "north") -> list[str]:
    """Generate random words: about a third are common one-syllable words, and the rest are rare."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=1 if rng.random() < 0.35 else 4))
        for _ in range(count)
    ]


def random_prose(rng: random.Random, num_sentences: int, lang: str = "north") -> str:
    """Generate random text with ten words per sentence."""
    return " ".join(
        " ".join(random_words(rng, 10, lang)).capitalize() + "."
        for _ in range(num_sentences)
    )


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build a documents table from (doc_id, text, lang, source) tuples. Omitted trailing fields are null."""
    records = [
        dict(zip(SCHEMA.names, row), n_chars=None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return pa.Table.from_pylist(records, SCHEMA)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a documents DataFrame, filling each extra column with its own name."""
    return spark.createDataFrame(table(rows)).selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in extra_columns]
    )


def write_corpus(path: Path, rows: Iterable[tuple]) -> str:
    pq.write_table(table(rows), path / "documents.parquet")
    return str(path)


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Append the edge-case texts, a duplicate of the first row, and a copy of the second row with a null ID."""
    return [*rows, *enumerate(EDGE_CASE_TEXTS, 9000), rows[0], (None, *rows[1][1:])]


def assert_extra_columns_preserved(rows: list, *extra_columns: str) -> None:
    assert rows and all(row[name] == name for row in rows for name in extra_columns)
