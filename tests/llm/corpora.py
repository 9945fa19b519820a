"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One",
    "Émile émile İstanbul STRASSE Straße",
    "no\u00a0break\u2003space\x1cseparator\x00zero",
    "😀 日本語のテキスト 🇺🇳 e\u0301",
    "x" * 5000,
    "la " * 300,
]


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    return [
        f"w{rng.randrange(vocab_size)}" + "y" * rng.choice([0, 0, 0, 9])
        for _ in range(n_words)
    ]


def edited(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def documents(spark, texts):
    """Create a multi-partition DataFrame of the texts, with sequential ids starting at 0."""
    return spark.createDataFrame(
        pa.table([list(range(len(texts))), list(texts)], schema=DOCUMENT_SCHEMA)
    ).repartition(3)


def write_tables(output_dir, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_documents(output_dir, texts, **extra_tables: pa.Table) -> str:
    return write_tables(
        output_dir,
        documents=pa.table(
            [list(range(len(texts))), list(texts)], schema=DOCUMENT_SCHEMA
        ),
        **extra_tables,
    )


def collect_by_doc_id(df, *columns: str) -> list:
    """Collect the values of one column, or tuples of several columns, ordered by ``doc_id``."""
    table = df.toArrow().sort_by("doc_id")
    values = [table[column].to_pylist() for column in columns]
    return values[0] if len(values) == 1 else list(zip(*values))
