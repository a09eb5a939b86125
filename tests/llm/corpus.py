"""Synthetic text generation and comparison helpers shared by the corpus tests."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = "row doc version hash node size count block number draw origin parsed fingerprint _salt _0 a.b".split()


def random_text(seed: int, n_words: int, vocab_size: int = 3000) -> str:
    """Generate text of random words using the letters b to k."""
    word_ids = random.Random(seed).choices(range(100, 100 + vocab_size), k=n_words)
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "bcdefghijk")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    assert {tuple(row[name] for name in CLASHING_COLUMNS) for row in df.collect()} == {
        tuple(CLASHING_COLUMNS)
    }


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def query_documents(query: str, data_dir: str) -> Counter:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return to_multiset(connection.execute(query).fetchall())


def connected_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low < high:
            labels = [low if label == high else label for label in labels]
    return labels
