"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key node bucket component copy copies count counts digest draw earlier found guess "
    "language origin redacted score size sketch target terms toxic weight with.dot"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words, so that texts with different seeds share no passages."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 80), "en", "a"),
    (1, generate_text(1, 80), "en", "a"),
    (1, generate_text(2, 80), "de", "b"),
    (2, None, None, None),
    (3, "", "en", ""),
    (4, " \t\n\x0b\x0c\r", "en", "a"),
    (5, "Ünï 😀 \x00 İ e\u0301 ß", "fr", "é"),
    (6, generate_text(3, 60_000), "en", "a"),
    (7, "x" * 50_000, "en", None),
    (None, generate_text(1, 80), "en", "a"),
    (None, generate_text(4, 80), None, "b"),
    (None, None, None, None),
    (-(2**63), "one", "en", "a"),
    (2**63 - 1, "12345", "en", "a"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples, which may omit trailing columns."""
    return make_df(spark, SCHEMAS["documents"], rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("kept") for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables with the conflicting columns added. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, []))
        for column_name in set(CONFLICTING_COLUMN_NAMES) - set(table.column_names):
            table = table.append_column(
                column_name, make_arrow_table("x string", [("kept",)] * len(table))[0]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}
