"""Document builders and assertion helpers for the tests. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matflow.llm.queries import load_reference_sql
from tests.comparison import assert_same_rows, collect_rows

SYLLABLES = {
    "north": "the ing sh wor ld er an ough th ly ck st".split(),
    "south": "ci ón ña os lla do mi ez que ja rr ue".split(),
    "east": "по ст ни ов ра ть ко ли же ны ще ду".split(),
}


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return frame(spark, list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with operator-generated columns or are awkward to reference."""
    return df.select(
        "*", *(F.lit("clash").alias(name) for name in (*names, "count", "a.b", "____"))
    )


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row for row in rows}


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql(
    result_df: DataFrame, query_name: str, **tables: DataFrame
) -> None:
    """Assert that `result_df` matches the reference SQL query on the columns that the query returns."""
    connection = duckdb.connect()
    for table_name, df in tables.items():
        connection.register(table_name, df.toArrow())
    expected = connection.sql(load_reference_sql(query_name))
    assert_same_rows(
        collect_rows(result_df.select(expected.columns)), expected.fetchall()
    )
