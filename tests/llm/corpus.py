"""Small synthetic corpora and shared helpers for the LLM tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_query_plan, collect_sorted_rows

# Use tiny slices and disable broadcast joins to force the query plans of large, skewed tables.
LARGE_SCALE_SETTINGS = {
    "spark.issuemill.sliceRows": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

CLASHING_NAMES = (
    "row",
    "hash",
    "key",
    "bits",
    "size",
    "score",
    "line",
    "ids",
    "kept",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "It's  two   spaces, isn't it?\n\n  Indented.\nEnd.  ",
    "a <|endoftext|> b  <|endoftext|>\n<|startoftext|>x<|ENDOFTEXT|>",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße été , ́ ﬁn 12,345.60",
    "no  break\u0085 next  em　 wide\x1c \x00 zero",
    "日本語のテキスト、😀👩‍👩‍👧 é \né.",
    "a" * 5001,
    "thing" * 3000 + "!" * 777,
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text` and any columns declared in `extra_ddl`.

    Also adds columns named like the operators' intermediate columns to expose name collisions.
    """
    schema = to_arrow_schema(StructType.fromDDL(f"doc_id long, text string{extra_ddl}"))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    df = spark.createDataFrame(table).coalesce(3)
    return df.withColumns({name: F.lit("clash") for name in CLASHING_NAMES})


def prose(rng: random.Random, n_words: int) -> str:
    syllables = [
        "an",
        "ble",
        "cor",
        "dia",
        "en",
        "fu",
        "gra",
        "hi",
        "lo",
        "mé",
        "ot",
        "su",
        "th",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def load_sample_texts(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return [(row["doc_id"], row["text"] or "") for row in table.to_pylist()]


def assert_same_as_sql(df: DataFrame, sql: str, data_dir: str, table_name: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert collect_sorted_rows(df) == sorted(expected.fetchall())


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        node in get_query_plan(df) for node in ("EvalPython", "MapInArrow", "InPandas")
    )
