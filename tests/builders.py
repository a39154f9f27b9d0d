"""Builders for test rows and tables. All names, texts and faults are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from issuemill.functions.fields import FIELD_PATHS
from issuemill.schemas import TABLE_SCHEMAS

Row = dict[str, Any]

RUN_TIME = datetime(2024, 2, 1, 9, 30)
MARCH = datetime(2024, 3, 1)


def make_issue_fields(**values: Any) -> Row:
    """Build an issue's nested `fields` from short field names. Pass components as plain names."""
    fields: Row = {}
    for name, value in values.items():
        if name == "components" and value is not None:
            value = [{"name": component} for component in value]
        *parents, leaf = FIELD_PATHS[name].split(".")[1:]
        node = fields
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = value
    return fields


def comment(author: str | None, body: str | None, updated: str | None = "") -> Row:
    return {"author": {"displayName": author}, "body": body, "updated": updated}


def issue(seq: int, key: str, **values: Any) -> Row:
    return {
        "seq": seq,
        "project": key.split("-")[0],
        "issue_key": key,
        "fields": make_issue_fields(**values),
    }


def update(
    update_id: int,
    key: str,
    offset_minutes: float,
    deleted: bool = False,
    **values: Any,
) -> Row:
    changed_at = MARCH + timedelta(minutes=offset_minutes)
    return {
        "update_id": update_id,
        "project": key.split("-")[0],
        "issue_key": key,
        "changed_at": changed_at,
        "received_at": changed_at,
        "is_deleted": deleted,
        "fields": None if deleted else make_issue_fields(**values),
    }


def make_page_body(elements: Iterable[Any], total: Any, **extra_fields: Any) -> str:
    return json.dumps({"total": total, "issues": list(elements), **extra_fields})


def page(page_id: int, body: str | None, start_at: int = 0, **columns: Any) -> Row:
    return {
        "page_id": page_id,
        "fetch_id": 1,
        "project": "ALPHA",
        "start_at": start_at,
        "max_results": 1000,
        "fetched_at": MARCH,
        "http_status": 200,
        "body": body,
        **columns,
    }


def make_arrow_table(table_name: str, rows: Iterable[Row | tuple]) -> pa.Table:
    schema = TABLE_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[Row | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tracker(data_dir: Path, tables: Mapping[str, Iterable[Row | tuple]]) -> str:
    """Write every tracker table as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
