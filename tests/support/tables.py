"""Build small input tables and landing files from synthetic test data."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ordergauge.schemas import INPUT_SCHEMAS


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def order(
    order_id,
    status="delivered",
    bought="2018-01-10 12:00",
    arrived="2018-01-15 12:00",
    promised="2018-01-20",
    customer_id="c1",
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        "order_purchase_timestamp": at(bought),
        "order_delivered_customer_date": at(arrived),
        "order_estimated_delivery_date": at(promised),
    }


def item(order_id, seller_id="s1", product_id="p1", price=10.0, **more) -> dict:
    foreign_keys = {
        "order_id": order_id,
        "seller_id": seller_id,
        "product_id": product_id,
    }
    return {"order_item_id": 1, "price": price, **foreign_keys, **more}


def review(order_id, score=5, written="2018-01-16", **more) -> dict:
    review_fields = {"review_score": score, "review_creation_date": at(written)}
    return {"review_id": "r1", "order_id": order_id, **review_fields, **more}


def make_change_record(
    change_id, action, row, committed="2018-09-01 12:00", is_update=False
) -> dict:
    cdc_metadata = {"change_id": change_id, "changed_at": at(committed)}
    return {**cdc_metadata, "change_action": action, "is_update": is_update, **row}


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(INPUT_SCHEMAS[table])
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_input_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def read_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def append_to_change_feed(feed_dir: Path, table: str, rows: Iterable[Mapping]) -> str:
    write_rows(feed_dir / f"{uuid.uuid4().hex}.parquet", table, rows)
    return str(feed_dir)


def write_landing_files(landing_dir: Path, file_contents: Mapping[str, str]) -> str:
    """Write files to the landing directory as raw bytes, without newline translation."""
    for name, text in file_contents.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(text.encode())
    return str(landing_dir)


def read_archived_files(data_dir) -> dict[str, str]:
    """Reconstruct the text of each file archived in ``landing_records``, keyed by path."""
    lines_by_path = {}
    for record in sorted(
        read_rows(data_dir, "landing_records"), key=lambda r: r["record_no"]
    ):
        lines_by_path.setdefault(record["file_path"], []).append(
            record["record_text"] + "\n"
        )
    return {path: "".join(lines) for path, lines in lines_by_path.items()}
