"""Generate a small synthetic marketplace dataset covering data quality edge cases.

Values are sampled from small pools, so nulls, duplicates, ties, conflicting keys and out-of-order
timestamps are common. The corrupt records are synthetic test data.
"""

import random
from datetime import timedelta

from ordergauge import schemas
from tests.support.tables import at

TIMESTAMPS = [
    at(text)
    for text in (
        "1969-12-31 23:59:59",
        "2015-12-31 23:59:59",
        "2016-01-01 00:00:00",
        "2017-09-10 08:00:00",
        "2017-10-14 23:00:00",
        "2017-10-15 00:00:00",
        "2017-10-15 00:30:00",
        "2017-10-22 00:30:00",
        "2017-10-22 00:30:00.000001",
        "2017-11-01 00:00:00",
        "2017-12-08 09:00:00",
        "2017-12-09 09:00:00",
        "2018-01-31 23:59:59",
        "2018-02-17 23:30:00",
        "2018-04-13 00:00:00",
        "2018-06-01 00:00:00",
        "2018-09-03 06:00:00",
        "2019-04-14 23:59:59",
        "2019-04-15 00:00:00",
    )
]
NON_DELIVERED_STATUSES = [
    "Delivered",
    " delivered ",
    "shipped",
    "canceled",
    "unavailable",
    "",
]
STATUSES = ["delivered"] * 9 + NON_DELIVERED_STATUSES
PLACES = ["NA", "na", "VL", "VL ", "São", ""]
VALUE_POOLS_BY_COLUMN = {
    "order_id": [f"o{n}" for n in range(70)] + ["o0"] * 4 + ["", "O1"],
    "customer_id": [f"c{n}" for n in range(40)],
    "customer_unique_id": [f"u{n}" for n in range(25)] + [""],
    # The last two IDs sort differently in code point order and UTF-16 order.
    "seller_id": [f"s{n}" for n in range(22)] + ["s0"] * 8 + ["～", "\U0001f4e6"],
    "product_id": [f"p{n}" for n in range(30)],
    "review_id": [f"r{n}" for n in range(12)],
    "order_status": STATUSES,
    "order_item_id": [1, 2, 3],
    "review_score": [0, 1, 2, 3, 4, 4, 5, 5, 5, 10],
    "product_category_name": ["toys", "TOYS", "toys ", "cama"],
    "review_comment_title": ["null", " ", "péssimo"],
    "review_comment_message": [
        "",
        'tela de 7", rachou',
        "não\r\nchegou",
        "ótimo 📦",
        "a\\,b",
        '"',
    ],
}
VALUE_POOLS_BY_TYPE = {
    schemas.TIMESTAMP: TIMESTAMPS,
    schemas.DOUBLE: [0.0, -5.25, 0.1, 19.99],
    schemas.STRING: PLACES,
}

INVALID_VALUES_BY_TYPE = {
    schemas.TIMESTAMP: [
        "2017-02-30 00:00:00",
        "2017-01-01",
        "2017-01-01 24:00:00",
        "2017-1-1 1:1:1",
        "2017-01-01T00:00:00",
        '"2017-01-01 00:00:00\n"',
    ],
    schemas.DOUBLE: ["1e5", "NaN", "1.", ".5", "+1", " 1", "1d", "null"],
    schemas.LONG: ["9223372036854775808", "1.0", "١"],
    schemas.INT: ["2147483648", "-", "4 "],
}
MALFORMED_CSV_FIELDS = [
    'a"b',
    '"a"b',
    '"open',
    ' "a"',
    "a\nb",
    "a\rb",
    '"""',
    "one,too many",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    sizes = {
        "raw_orders": 110,
        "raw_order_items": 260,
        "raw_order_reviews": 100,
        "raw_customers": 55,
        "raw_sellers": 40,
        "raw_products": 40,
        "late_order_items": 6,
        "late_order_reviews": 30,
    }
    tables = {name: _rows(rng, name, size) for name, size in sizes.items()}
    for row in tables["late_order_items"] + tables["late_order_reviews"]:
        row["loaded_at"] = rng.choice(TIMESTAMPS[-2:])
    unchanged = rng.choices(tables["raw_orders"], k=90)
    tables["prior_orders"] = unchanged + _rows(rng, "raw_orders", 20)
    tables["order_changes"] = _generate_changes(rng, tables["prior_orders"][50:])
    tables["landing_records"] = _generate_landing_records(rng)
    return tables


def _rows(rng: random.Random, table: str, size: int) -> list[dict]:
    def sample_value(field):
        pool = (
            VALUE_POOLS_BY_COLUMN.get(field.name) or VALUE_POOLS_BY_TYPE[field.dataType]
        )
        return None if rng.random() < 0.1 else rng.choice(pool)

    rows = [
        {f.name: sample_value(f) for f in schemas.INPUT_SCHEMAS[table]}
        for _ in range(size)
    ]
    return rows + [dict(row) for row in rng.choices(rows, k=size // 8)]


def _generate_changes(rng: random.Random, orders: list[dict]) -> list[dict]:
    offsets = [
        timedelta(days=d, microseconds=m) for d in (0, 1, 2, 6, 12) for m in (-1, 0, 1)
    ]
    return [
        {
            "change_id": change_id,
            "changed_at": at("2018-08-22 06:00") + rng.choice(offsets),
            "change_action": rng.choice(["INSERT", "INSERT", "DELETE", "delete"]),
            "is_update": rng.random() < 0.5,
            **rng.choice(orders),
        }
        for change_id in rng.sample(range(-50, 1000), 150)
    ]


def _generate_landing_records(rng: random.Random) -> list[dict]:
    files = {
        "loose.csv": ["a", "b"],
        "order_payments/p.csv": ["x", '"'],
        "Orders/o.csv": ["x", "y"],
    }
    for table, schema in schemas.RAW_SCHEMAS.items():
        files |= {
            f"{table}/{name}.csv": lines
            for name, lines in _files(rng, table, schema).items()
        }
    records = [
        {
            "file_path": path,
            "record_no": record_no,
            "landed_at": TIMESTAMPS[len(path) % 2],
            "record_text": text,
        }
        for path, lines in files.items()
        for record_no, text in enumerate(lines, start=1)
        if text is not None
    ]
    rng.shuffle(records)
    return records


def _files(rng: random.Random, table: str, schema) -> dict[str, list[str | None]]:
    def generate_csv(columns, size, **overrides):
        rows = _rows(rng, schemas.raw_table_name(table), size)
        csv_rows = [
            {name: _format_csv_field(rng, row.get(name.lower())) for name in columns}
            for row in rows
        ]
        if overrides:
            csv_rows[1].update(overrides)
        return [
            ",".join(columns),
            *(",".join(row[name] for name in columns) for row in csv_rows),
        ]

    columns = schema.names
    last_column = schema.names[-1]
    files = {
        "good": generate_csv(columns, 60),
        "sub/UPPER": generate_csv([name.upper() for name in columns], 20),
        "header only": generate_csv(columns, 0),
        "headless": [None, *generate_csv(columns, 3)[1:]],
        "broken header": ['"oops', *generate_csv(columns, 3)[1:]],
        "swapped": generate_csv([*columns[:-2], last_column, columns[-2]], 4),
        "extra": generate_csv(["x", *columns, "x", last_column.upper()], 4),
        "missing": generate_csv(columns[1:], 4),
        "blank line": [*generate_csv(columns, 3), ""],
    }
    files["resent"] = files["good"]
    corruptions = [(rng.choice(columns), field) for field in MALFORMED_CSV_FIELDS]
    corruptions += [
        (f.name, value)
        for f in schema.fields[-6:]
        for value in INVALID_VALUES_BY_TYPE.get(f.dataType, [])
    ]
    for index, (column, field) in enumerate(corruptions):
        files[f"spoilt{index}"] = generate_csv(columns, 3, **{column: field})
    return files


def _format_csv_field(rng: random.Random, value) -> str:
    if value is None:
        return rng.choice(["", '""', "NULL", '"NULL"'])
    text = value.isoformat(" ", "seconds") if value in TIMESTAMPS else str(value)
    if rng.random() < 0.3 or any(char in text for char in '",\r\n'):
        return '"' + text.replace('"', '""') + '"'
    return text
