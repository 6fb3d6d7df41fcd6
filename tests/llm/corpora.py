"""Small synthetic text corpora for the tests."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "an ble the ing ou re sh ti on er ha wh nd ly es".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row digest serial first kept keep_id stays rules spans masked ids decoded pieces item length"
    " lines places chunk hash size leads entries set score lang_pred n_tokens fingerprint count"
).split()


def generate_text(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "a",
    "It's  what we'll\n\nsee:  3.14159, isn't it?\n Yes.\nÉté\u00a0 à\u2003\nl'eau  ",
    "IT'S <|endoftext|> NOT <|startoftext|> SPECIAL",
    "e\u0301 a<\u0338 ΟΔΟΣ. İstanbul ǅ ß \x00 \x1c x\x85\ny",
    "漢字かな交じり文。🙂🙂 привет\u3000мир \U0010ffff",
    "ab" * 700,
    "same " * 500,
    generate_text(1, 40_000),
]
UNIQUE_ID_ROWS: Rows = [
    (7 * n - 20, text) for n, text in enumerate(EDGE_CASE_TEXTS)
] + [(2**62, "far away")]
# A duplicate row, an ID with two different texts, and rows with null IDs.
EDGE_CASE_ROWS: Rows = (
    UNIQUE_ID_ROWS
    + [(900, "twice")] * 2
    + [(901, "one"), (901, "two"), (None, "no id")]
)
EDGE_CASE_ROWS.append((None, None))


def generate_fuzz_rows() -> Rows:
    """Generate short random texts from characters that affect tokenizer split patterns."""
    rng = random.Random(11)
    alphabet = [
        *"aAsStl'.<1é×ß漢\u0301\u0338\u00a0\u2003\x85\x1c\t\r",
        *"  \n\n",
        "'re",
        "the",
    ]
    return [(5000 + n, "".join(rng.choices(alphabet, k=n % 25))) for n in range(3000)]


def documents(
    spark: SparkSession, rows: Rows, *, add_conflicting_columns: bool = True
) -> DataFrame:
    ids, texts = ([row[n] for row in rows] for n in (0, 1))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table)
    return (
        df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})
        if add_conflicting_columns
        else df
    )


def get_texts_by_id(rows: Rows) -> dict[int, str]:
    """Return one text per non-null ID, matching the operators that require a unique ``doc_id``."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def read_stored_rows(data_dir: str) -> Rows:
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
