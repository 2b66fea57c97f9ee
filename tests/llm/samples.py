"""Small test corpora and related helpers. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc row words lines tokens kept size digest turn start bytes key n n_tokens removed carried_0".split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé wa".split()


def generate_text(seed, n_words: int) -> str:
    """Generate ``n_words`` random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(50)}"
    return " ".join(words)


# Null and empty texts, null IDs, a duplicate row, one ID with two texts, duplicate texts, special characters and a long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\v\f "),
    (None, None),
    (None, generate_text("no id", 60)),
    (4, generate_text("twice", 60)),
    (4, generate_text("twice", 60)),
    (5, generate_text("one", 40)),
    (5, generate_text("other", 40)),
    (-6, generate_text("one", 40)),
    (7, "\x00 naïve ÉCOLE 😀𠀀 <|endoftext|> <s> ${x} '\\"),
    (2**62, "\n".join(generate_text(line, 50) for line in range(400))),
]


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, with extra columns to detect collisions with internal column names."""
    return frame(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def in_order(rows) -> list[tuple]:
    """Return an iterable of rows or a DataFrame as a list of tuples, sorted in a null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(Path(data_dir) / f"{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_sql_on_documents(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the ``documents`` table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return connection.sql(sql).to_arrow_table()
