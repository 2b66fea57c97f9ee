"""Spark-side helpers for the corpus operators: document keys, materialization and broadcast joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.sql import quoted, record
from vitalstream.sources.folders import materialize

DOC_ID = "CAST(doc_id AS bigint)"
TEXT = "make_valid_utf8(coalesce(CAST(text AS string), ''))"
WORD = quoted(r"[^\x20\x09-\x0D]+")

# Non-null document key that sorts by id, with null ids last.
DOC = record(
    unnamed="doc_id IS NULL", id=f"coalesce({DOC_ID}, 0)", text_hash=f"xxhash64({TEXT})"
)
DOC_TYPE = "struct<unnamed: boolean, id: bigint, text_hash: bigint>"

MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id_from_key(doc: str = "doc") -> str:
    """Extract the original ``doc_id`` from a document key."""
    return f"if({doc}.unnamed, NULL, {doc}.id)"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key ``doc`` and the ``text`` of each row. Neither is ever null."""
    return docs.selectExpr(f"{DOC} AS doc", f"{TEXT} AS text")


def with_passthrough_columns(rows: DataFrame, **columns: str) -> DataFrame:
    """Select the new ``columns``, followed by all existing columns renamed to avoid collisions."""
    return rows.selectExpr(*columns.values(), "*").toDF(
        *columns, *get_passthrough_names(rows).values()
    )


def get_passthrough_names(original_df: DataFrame) -> dict[str, str]:
    """Map each column of ``original_df`` to its alias in :func:`with_passthrough_columns`."""
    return {name: f"carried_{index}" for index, name in enumerate(original_df.columns)}


def restore_original_columns(rows: DataFrame, original_df: DataFrame) -> DataFrame:
    """Select only the columns of ``original_df``, undoing the renaming by :func:`with_passthrough_columns`."""
    return rows.select(*get_passthrough_names(original_df).values()).toDF(
        *original_df.columns
    )


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder and have Spark clean up the upstream shuffle files.

    Those files are never needed again, so a multi-step job only uses disk space for one step at a time.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize a table of a few fixed-width columns and add a hint for joining it to document texts.

    The table is broadcast if its row count is at most ``MAX_BROADCAST_ROWS``, which avoids shuffling the texts.
    Otherwise it gets a shuffle hash join hint, and both sides are shuffled.
    """
    keys = settle(keys)
    return (
        F.broadcast(keys)
        if keys.count() <= MAX_BROADCAST_ROWS
        else keys.hint("shuffle_hash")
    )
