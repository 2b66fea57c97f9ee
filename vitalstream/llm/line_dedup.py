"""Deduplicate short multi-line passages across the corpus, such as notices, signatures and quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.planning import prevent_inlining, filter_without_pushdown
from vitalstream.functions.sql import named_columns, quoted
from vitalstream.llm.corpus import (
    DOC,
    DOC_ID,
    TEXT,
    WORD,
    get_passthrough_names,
    with_passthrough_columns,
    select_keyed_texts,
    restore_original_columns,
    settle,
)

WINDOW_LINES = 3

_WHITESPACE_LITERAL = quoted(" \t\v\f\r")


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed`` (lines removed) for each document.

    A window is ``window_lines`` consecutive non-blank lines, ignoring leading and trailing whitespace. The first
    occurrence of each window, ordered by document and then position, is kept. All lines of later occurrences are
    removed, both within and across documents. Blank lines and texts shorter than one window are always kept, and
    an empty text has zero lines. Windows are compared by a 128-bit digest.
    See :mod:`vitalstream.llm` for nulls, ties, duplicate rows and other edge cases.
    """
    return _deduplicate_lines(docs, window_lines).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def rewrite_documents(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Apply :func:`remove_repeated_lines` to ``docs``, updating ``text`` and, if present, ``n_chars``.

    Documents left blank by deduplication are dropped. Documents with no lines removed are returned unchanged.
    """
    deduplicated = filter_without_pushdown(
        _deduplicate_lines(docs, window_lines), f"n_removed = 0 OR text RLIKE {WORD}"
    )
    aliases = get_passthrough_names(docs)
    updates = {"text": "text", "n_chars": "length(text)"}
    for name in updates.keys() & aliases.keys():
        deduplicated = deduplicated.withColumn(
            aliases[name],
            F.expr(f"if(n_removed = 0, {aliases[name]}, {updates[name]})"),
        )
    return restore_original_columns(deduplicated, docs)


def _deduplicate_lines(docs: DataFrame, window_lines: int) -> DataFrame:
    duplicate_lines = _find_duplicate_lines(
        _build_line_windows(select_keyed_texts(docs), window_lines)
    )
    joined = with_passthrough_columns(docs, doc=DOC).join(
        duplicate_lines, "doc", "left"
    )
    joined = joined.selectExpr(
        "* EXCEPT (doc)",
        *(
            f"{get_passthrough_names(docs)[name]} AS {name}"
            for name in ("doc_id", "text")
        ),
    )
    lines_expr = f"if(text <> '', split({TEXT}, '\n'), array())"
    with_lines = joined.selectExpr(
        "* EXCEPT (doc_id, text)",
        f"{DOC_ID} AS doc_id",
        f"{prevent_inlining(lines_expr)} AS lines",
    )
    remaining_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed), at -> lines[at])"
    text_expr = f"array_join(if(removed IS NULL, lines, {remaining_lines_expr}), '\n')"
    return with_lines.selectExpr(
        "*",
        "bigint(size(lines)) AS n_lines",
        "bigint(coalesce(array_size(removed), 0)) AS n_removed",
        f"{prevent_inlining(text_expr)} AS text",
    )


def _build_line_windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per sliding window, with its ``doc``, ``digest`` and line indices (``covers``)."""
    indexed_lines_expr = f"transform(split(text, '\n'), (line, at) -> struct(at AS at, btrim(line, {_WHITESPACE_LITERAL}) AS line))"
    lines = texts.selectExpr(
        "doc",
        prevent_inlining(f"filter({indexed_lines_expr}, each -> each.line <> '')")
        + " AS lines",
    )
    starts_expr = f"if(size(lines) < {window_lines}, array(), sequence(1, size(lines) - {window_lines - 1}))"
    windows = lines.selectExpr(
        "doc",
        f"explode(transform({starts_expr}, at -> slice(lines, at, {window_lines}))) AS lines",
    )
    return windows.selectExpr(
        "doc",
        "unhex(md5(array_join(lines.line, '\n'))) AS digest",
        "lines.at AS covers",
    )


def _find_duplicate_lines(windows: DataFrame) -> DataFrame:
    """Return the line indices to drop (``removed``) for each document that contains duplicates.

    First occurrences are materialized before the join so Spark can split the skewed partitions of frequent windows.
    """
    occurrences = windows.selectExpr(
        "digest", "covers", "struct(doc, covers[0] AS line) AS place"
    )
    occurrence_bounds = occurrences.groupBy("digest").agg(
        *named_columns(first="min(place)", last="max(place)")
    )
    first_occurrences = settle(occurrence_bounds.where("first <> last").drop("last"))
    duplicate_windows = occurrences.join(first_occurrences, "digest").where(
        "place <> first"
    )
    duplicate_lines = duplicate_windows.selectExpr(
        "place.doc", "explode(covers) AS line"
    )
    return duplicate_lines.groupBy("doc").agg(
        *named_columns(removed="collect_set(line)")
    )
