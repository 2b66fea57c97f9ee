"""Detect benchmark items in documents, including copies whose numbers, names and units have been changed.

Items and documents are converted to templates (:mod:`vitalstream.llm.templates`) and hash-joined on distinctive token
spans, called *seeds*. Each shared seed gives a candidate offset between a document and an item, at which the item's
full template is compared. The windows that match at that offset form an *alignment*. An alignment is consistent if
identical slots in the item get identical values in the document and distinct names stay distinct, as they must in a
re-parameterised question.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from vitalstream.functions.sql import named_columns, record
from vitalstream.llm.batches import build_list_array, lengths_to_offsets, slice_batches
from vitalstream.llm.corpus import (
    DOC,
    DOC_TYPE,
    TEXT,
    with_passthrough_columns,
    doc_id_from_key,
    select_keyed_texts,
    broadcast_if_small,
    restore_original_columns,
    settle,
)
from vitalstream.llm.templates import (
    KIND_MASK,
    LITERAL,
    MIN_LITERALS,
    NAME,
    TokenizedTemplates,
    build_templates,
)

# Size of the bitmap that drops seeds found in no item before the join. It allows false positives, never false negatives.
FILTER_BITS = 2**26

_ITEM_TYPE = "struct<id: bigint, text_hash: bigint>"


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item."""

    window_tokens: int = 8
    # Items shorter than a window are matched in full. Those below this length are skipped to avoid chance matches.
    min_item_tokens: int = 5
    # A match needs this fraction of the item covered by consistent alignments, or this many tokens by verbatim windows.
    min_coverage: float = 0.7
    min_verbatim_tokens: int = 13


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag, number of matching items and best match.

    The best match has the highest coverage, with ties broken by lowest id. Its columns are ``item_id``, ``coverage``
    (the fraction of the item found) and ``reparameterised`` (whether slot values were changed), all null for a clean
    document. ``benchmark`` must have ``item_id`` and ``text``. Null and very short items never match, and duplicates
    count once. See :mod:`vitalstream.llm` for how edge cases in documents are handled.
    """
    results = (
        select_keyed_texts(docs)
        .select("doc")
        .join(_find_contaminated_docs(docs, benchmark, rules), "doc", "left")
    )
    return results.selectExpr(
        f"{doc_id_from_key()} AS doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "best.coverage",
        "best.reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags, leaving the rest unchanged."""
    contaminated_keys = broadcast_if_small(
        _find_contaminated_docs(docs, benchmark, rules).select("doc")
    )
    return restore_original_columns(
        with_passthrough_columns(docs, doc=DOC).join(
            contaminated_keys, "doc", "left_anti"
        ),
        docs,
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return each contaminated ``doc`` with its number of matching items, ``n_items``, and its ``best`` match."""
    # Names are detected by capitalization, so add a lowercase variant of each item to match lowercased copies.
    case_variants = benchmark.selectExpr(
        "CAST(item_id AS bigint)", f"explode(array({TEXT}, lower({TEXT}))) AS text"
    )
    items = case_variants.selectExpr(
        f"{record(id='item_id', text_hash='xxhash64(text)')} AS item", "text"
    ).distinct()
    items = settle(
        items.mapInArrow(_add_templates, f"item {_ITEM_TYPE}, template array<bigint>")
    )
    items = items.where(f"size(template) >= {rules.min_item_tokens}")

    offsets = settle(_find_candidate_offsets(docs, items, rules))
    candidate_docs = select_keyed_texts(docs).join(
        broadcast_if_small(offsets.select("doc").distinct()), "doc", "left_semi"
    )
    candidate_docs = candidate_docs.mapInArrow(
        _add_templates, f"doc {DOC_TYPE}, template array<bigint>"
    ).dropDuplicates(["doc"])
    candidates = offsets.join(items.hint("shuffle_hash"), "item").join(
        candidate_docs.toDF("doc", "doc_tokens"), "doc"
    )
    matches = _find_matching_windows(candidates, rules)

    pairs = (
        _aggregate_alignments(matches)
        .groupBy("doc", "item", "item_size")
        .agg(
            *named_columns(
                verbatim="size(array_distinct(flatten(collect_set(verbatim))))",
                covered="size(array_distinct(flatten(collect_set(if(consistent AND telling, covered, verbatim)))))",
            )
        )
    )
    matched_pairs = pairs.selectExpr("*", "covered / item_size AS coverage").where(
        f"coverage >= {rules.min_coverage}D OR verbatim >= {rules.min_verbatim_tokens}"
    )
    sort_key = record(
        shortfall="-coverage",
        item_id="item.id",
        reparameterised="covered > verbatim",
        coverage="coverage",
    )
    return matched_pairs.groupBy("doc").agg(
        *named_columns(
            n_items="count(DISTINCT array(item.id))", best=f"min({sort_key})"
        )
    )


def _find_candidate_offsets(
    docs: DataFrame, items: DataFrame, rules: MatchRules
) -> DataFrame:
    """Find ``doc`` and ``item`` pairs that share a seed, with the item's implied start ``offset`` in the document."""
    item_seeds = settle(
        items.mapInArrow(
            partial(_generate_item_seeds, rules),
            f"item {_ITEM_TYPE}, key bigint, at int",
        )
    )
    widths = (
        items.selectExpr(f"least(size(template), {rules.window_tokens})")
        .distinct()
        .collect()
    )
    bitmap = docs.sparkSession.sparkContext.broadcast(_build_bitmap_filter(item_seeds))
    generate_doc_seeds = partial(
        _generate_document_seeds, rules, [width for (width,) in widths], bitmap
    )
    doc_seeds = select_keyed_texts(docs).mapInArrow(
        generate_doc_seeds, f"doc {DOC_TYPE}, key bigint, at int"
    )
    shared_seeds = doc_seeds.toDF("doc", "key", "doc_at").join(
        item_seeds.hint("shuffle_hash"), "key"
    )
    return shared_seeds.selectExpr("doc", "item", "doc_at - at AS offset").distinct()


def _find_matching_windows(candidates: DataFrame, rules: MatchRules) -> DataFrame:
    """Find the windows that match at each offset, with the item's ``tokens`` and the document's tokens as ``filled``."""

    def mask_slot_values(tokens: str) -> str:
        return f"transform({tokens}, token -> if(token & {KIND_MASK} = {LITERAL}, token, token & {KIND_MASK}))"

    overlaps = candidates.selectExpr(
        "* EXCEPT (doc_tokens)",
        "size(template) AS item_size",
        f"least(item_size, {rules.window_tokens}) AS width",
        "greatest(-offset, 0) AS skipped",
        "slice(doc_tokens, offset + skipped + 1, item_size - skipped) AS passage",
    )
    starts = overlaps.selectExpr(
        "*",
        "explode(sequence(skipped, skipped + greatest(size(passage) - width, 0))) AS at",
    )
    window_cols = named_columns(
        tokens="slice(template, at + 1, width)",
        filled="slice(passage, at - skipped + 1, width)",
    )
    windows = starts.select("doc", "item", "item_size", "offset", "at", *window_cols)
    return windows.where(
        f"tokens = filled OR {mask_slot_values('tokens')} = {mask_slot_values('filled')}"
    )


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Aggregate windows per alignment into ``covered`` and ``verbatim`` item positions and a ``consistent`` flag.

    ``telling`` is true if the alignment covers enough literal tokens to count as a template match.
    """
    positions = "sequence(at, at + size(tokens) - 1)"
    slots = f"filter(arrays_zip(tokens, filled), slot -> slot.tokens & {KIND_MASK} <> {LITERAL})"
    literal_positions = f"filter({positions}, (position, rank) -> tokens[rank] & {KIND_MASK} = {LITERAL})"
    alignments = matches.groupBy("doc", "item", "item_size", "offset").agg(
        *named_columns(
            covered=f"array_distinct(flatten(collect_set({positions})))",
            verbatim=f"array_distinct(flatten(collect_set(if(tokens = filled, {positions}, NULL))))",
            slots=f"array_distinct(flatten(collect_set({slots})))",
            telling=f"size(array_distinct(flatten(collect_set({literal_positions})))) >= {MIN_LITERALS}",
        )
    )
    names = f"filter(slots.filled, token -> token & {KIND_MASK} = {NAME})"
    is_consistent = f"size(array_distinct(slots.tokens)) = size(slots) AND size(array_distinct({names})) = size({names})"
    return alignments.selectExpr("* EXCEPT (slots)", f"{is_consistent} AS consistent")


def _build_bitmap_filter(seeds: DataFrame) -> np.ndarray:
    bits = seeds.selectExpr(f"int(key & {FILTER_BITS - 1}) AS bit")
    words = (
        bits.groupBy(*named_columns(word="bit DIV 64"))
        .agg(*named_columns(bits="bit_or(shiftleft(1L, bit % 64))"))
        .toArrow()
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _add_templates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens, offsets = build_templates(batch["text"])
        yield batch.drop_columns("text").append_column(
            "template", build_list_array(offsets, tokens.view(np.int64))
        )


def _generate_item_seeds(
    rules: MatchRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["template"].value_lengths().to_numpy()
        templates = TokenizedTemplates(
            batch["template"].flatten().to_numpy().view(np.uint64),
            lengths_to_offsets(sizes),
        )
        widths = np.minimum(sizes, rules.window_tokens)
        for width in np.unique(widths).tolist():
            keys = templates.window_keys(width)
            starts = np.flatnonzero(np.repeat(widths == width, sizes)[: len(keys)])
            yield _build_seed_batch(
                batch.select(["item"]), templates, keys[starts], starts, starts + width
            )
        yield _build_seed_batch(
            batch.select(["item"]),
            templates,
            *templates.sparse_keys(rules.window_tokens),
        )


def _generate_document_seeds(
    rules: MatchRules,
    widths: list[int],
    bitmap: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def probe_bitmap(keys: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            (bitmap.value[(keys & FILTER_BITS - 1) >> 6] >> (keys & 63)) & 1
        )

    for batch in slice_batches(batches):
        templates = build_templates(batch["text"])
        for width in widths:
            keys = templates.window_keys(width)
            starts = probe_bitmap(keys)
            yield _build_seed_batch(
                batch.select(["doc"]), templates, keys[starts], starts, starts + width
            )
        keys, starts, ends = templates.sparse_keys(rules.window_tokens)
        hits = probe_bitmap(keys)
        yield _build_seed_batch(
            batch.select(["doc"]), templates, keys[hits], starts[hits], ends[hits]
        )


def _build_seed_batch(
    id_batch: pa.RecordBatch,
    templates: TokenizedTemplates,
    keys: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Build a row for each span that fits within one text: the text's ``id_batch`` row, ``key`` and position ``at``."""
    row_indices = np.searchsorted(templates.offsets, starts, "right") - 1
    in_bounds = ends <= templates.offsets[row_indices + 1]
    positions = (starts - templates.offsets[row_indices]).astype(np.int32)
    return (
        id_batch.take(row_indices[in_bounds])
        .append_column("key", pa.array(keys[in_bounds]))
        .append_column("at", pa.array(positions[in_bounds]))
    )
