"""Cluster near-duplicate documents with an exact Jaccard similarity self-join on their word shingles.

This is a prefix-filter join that uses relations between sets to avoid redundant work (Wang et al., "Leveraging Set
Relations in Exact Set Similarity Join", 2017):

1. Identical shingle sets are deduplicated, and sets with too many unique shingles are filtered out.
2. The remaining shingles are sorted by ascending frequency. Likely near-duplicate sets are grouped into *packs* of
   bounded size, and each pack gets one inverted index entry per shingle in its sets' prefixes.
3. Each posting list is split into blocks by set size and prefix position. A probe skips blocks whose position rules
   out a match for a set of its size, and collects candidate packs from the rest.
4. Two packs are compared using one pivot set, whose overlaps are used to derive those of its near duplicates.

Document pairs are never materialized: each comparison returns a link count per set and a spanning forest. Large
near-duplicate clusters are spread across many packs, although counting their links requires comparing every pair of
those packs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from vitalstream.functions.sql import named_columns
from vitalstream.llm.batches import build_list_array, lengths_to_offsets, slice_batches
from vitalstream.llm.components import connected_components
from vitalstream.llm.corpus import (
    DOC,
    DOC_TYPE,
    get_passthrough_names,
    with_passthrough_columns,
    doc_id_from_key,
    select_keyed_texts,
    broadcast_if_small,
    restore_original_columns,
    settle,
)
from vitalstream.llm.shingles import SHINGLE_BITS, intersection_sizes, shingle_sets

# Target number of shingles per pack. Each set counts as at least MIN_SET_WEIGHT shingles.
PACK_SHINGLES = 2**17
MIN_SET_WEIGHT = 2**9

# Extra shingles the prefilter checks beyond a set's prefix, as a percentage of the set size.
_SCREEN_MARGIN_PERCENT = 10

# Maximum ratio between the set sizes, and between the reach values, within one index block.
_BLOCK_WIDTH = 1.04
_BLOCK_ENTRIES_LOG2 = 12


@dataclass(frozen=True)
class SimilarityConfig:
    """Link documents whose ``shingle_words``-word shingle sets have at least ``min_percent`` Jaccard similarity."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and min_percent must be from 1 to 100"
            )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    ``component_id`` is the lowest id in the connected component, and ``n_links`` is the number of directly linked
    documents. A text shorter than one shingle is treated as a single shingle, and a text with no words has no links.
    Shingles are compared by 56-bit hashes. See :mod:`vitalstream.llm` for null ids, ties, duplicate rows and other
    edge cases.
    """
    return _compute_clusters(docs, similarity).selectExpr(
        f"{doc_id_from_key()} AS doc_id",
        "size AS n_shingles",
        f"{doc_id_from_key('leader')} AS component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row for the first document in each cluster from :func:`cluster_near_duplicates`."""
    representatives = broadcast_if_small(
        _compute_clusters(docs, similarity)
        .where("doc = leader")
        .select("doc")
        .distinct()
    )
    tiebreakers = [
        f"CAST({alias} AS string)"
        for name, alias in get_passthrough_names(docs).items()
        if name != "text"
    ]
    row_number_expr = (
        f"row_number() OVER (PARTITION BY doc ORDER BY {', '.join(tiebreakers)})"
    )
    unique_docs = (
        with_passthrough_columns(docs, doc=DOC)
        .selectExpr("*", f"{row_number_expr} AS turn")
        .where("turn = 1")
    )
    return restore_original_columns(
        unique_docs.join(representatives, "doc", "left_semi"), docs
    )


def _compute_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc``, shingle set ``size``, ``leader`` (first document in its cluster) and ``n_links``."""
    texts = select_keyed_texts(docs)
    schema = f"doc {DOC_TYPE}, digest binary, size bigint, screened array<bigint>"
    summaries = settle(
        texts.mapInArrow(partial(_summarise_shingle_sets, similarity), schema)
    )
    sets = summaries.groupBy("digest", "size").agg(
        *named_columns(doc="min(doc)", copies="count(DISTINCT doc)")
    )
    sets = settle(sets.selectExpr("*", "monotonically_increasing_id() AS set_id"))

    candidate_sets = broadcast_if_small(
        _prefilter_sets(sets, summaries, similarity).select("doc", "set_id", "copies")
    )
    schema = "set_id bigint, copies bigint, shingles array<bigint>"
    candidate_texts = (
        texts.join(candidate_sets, "doc")
        .drop("doc")
        .dropDuplicates(["set_id", "copies"])
    )
    shingled = settle(
        candidate_texts.mapInArrow(partial(_compute_shingles, similarity), schema)
    )
    packs = _group_into_packs(_order_shingles_by_frequency(shingled, similarity))
    join_sides = [packs.toDF(side, f"{side}_sets") for side in ("ours", "theirs")]
    pack_pairs = (
        _find_candidate_pairs(packs, similarity)
        .join(join_sides[0], "ours")
        .join(join_sides[1], "theirs")
    )
    pack_pairs = pack_pairs.unionByName(
        join_sides[0].where("size(ours_sets) > 1"), allowMissingColumns=True
    )
    links = settle(
        pack_pairs.mapInArrow(
            partial(_compare_packs, similarity), "a bigint, b bigint, n_links bigint"
        )
    )

    link_counts = links.groupBy(*named_columns(set_id="a")).agg(
        *named_columns(n_links="sum(n_links)")
    )
    components = connected_components(links).toDF("set_id", "root")
    labeled_sets = sets.join(link_counts, "set_id", "left").join(
        components, "set_id", "left"
    )
    cluster_columns = named_columns(
        root="coalesce(root, set_id)", n="ifnull(n_links, 0) + copies - 1"
    )
    labeled_sets = settle(labeled_sets.select("digest", "doc", *cluster_columns))
    representatives = settle(
        labeled_sets.groupBy("root").agg(*named_columns(first="min(doc)"))
    )
    clusters = settle(labeled_sets.drop("doc").join(representatives, "root"))
    return summaries.join(clusters, "digest").selectExpr(
        "doc",
        "size",
        "if(size = 0, doc, first) AS leader",
        "if(size = 0, 0, n) AS n_links",
    )


def _min_overlap(size: str, similarity: SimilarityConfig) -> str:
    """Build the SQL expression for the minimum overlap a match requires, which is also the matching set's minimum size."""
    return f"(({size} * {similarity.min_percent}L + 99) DIV 100)"


def _prefilter_sets(
    sets: DataFrame, summaries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets that may have a match, based only on their lowest hashes.

    If the prefixes of two matching sets are each extended by k shingles, they share at least k shingles. A set can
    therefore be pruned if too few shingles in its extended prefix appear in another set's extended prefix.
    """
    prefix_shingles = summaries.selectExpr(
        "xxhash64(digest) AS owner", "explode(screened) AS shingle"
    )
    shingle_owners = prefix_shingles.groupBy("shingle").agg(
        *named_columns(owner="min(owner)", other="max(owner)")
    )
    unique_counts = (
        shingle_owners.where("owner = other")
        .groupBy("owner")
        .agg(*named_columns(n_alone="count(*)"))
    )
    min_overlap = _min_overlap("size", similarity)
    margin = f"(size * {_SCREEN_MARGIN_PERCENT} + 99) DIV 100"
    min_margin = f"({min_overlap} * {_SCREEN_MARGIN_PERCENT} + 99) DIV 100"
    sets_with_counts = sets.selectExpr("*", "xxhash64(digest) AS owner").join(
        unique_counts, "owner", "left"
    )
    return sets_with_counts.where(
        f"size > 0 AND size - {min_overlap} + {margin} - ifnull(n_alone, 0) >= {min_margin}"
    )


def _order_shingles_by_frequency(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each set's ``size`` and the shingles ``shared`` with other sets, sorted by ascending frequency.

    The log2 of each shingle's frequency is stored in its high bits, so no separate sort key is needed.
    """
    shingles = sets.selectExpr(
        "set_id", "copies", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    frequency_levels = shingles.groupBy("shingle").agg(
        *named_columns(level="tinyint(ceil(log2(count(*))))")
    )
    shared_shingles = shingles.join(
        settle(frequency_levels.where("level > 0")), "shingle"
    )
    shared_expr = (
        f"sort_array(collect_list(shiftleft(bigint(level), {SHINGLE_BITS}) | shingle))"
    )
    ordered_sets = (
        shared_shingles.repartition("set_id")
        .groupBy("set_id", "copies", "size")
        .agg(*named_columns(shared=shared_expr))
    )
    return settle(
        ordered_sets.where(f"size(shared) >= {_min_overlap('size', similarity)}")
    )


def _group_into_packs(sets: DataFrame) -> DataFrame:
    """Group ``sets`` into one row per ``pack``. The grouping affects performance but not the resulting links.

    Near duplicates usually share their first shingle at the median frequency level, which excludes both rare edits
    and common boilerplate. That shingle is the grouping key (``family``), and each group is split into as many packs
    as its size requires.
    """
    median_level = f"shiftright(shared[size(shared) DIV 2], {SHINGLE_BITS})"
    group_key = f"array_min(filter(shared, shingle -> shiftright(shingle, {SHINGLE_BITS}) = {median_level}))"
    keyed_sets = sets.selectExpr("*", f"{group_key} AS family")
    n_packs = f"ceil(sum(greatest(size(shared), {MIN_SET_WEIGHT})) / {PACK_SHINGLES})"
    keyed_sets = keyed_sets.join(
        settle(keyed_sets.groupBy("family").agg(*named_columns(n_packs=n_packs))),
        "family",
    )
    by_pack = keyed_sets.groupBy(
        *named_columns(pack="struct(family, pmod(xxhash64(set_id), n_packs) AS part)")
    )
    packs = by_pack.agg(
        *named_columns(
            first="min(set_id)",
            sets="collect_list(struct(set_id, copies, size, shared))",
        )
    )
    return settle(packs.selectExpr("first AS pack", "sets"))


def _find_candidate_pairs(packs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the pairs of distinct packs (``ours``, ``theirs``) that may contain matching sets.

    A shingle's position bounds the overlap with any set for which it is the first common shingle. Each index entry
    stores this bound as ``reach``, the size of the largest set that could still match. The prefix ends at the
    position beyond which no set could match.
    """
    min_percent = similarity.min_percent
    prefix_expr = (
        f"slice(shared, 1, int(size(shared) - {_min_overlap('size', similarity)} + 1))"
    )
    sets = packs.toDF("pack", "sets").selectExpr("pack", "inline(sets)")
    prefixes = sets.selectExpr(
        "pack", "size", "size(shared) AS n_shared", f"{prefix_expr} AS prefix"
    )
    entries = prefixes.selectExpr(
        "pack", "size", "n_shared", "posexplode(prefix) AS (position, shingle)"
    )
    max_match_size = (
        f"(n_shared - position) * {100 + min_percent}L DIV {min_percent} - size"
    )
    entries = settle(
        entries.groupBy("pack", "shingle").agg(
            *named_columns(reach=f"max({max_match_size})", size="min(size)")
        )
    )

    # A shingle's frequency bounds its posting list length, so salting by frequency bounds the block size for hot keys.
    n_salts = f"shiftleft(1L, int(greatest(shiftright(shingle, {SHINGLE_BITS}) - {_BLOCK_ENTRIES_LOG2}, 0)))"
    bands = {
        f"{name}_band": f"floor(log({_BLOCK_WIDTH}D, {name} + 1))"
        for name in ("size", "reach")
    }
    blocks = entries.groupBy(
        "shingle", *named_columns(**bands, salt=f"pmod(xxhash64(pack), {n_salts})")
    ).agg(
        *named_columns(least="min(size)", farthest="max(reach)", last="max(pack)"),
        *named_columns(listed="collect_list(struct(pack, size, reach))"),
    )
    probed_blocks = entries.join(settle(blocks), "shingle").where(
        "last > pack AND farthest >= size AND least <= reach"
    )
    candidates_expr = "filter(listed, entry -> entry.pack > pack AND entry.reach >= size AND entry.size <= reach).pack"
    return probed_blocks.selectExpr(
        "pack AS ours", f"explode({candidates_expr}) AS theirs"
    ).distinct()


def _summarise_shingle_sets(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = list(shingle_sets(batch["text"], similarity.shingle_words))
        sizes = np.array([len(shingles) for shingles in sets])
        prefix_lengths = (
            sizes
            - (sizes * similarity.min_percent + 99) // 100
            + (sizes * _SCREEN_MARGIN_PERCENT + 99) // 100
        )
        prefixes = _to_list_array(
            [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
        )
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "digest": digests,
                "size": sizes,
                "screened": prefixes,
            }
        )


def _compute_shingles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = list(shingle_sets(batch["text"], similarity.shingle_words))
        yield batch.select(["set_id", "copies"]).append_column(
            "shingles", _to_list_array(sets)
        )


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return build_list_array(
        lengths_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def _compare_packs(
    similarity: SimilarityConfig, tiles: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each pair of packs. If the second pack is null, compare the first pack with itself."""
    for batch in filter(len, tiles):
        pack_pairs = zip(batch["ours_sets"], batch["theirs_sets"])
        links = [
            _compute_links(left.values, right.values, similarity.min_percent)
            for left, right in pack_pairs
        ]
        yield pa.record_batch(
            list(np.concatenate(links, axis=1)), names=["a", "b", "n_links"]
        )


def _compute_links(
    left: pa.StructArray, right: pa.StructArray | None, min_percent: int
) -> np.ndarray:
    """Return the set id, component label and linked document count for each set with a match in this comparison."""
    sides = [left, left if right is None else right]
    fields = ("set_id", "copies", "size")
    ids, copies, sizes = (
        [np.asarray(side.field(name), np.int64) for side in sides] for name in fields
    )
    shingles = left.field("shared")
    overlaps = intersection_sizes(
        shingles, shingles if right is None else right.field("shared")
    )
    adjacency = (
        100 * overlaps >= min_percent * (sizes[0][:, None] + sizes[1] - overlaps)
    ) & (ids[0][:, None] != ids[1])

    # Label propagation: each set takes the minimum label among itself and its neighbors until convergence.
    sentinel, labels = np.iinfo(np.int64).max, ids
    while True:
        right_labels = np.minimum(
            labels[1], np.where(adjacency, labels[0][:, None], sentinel).min(axis=0)
        )
        left_labels = np.minimum(
            right_labels if right is None else labels[0],
            np.where(adjacency, right_labels, sentinel).min(axis=1),
        )
        if np.array_equal(left_labels, labels[0]) and np.array_equal(
            right_labels, labels[1]
        ):
            break
        labels = [left_labels, right_labels]
    links = np.array([ids[0], labels[0], adjacency @ copies[1]])
    if right is not None:
        links = np.append(links, [ids[1], labels[1], copies[0] @ adjacency], axis=1)
    return links[:, links[2] > 0]
