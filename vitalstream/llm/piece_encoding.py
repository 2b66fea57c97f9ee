"""SentencePiece encoding and decoding, with the lattice of each distinct word built by a join.

Texts are pre-tokenized into *words* at boundaries that no piece can span, so each distinct word is encoded
independently and only once per corpus. A word's substrings are joined to the piece table, the matches are grouped
into its lattice, and the best path is found by a Viterbi fold. The ids match those of the SentencePiece library.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.planning import filter_without_pushdown
from vitalstream.functions.sql import named_columns, record
from vitalstream.llm.batches import (
    SLICE_BYTES,
    chunk_ranges,
    get_byte_buffer,
    split_texts,
    build_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_batches,
)
from vitalstream.llm.corpus import DOC_TYPE, doc_id_from_key, select_keyed_texts, settle
from vitalstream.llm.piece_model import (
    MERGE_FIELD_BITS,
    SPACE_MARK,
    PairRanks,
    PieceModel,
)
from vitalstream.llm.vocabulary import (
    MAX_HEAD_WORDS,
    preaggregate_counts,
    get_head_words,
    lookup_head_indices,
)

# The fold copies its state at every step, so its runtime is quadratic in word length. The few words longer than
# this are passed unsplit to the SentencePiece library instead.
MAX_LATTICE_CHARS = 64

# Path tokens are bit-packed like merges: this flag, the position, the byte index within the character, and the id.
_TOKEN_MARK = 2**62
_ID_BITS = MERGE_FIELD_BITS - 2


class _PreTokenizer(NamedTuple):
    """Splits texts into words."""

    inner_byte_pairs: np.ndarray
    adds_space: bool

    def words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        if SPACE_MARK.encode() in get_byte_buffer(texts)[0].tobytes():
            texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, offsets = get_byte_buffer(texts)
        is_word_start = np.ones(len(data), bool)
        is_word_start[1:] = ~self.inner_byte_pairs[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return split_texts(data, offsets, is_word_start)


class _Decoder(NamedTuple):
    """Decodes lists of token ids into texts."""

    surfaces: pa.BinaryArray
    adds_space: bool

    def texts(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        surfaces = self.surfaces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.surfaces)))
        )
        data, byte_offsets = get_byte_buffer(surfaces)
        offsets = byte_offsets[
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        texts = (
            data[start:stop].tobytes().decode(errors="replace")
            for start, stop in pairwise(offsets)
        )
        stripped = [text.removeprefix(" " * self.adds_space) for text in texts]
        return pa.array(stripped, pa.string(), mask=np.asarray(token_ids.is_null()))


def encode_documents(
    docs: DataFrame, model: PieceModel, max_head_words: int = MAX_HEAD_WORDS
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if the ids decode to the original text. No BOS or EOS token is added, so an empty text has
    no tokens. Up to ``max_head_words`` frequent words are broadcast and the rest are joined; the limit does not affect
    the result. See :mod:`vitalstream.llm` for nulls, duplicate rows and other edge cases.
    """
    pre_tokenizer = _PreTokenizer(model.inner_byte_pairs(), model.adds_space)
    texts = select_keyed_texts(docs)
    counts = texts.select("text").mapInArrow(
        partial(_count_words, pre_tokenizer), "word string, n bigint"
    )
    encoded_words = settle(
        encode_words(counts.groupBy("word").agg(*named_columns(n="sum(n)")), model)
    )
    head_words = (
        get_head_words(encoded_words, max_head_words)
        .drop("n")
        .toArrow()
        .combine_chunks()
    )
    head = docs.sparkSession.sparkContext.broadcast(head_words)

    rare_words = texts.mapInArrow(
        partial(_extract_rare_words, pre_tokenizer, head),
        f"doc {DOC_TYPE}, words array<string>",
    )
    matched = rare_words.selectExpr("doc", "posexplode(words) AS (at, word)").join(
        encoded_words, "word"
    )
    rare_by_doc = matched.groupBy("doc").agg(
        *named_columns(rare="sort_array(collect_set(struct(at, ids)))")
    )
    rare_ids = rare_by_doc.select(
        "doc",
        *named_columns(
            ids="flatten(rare.ids)", sizes="transform(rare, word -> size(word.ids))"
        ),
    )

    # This join shuffles the texts, so compress them first: Spark's own codec favors speed over compression ratio.
    compressed = texts.mapInArrow(_compress, f"doc {DOC_TYPE}, packed binary").join(
        settle(rare_ids), "doc", "left"
    )
    assemble = partial(
        _assemble_token_ids,
        pre_tokenizer,
        _Decoder(pa.array(model.surfaces), model.adds_space),
        head,
    )
    schema = "doc_id bigint, token_ids array<int>, n_tokens bigint, round_trips boolean"
    return compressed.selectExpr(
        f"{doc_id_from_key()} AS doc_id", "packed", "ids", "sizes"
    ).mapInArrow(assemble, schema)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``encoded`` with its ``token_ids`` decoded into a ``text`` column.

    The result is exactly the original text, except that SentencePiece treats its whitespace marker as a space.
    A null list decodes to null. Control tokens, null ids and out-of-range ids are skipped, and byte tokens that
    are not valid UTF-8 decode to U+FFFD.
    """
    decoder = _Decoder(pa.array(model.surfaces), model.adds_space)

    @F.arrow_udf("string")
    def decode_ids(token_ids: pa.Array) -> pa.Array:
        return decoder.texts(token_ids)

    return encoded.withColumn("text", decode_ids("token_ids"))


def encode_words(vocabulary: DataFrame, model: PieceModel) -> DataFrame:
    """Add token ``ids`` to a DataFrame of distinct words (``word`` and its count ``n``)."""
    spark = vocabulary.sparkSession
    costs = model.costs()
    if len(model.surfaces) > 2**_ID_BITS:
        raise ValueError(f"a model can have {2**_ID_BITS} pieces at most")
    piece_table = pa.Table.from_pylist(
        [
            dict(piece=piece, id=model.ids[piece], cost=costs[piece] or None)
            for piece in costs
        ]
    )
    pieces = F.broadcast(
        spark.createDataFrame(piece_table, "piece string, id int, cost array<bigint>")
    )

    # Repartition by word before exploding, so that grouping the edges needs no further shuffle.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    substrings = (
        filter_without_pushdown(vocabulary, f"length(word) <= {MAX_LATTICE_CHARS}")
        .mapInArrow(
            partial(_add_lattice_nodes, model.pair_ranks()),
            "word string, n bigint, nodes array<int>",
        )
        .repartition(n_partitions, "word")
        .selectExpr("*", "explode(sequence(1, size(nodes) - 1)) AS node")
        .selectExpr(
            "*", f"explode(sequence(1, least({max(map(len, costs))}, node))) AS span"
        )
        .selectExpr(
            "*",
            "nodes[node - span] AS start",
            "substring(word, start + 1, nodes[node] - start) AS piece",
        )
    )
    edges = substrings.join(pieces, "piece", "left").where("id IS NOT NULL OR span = 1")
    edges = edges.selectExpr(
        "word",
        "n",
        "struct(node, span, node - span AS origin, start, id, cost) AS edge",
    )
    lattices = edges.groupBy("word", "n").agg(
        *named_columns(edges="sort_array(collect_list(edge))")
    )
    best_paths = lattices.selectExpr(
        "word", "n", f"{_build_viterbi_expr(model)} AS ids"
    )

    encode_fallback = partial(
        _encode_with_sentencepiece,
        spark.sparkContext.broadcast(model.for_single_words()),
    )
    long_words = filter_without_pushdown(
        vocabulary, f"length(word) > {MAX_LATTICE_CHARS}"
    )
    return best_paths.union(
        long_words.mapInArrow(encode_fallback, "word string, n bigint, ids array<int>")
    )


def _add_lattice_nodes(
    pair_ranks: PairRanks, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the ``nodes`` of each word's lattice: the character offsets at which a token could start or end.

    There is no node between two characters that merge before either could merge with its other neighbor.
    """
    for batch in slice_batches(batches, "word"):
        data, offsets = get_byte_buffer(batch["word"])
        byte_pairs = np.pad(data[:-1].astype(np.uint16) << 8 | data[1:], 1)
        neighbor_ranks = np.minimum(
            np.roll(pair_ranks.as_end[byte_pairs], 1),
            np.roll(pair_ranks.as_start[byte_pairs], -1),
        )
        is_char_start = data & 0xC0 != 0x80
        is_node = np.append(is_char_start, True) & (
            pair_ranks.alone[byte_pairs] >= neighbor_ranks
        )
        is_node[offsets] = True
        stops = np.flatnonzero(is_node)[1:]
        char_offsets = lengths_to_offsets(is_char_start)
        word_offsets = np.searchsorted(stops, offsets, "right")
        nodes = np.insert(
            char_offsets[stops]
            - char_offsets[offsets][offsets_to_parent_indices(word_offsets)],
            word_offsets[:-1],
            0,
        )
        yield batch.append_column(
            "nodes",
            build_list_array(
                word_offsets + np.arange(len(word_offsets)), nodes.astype(np.int32)
            ),
        )


def _build_viterbi_expr(model: PieceModel) -> str:
    """Build a SQL expression that runs Viterbi as one fold over ``edges``, sorted by end node and then by span.

    The state holds the lowest-cost path to each finalized node (``done``) and the ``best`` path so far to the next.
    A path is an integer array, encoded so that cheaper paths sort first lexicographically. It starts with its cost:
    the sorted merges (BPE), or the total cost and the start of the last edge (unigram). The tokens follow, each
    flagged to sort after every merge. An out-of-vocabulary character has an edge with a null id and uses byte fallback.
    """
    position_expr = f"shiftleft(edge.start, {MERGE_FIELD_BITS})"
    token_expr = f"{_TOKEN_MARK}L | {position_expr} | edge.id"

    def extend_path(path: str) -> str:
        if not model.is_bpe:
            cost_expr = f"array({path}[0] + edge.cost[0], edge.start)"
            return f"concat({cost_expr}, slice({path}, 3, size({path})), array({token_expr}))"
        merged_path = f"sort_array(concat({path}, transform(edge.cost, merge -> merge + {position_expr})))"
        return (
            f"array_append(if(edge.cost IS NULL, {path}, {merged_path}), {token_expr})"
        )

    hex_bytes = "regexp_extract_all(hex(substring(word, edge.start + 1, 1)), '..', 0)"
    byte_id = f"shiftleft(number, {_ID_BITS}) | {model.first_byte_id} + int(conv(octet, 16, 10))"
    byte_fallback_path = f"concat(state.best, transform({hex_bytes}, (octet, number) -> {_TOKEN_MARK}L | {position_expr} | {byte_id}))"
    single_span_path = (
        f"if(edge.id IS NULL, {byte_fallback_path}, {extend_path('state.best')})"
    )
    step_expr = f"""if(edge.span = 1,
        {record(done="array_append(state.done, state.best)", best=single_span_path)},
        {record(done="state.done", best=f"least(state.best, {extend_path('state.done[edge.origin]')})")})"""
    empty_path = "CAST(array() AS array<bigint>)" if model.is_bpe else "array(0L, 0L)"
    initial_state = record(done=f"array_repeat({empty_path}, 0)", best=empty_path)
    ids_expr = f"transform(filter(state.best, entry -> entry >= {_TOKEN_MARK}L), entry -> int(entry & {2**_ID_BITS - 1}))"
    return f"aggregate(edges, {initial_state}, (state, edge) -> {step_expr}, state -> {ids_expr})"


def _encode_with_sentencepiece(
    model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "word"):
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=model.value, num_threads=1
        )
        yield batch.append_column(
            "ids",
            pa.array(processor.encode(batch["word"].to_pylist()), pa.list_(pa.int32())),
        )


def _count_words(
    cutter: _PreTokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    word_arrays = (cutter.words(batch["text"])[0] for batch in slice_batches(batches))
    return preaggregate_counts(
        pa.table({"word": words.dictionary, "n": np.bincount(words.indices.to_numpy())})
        for words in word_arrays
    )


def _lookup_head_indices(words: pa.DictionaryArray, head: pa.Table) -> np.ndarray:
    return lookup_head_indices(words.dictionary, head)[words.indices.to_numpy()]


def _extract_rare_words(
    cutter: _PreTokenizer, head: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, offsets = cutter.words(batch["text"])
        is_rare = _lookup_head_indices(words, head.value) < 0
        rare_words = build_list_array(
            lengths_to_offsets(is_rare)[offsets],
            words.filter(is_rare).dictionary_decode(),
        )
        yield pa.record_batch({"doc": batch["doc"], "words": rare_words})


def _compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_batches(batches):
        compressed = pa.array(
            map(compress, batch["text"].cast(pa.binary()).to_pylist()), pa.binary()
        )
        yield pa.record_batch({"doc": batch["doc"], "packed": compressed})


def _decompress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        compressed = batch["packed"].to_pylist()
        for start, stop in chunk_ranges(
            list(map(zstandard.frame_content_size, compressed)), SLICE_BYTES
        ):
            texts = pa.array(map(decompress, compressed[start:stop]), pa.binary()).view(
                pa.string()
            )
            yield batch[start:stop].append_column("text", texts)


def _assemble_token_ids(
    cutter: _PreTokenizer,
    decoder: _Decoder,
    head: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate the token ids of each text's words. Rare words are matched to the joined ids by position."""
    head_ids = head.value["ids"].combine_chunks().cast(pa.list_(pa.int32()))
    for batch in _decompress(batches):
        words, offsets = cutter.words(batch["text"])
        rare_ids = build_list_array(
            lengths_to_offsets(batch["sizes"].flatten().to_numpy()),
            batch["ids"].flatten(),
        )
        indices = _lookup_head_indices(words, head.value)
        indices[indices < 0] = len(head_ids) + np.arange(len(rare_ids))
        ids_per_word = pa.concat_arrays([head_ids, rare_ids]).take(indices)
        token_offsets = ids_per_word.offsets.to_numpy()[offsets].astype(np.int64)
        token_ids = build_list_array(token_offsets, ids_per_word.values)
        checks = {
            "n_tokens": np.diff(token_offsets),
            "round_trips": pc.equal(decoder.texts(token_ids), batch["text"]),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "token_ids": token_ids, **checks}
        )
