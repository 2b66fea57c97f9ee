"""Token counts behind a cache, so that no text is encoded twice, in one run or over many."""

import hashlib
import json
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.sql import named_columns
from vitalstream.llm.batches import (
    get_byte_buffer,
    split_texts,
    lengths_to_offsets,
    slice_batches,
    segment_sums,
)
from vitalstream.llm.corpus import DOC_ID, TEXT, broadcast_if_small, settle
from vitalstream.sources.workspace import Workspace

CACHE_TABLE = "token_count_cache"
CACHE_SCHEMA = "tokenizer_digest string, content_digest binary, n_tokens bigint"
TOKEN_LIMIT = 512

_SLICE_BYTES = 2**23
_TEXTS_PER_CALL = 256


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    cache_dir: str | None = None,
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_tokens``, and whether those are ``over_limit``.

    ``tokenizer_file`` is a ``.json`` of the tokenizers library or a SentencePiece ``.model``. A text is counted as
    that library encodes it, without added special tokens, truncation or padding.

    Counts are kept in a table in ``cache_dir``, under a digest of the tokenizer's file and version and a digest of
    the content. Only the distinct texts that it lacks are encoded, and they are appended as one atomic load.
    Without ``cache_dir`` the cache starts empty, in the shared folder. Content is normalised only in ways that
    cannot change a count, as :mod:`vitalstream.llm` describes along with other odd input; an empty text has 0 tokens.
    """
    spark = docs.sparkSession
    tokenizer_file = Path(tokenizer_file)
    if tokenizer_file.suffix not in _COUNTERS:
        raise ValueError(f"{tokenizer_file} is neither a .json nor a .model tokenizer")
    library, make_counter = _COUNTERS[tokenizer_file.suffix]
    model = tokenizer_file.read_bytes()
    version = hashlib.sha256(
        f"{library.__name__} {library.__version__} ".encode() + model
    ).hexdigest()
    cache = Workspace(spark, cache_dir).appended(CACHE_TABLE, CACHE_SCHEMA)

    def stored() -> DataFrame:
        return cache.read().where(F.col("tokenizer_digest") == version)

    texts = docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text")
    texts = texts.selectExpr(
        "*",
        "bigint(octet_length(text)) AS n_bytes",
        "unhex(sha2(text, 256)) AS content_digest",
    )
    digests = settle(texts.drop("text"))
    misses = broadcast_if_small(
        digests.select("content_digest")
        .distinct()
        .join(stored(), "content_digest", "left_anti")
    )
    if not misses.isEmpty():
        # Spark moves a broadcast join below the grouping, so a run with few misses shuffles only their texts.
        distinct = texts.groupBy("content_digest").agg(
            *named_columns(text="first(text)")
        )
        missed = distinct.join(misses, "content_digest", "left_semi")
        encode = partial(_encode, make_counter, spark.sparkContext.broadcast(model))
        counted = missed.mapInArrow(encode, "content_digest binary, n_tokens bigint")
        cache.append(
            counted.select(F.lit(version).alias("tokenizer_digest"), "*"),
            uuid.uuid4().hex,
        )

    # Two runs at the same time may both have added a text.
    counts = settle(
        stored().groupBy("content_digest").agg(*named_columns(n_tokens="max(n_tokens)"))
    )
    found = digests.join(counts, "content_digest", "left")
    return found.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {limit} AS over_limit"
    )


def _encode(
    make_counter, model, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    count = None
    for batch in slice_batches(batches, size=_SLICE_BYTES):
        count = count or make_counter(model.value)
        yield batch.select(["content_digest"]).append_column(
            "n_tokens", pa.array(count(batch["text"]), pa.int64())
        )


def _lengths(encode: Callable[[list[str]], list], texts: pa.Array) -> np.ndarray:
    strings = texts.to_numpy(zero_copy_only=False).tolist()
    calls = (
        encode(strings[start : start + _TEXTS_PER_CALL])
        for start in range(0, len(strings), _TEXTS_PER_CALL)
    )
    return np.fromiter(
        (len(encoding) for encodings in calls for encoding in encodings),
        np.int64,
        len(strings),
    )


def _sentencepiece_counter(model: bytes) -> Callable[[pa.Array], np.ndarray]:
    return partial(
        _lengths,
        sentencepiece.SentencePieceProcessor(model_proto=model, num_threads=1).encode,
    )


def _tokenizers_counter(model: bytes) -> Callable[[pa.Array], np.ndarray]:
    # Spark runs a task per core already, and each further thread would hold memory of its own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    token_bytes = _get_token_byte_lengths(json.loads(model))
    return (
        partial(_lengths, encode)
        if token_bytes is None
        else partial(_count_by_word, encode, token_bytes)
    )


def _get_token_byte_lengths(config: dict) -> np.ndarray | None:
    """How many bytes of text each token stands for, if the tokenizer is a plain byte-level BPE, or else None.

    Such a tokenizer covers every byte, and starts afresh at a space that follows a visible ASCII character.
    """
    splitter = config.get("pre_tokenizer") or {}
    model = config["model"]
    added = config.get("added_tokens", [])
    if (
        splitter.get("type") != "ByteLevel"
        or not splitter.get("use_regex", True)
        or model.get("type") != "BPE"
    ):
        return None
    alters_text = config.get("normalizer") or splitter.get("add_prefix_space")
    has_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    spans_spaces = any(
        " " in token["content"] or token["lstrip"] or token["rstrip"] for token in added
    )
    lacks_bytes = (
        set(tokenizers.pre_tokenizers.ByteLevel.alphabet()) - model["vocab"].keys()
    )
    if alters_text or has_affixes or spans_spaces or lacks_bytes:
        return None
    sizes = {number: len(token) for token, number in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.array([sizes.get(number, 0) for number in range(max(sizes) + 1)])


def _count_by_word(
    encode: Callable[[list[str]], list], token_bytes: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """The lengths that ``encode`` would give, for the price of encoding each distinct word once.

    Words are strung together wherever that changes nothing, because a call costs more than a word.
    """
    data, offsets = get_byte_buffer(texts)
    cut_before = data == ord(" ")
    cut_before[1:] &= (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    words, word_offsets = split_texts(data, offsets, cut_before)

    counts = np.empty(len(words.dictionary), np.int64)
    joinable = np.asarray(
        pc.match_substring_regex(words.dictionary, r"(?s)\A .*[!-~]\z")
    )
    counts[~joinable] = _lengths(encode, words.dictionary.filter(~joinable))
    data, offsets = get_byte_buffer(words.dictionary.filter(joinable))
    strings = (
        data[a:b].tobytes().decode()
        for a, b in pairwise([*offsets[::_TEXTS_PER_CALL], len(data)])
    )
    token_starts = lengths_to_offsets(
        np.concatenate([token_bytes[encode([string])[0].ids] for string in strings])
    )
    counts[joinable] = np.diff(np.searchsorted(token_starts, offsets))
    return segment_sums(word_offsets, counts[words.indices.to_numpy()])


_COUNTERS = {
    ".json": (tokenizers, _tokenizers_counter),
    ".model": (sentencepiece, _sentencepiece_counter),
}
