"""Document quality filtering, based on whether a document is closer to trusted text or to the raw corpus.

Unigrams, bigrams and word suffixes are hashed into a fixed number of buckets. One multinomial over the buckets is fit
on trusted documents and another on the whole corpus, and each document is scored by its mean log-likelihood ratio
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). A threshold replaces resampling,
so the result is deterministic. Only built-in Spark functions are used.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.sql import named_columns, quoted
from vitalstream.llm.corpus import (
    DOC,
    DOC_ID,
    WORD,
    with_passthrough_columns,
    doc_id_from_key,
    broadcast_if_small,
    restore_original_columns,
    settle,
)

# Weights are fixed-point integers (millionths of a nat), so their sums do not depend on summation order.
_UNITS_PER_NAT = 10**6

# Trusted counts are smoothed with the corpus distribution as a prior, weighted as this many features per bucket. With
# little trusted text the two models therefore stay close, and a document is not rejected just for unseen content.
PRIOR_FEATURES_PER_BUCKET = 5

# Features per word: unigram, bigram and two-byte suffix. The suffix captures trailing punctuation or noise.
_FEATURES = (
    "hash(word)",
    "hash(word, get(words, at + 1), 0)",
    "hash(substring(CAST(word AS binary), -2), 1)",
)

# Splitting on a single character is much faster than matching words with a regex.
_NORMALIZED_WHITESPACE = reduce(
    lambda expr, char: f"replace({expr}, '{char}', ' ')", "\t\n\v\f\r", "text"
)
_TEXT = "coalesce(CAST(text AS string), '')"
_DIGEST = f"unhex(sha2({_TEXT}, 256))"
_SYMBOL = quoted("[#*$%&|<>]+")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    buckets: int = 10_000
    # In nats per feature. Negative because on a clean corpus the two models agree and all documents score near zero.
    min_log_ratio: float = -0.25
    min_words: int = 20
    repeat_window_words: int = 8
    max_repeat_percent: int = 30


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of documents labelled good and not labelled toxic. Null labels are treated as missing."""
    return labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def evaluate_documents(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics, ``base_failed``, the ``kept`` flag and ``log_ratio`` for each document.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words in windows that occur more than once in the text). The base rules
    reject texts that are null, too short or too repetitive. Any other text is kept if its ratio meets the threshold.

    ``trusted`` holds the ``doc_id`` of the positive training examples; null, duplicate and unknown ids are
    tolerated. Without trusted text every ratio is 0 and only the base rules apply. Both models count each distinct
    text once, as trusted if any of its copies is, so duplicates do not affect the result. Every row is still scored.
    See :mod:`vitalstream.llm` for other edge cases.
    """
    verdicts = docs.selectExpr(f"{DOC} AS doc").join(
        settle(_compute_verdicts(docs, trusted, rules)), "doc"
    )
    return verdicts.selectExpr(f"{doc_id_from_key()} AS doc_id", "* EXCEPT (doc)")


def filter_documents_by_quality(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`evaluate_documents` keeps, unchanged."""
    rejected = broadcast_if_small(
        _compute_verdicts(docs, trusted, rules).where("NOT kept").select("doc")
    )
    return restore_original_columns(
        with_passthrough_columns(docs, doc=DOC).join(rejected, "doc", "left_anti"), docs
    )


def fit_log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> list[int]:
    """Return each bucket's log probability ratio between trusted text and all text, in millionths of a nat."""
    features = (
        _deduplicate_texts(docs, trusted)
        .select(
            "is_trusted",
            "repeats",
            *named_columns(
                words=f"array_remove(split({_NORMALIZED_WHITESPACE}, ' '), '')"
            ),
        )
        .selectExpr("*", "posexplode_outer(words) AS (at, word)")
        .where("word IS NOT NULL")
        .selectExpr(
            "is_trusted",
            "repeats",
            f"explode(array({', '.join(_FEATURES)})) AS feature",
        )
    )
    counts = (
        features.groupBy("repeats", *named_columns(bucket=f"pmod(feature, {buckets})"))
        .agg(*named_columns(raw="count(*)", target="sum(is_trusted)"))
        .groupBy("bucket")
        .agg(
            *named_columns(raw="sum(raw DIV repeats)", target="sum(target DIV repeats)")
        )
    )
    frequencies = counts.selectExpr(
        "*", "raw / sum(raw) OVER () AS raw_share", "sum(target) OVER () AS all_target"
    )
    prior = PRIOR_FEATURES_PER_BUCKET * buckets
    ratio = f"(target + {prior} * raw_share) / (all_target + {prior}) / raw_share"
    log_ratios = dict(
        frequencies.selectExpr(
            "bucket", f"bigint(rint(ln({ratio}) * {_UNITS_PER_NAT}))"
        ).collect()
    )
    return [log_ratios.get(bucket, 0) for bucket in range(buckets)]


def _deduplicate_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Keep the lowest-id row for each ``text``, setting ``is_trusted`` if any copy is trusted.

    Duplicates are detected by digest to avoid shuffling the texts. Rows with the same id and text are
    indistinguishable, so all of them are kept and ``repeats`` holds their count.
    """
    trusted_ids = broadcast_if_small(
        trusted.selectExpr(f"{DOC_ID} AS doc_id")
        .distinct()
        .withColumn("is_trusted", F.lit(1))
    )
    texts = docs.selectExpr(
        f"{DOC_ID} AS doc_id", f"{_DIGEST} AS digest", f"{_TEXT} AS text"
    )
    digest_stats = (
        texts.groupBy("digest", "doc_id")
        .agg(*named_columns(n="count(*)"))
        .join(trusted_ids, "doc_id", "left")
        .groupBy("digest")
        .agg(
            *named_columns(
                lowest="min(struct(doc_id, n))",
                n_rows="sum(n)",
                is_trusted="max(is_trusted)",
            )
        )
    )
    duplicate_or_trusted = broadcast_if_small(
        digest_stats.where("n_rows > 1 OR is_trusted = 1").drop("n_rows")
    )
    return (
        texts.join(duplicate_or_trusted, "digest", "left")
        .where("lowest IS NULL OR doc_id <=> lowest.doc_id")
        .select(
            "text",
            *named_columns(
                is_trusted="coalesce(is_trusted, 0)", repeats="coalesce(lowest.n, 1)"
            ),
        )
    )


def _hash_ngrams(tokens: str) -> str:
    """Build a SQL expression for the unigram and bigram hashes of an array of hashed tokens."""
    return f"concat({tokens}, transform({_drop_last(tokens, 1)}, (token, at) -> hash(token, {tokens}[at + 1])))"


def _drop_last(array: str, count: int) -> str:
    return f"slice({array}, 1, greatest(size({array}) - {count}, 0))"


def _compute_verdicts(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return one row per ``doc``. Words are exploded and re-aggregated within a task so that Spark can use codegen."""
    # Spark constant-folds this expression, and parses it much faster than an array of thousands of literals.
    weights = f"CAST(split('{' '.join(map(str, fit_log_ratios(docs, trusted, rules.buckets)))}', ' ') AS array<int>)"
    word_weight = " + ".join(
        f"{weights}[pmod({feature}, {rules.buckets})]" for feature in _FEATURES
    )
    mean_log_ratio = f"sum(if(word IS NULL, 0, {word_weight})) / greatest(count(word), 1) / {len(_FEATURES) * _UNITS_PER_NAT}"
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    metrics = _compute_base_metrics(
        docs.selectExpr(f"{DOC} AS doc", f"{_TEXT} AS text"), rules.repeat_window_words
    )
    group_cols = [name for name in metrics.columns if name != "words"]
    return (
        metrics.selectExpr("*", "posexplode_outer(words) AS (at, word)")
        .groupBy(group_cols)
        .agg(*named_columns(log_ratio=mean_log_ratio))
        .select(
            *group_cols,
            *named_columns(
                base_failed=base_failed,
                kept=f"NOT base_failed AND log_ratio >= {rules.min_log_ratio}D",
            ),
            "log_ratio",
        )
    )


def _compute_base_metrics(texts: DataFrame, width: int) -> DataFrame:
    """Return each ``doc`` with its ``words`` and base metrics.

    Windows are first compared by a hash of four of their words. The full text is only compared where hashes match.
    """
    sampled_words = ", ".join(
        f"words[at + {shift}]" for shift in (width // 3, 2 * width // 3, width - 1)
    )
    sketch_keys = "transform(sketches, (key, at) -> struct(key AS key, at AS at))"
    text_keys = f"transform(suspects, at -> struct(array_join(slice(words, at + 1, {width}), ' ') AS key, at AS at))"
    column_exprs = {
        "parts": f"split({_NORMALIZED_WHITESPACE}, ' ')",
        "words": "array_remove(parts, '')",
        "lines": f"filter(split(text, '\n'), line -> line RLIKE {WORD})",
        "sketches": f"transform(slice(words, 1, greatest(size(words) - {width - 1}, 0)), (w, at) -> hash(w, {sampled_words}))",
        "by_sketch": f"if(size(array_distinct(sketches)) < size(sketches), sort_array({sketch_keys}), array())",
        "suspects": _duplicate_window_positions("by_sketch"),
        "by_text": f"sort_array({text_keys})",
        "starts": f"sort_array({_duplicate_window_positions('by_text')})",
    }
    for name, expression in column_exprs.items():
        texts = texts.withColumn(name, F.expr(expression))
    newly_covered = f"transform(starts, (start, rank) -> least({width}, start - get(starts, rank - 1)))"
    return texts.selectExpr(
        "doc",
        "words",
        "bigint(size(words)) AS n_words",
        "bigint(length(text) - size(parts) + 1) AS word_chars",
        f"bigint(octet_length(array_join(regexp_extract_all(text, {_SYMBOL}, 0), ''))) AS n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"aggregate({newly_covered}, 0L, (total, covered) -> total + covered) AS n_repeat_words",
    )


def _duplicate_window_positions(windows: str) -> str:
    """Build a SQL expression for the positions of windows with a duplicate ``key``. Input must be sorted by ``key``."""
    is_duplicate = f"each.key = get({windows}, rank - 1).key OR each.key = get({windows}, rank + 1).key"
    return f"filter({windows}, (each, rank) -> {is_duplicate}).at"
