"""Jobs that run the corpus operators on the Parquet tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text).
"""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    line_dedup,
    lm_scoring,
    piece_encoding,
    substring_dedup,
    text_quality,
    token_counts,
)
from vitalstream.llm.piece_model import PieceModel
from vitalstream.llm.tokenizer_files import tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "piece_bpe_32k.model"
NEAR_DUPLICATE_SIMILARITY = jaccard_join.SimilarityConfig(
    shingle_words=4, min_percent=85
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads, comments and markup."""
    return html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether each document is suitable for training, using those labeled as good for reference."""
    trusted_ids = text_quality.get_trusted_ids(
        read_corpus_table(spark, data_dir, "labels")
    )
    return text_quality.evaluate_documents(
        read_corpus_table(spark, data_dir, "documents"), trusted_ids
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows across the corpus, keeping the first occurrence of each."""
    return line_dedup.remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by duplicate 200-byte substrings, and hash the remaining text."""
    return substring_dedup.remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have at least 85% Jaccard similarity."""
    return jaccard_join.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_corpus_table(spark, data_dir, "documents"), benchmark
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under context-mixing and unigram language models of the corpus."""
    return lm_scoring.score_documents(read_corpus_table(spark, data_dir, "documents"))


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids and check that they decode back to the original text."""
    model = PieceModel.load(tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir))
    return piece_encoding.encode_documents(
        read_corpus_table(spark, data_dir, "documents"), model
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document. If ``cache_dir`` is set, later runs only tokenize new texts."""
    tokenizer_file = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file, cache_dir
    )
