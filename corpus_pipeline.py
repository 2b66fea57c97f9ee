"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the data directory, from which it reads labels or
benchmark items. Every stage except the last preserves its input columns, regardless of their names.
See :mod:`vitalstream.llm` for how nulls, ties, duplicate rows, very long texts and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    piece_encoding,
    text_quality,
)
from vitalstream.llm.jobs import ENCODING_TOKENIZER, read_corpus_table
from vitalstream.llm.piece_model import PieceModel
from vitalstream.llm.tokenizer_files import tokenizer_path
from vitalstream.sources.workspace import Workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive, or dissimilar to those labelled high quality."""
    return text_quality.filter_documents_by_quality(
        docs, text_quality.get_trusted_ids(read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate three-line windows, keeping the first occurrence, and drop documents left blank as a result."""
    return line_dedup.rewrite_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, including variants with different numbers, names or units."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and a ``round_trips`` flag for lossless decoding."""
    return piece_encoding.encode_documents(
        docs, PieceModel.load(tokenizer_path(ENCODING_TOKENIZER))
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet under the stage name, in ``out_dir`` (default: the shared directory),
    and read back as the input to the next stage.
    """
    workspace = Workspace(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.save(name, stage(spark, docs, sf_dir))
    return docs
