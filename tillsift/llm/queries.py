"""Corpus operators with production settings, exposed as functions of a SparkSession and a data directory.

The data directory contains `documents.parquet` and `embeddings.parquet`. Where a query has a SQL equivalent, the SQL
is defined directly after it.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.llm.embedding_dedup import find_near_duplicate_vectors
from tillsift.llm.exact_dedup import deduplicate
from tillsift.llm.language import train_language_identifier
from tillsift.llm.licenses import scan_licenses
from tillsift.llm.minhash import MinHash
from tillsift.llm.mixing import MixConfig, allocate_word_budget
from tillsift.llm.near_dedup import find_near_duplicates
from tillsift.llm.packing import pack_documents, build_piece_manifest
from tillsift.llm.repeats import remove_repeats

TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
EOS_TOKEN_ID = 1


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the training tokenizer's path in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each piece."""
    return build_piece_manifest(
        pack_documents(
            read_documents(spark, data_dir), get_tokenizer_path(), EOS_TOKEN_ID
        )
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, ignoring whitespace."""
    decisions = deduplicate(read_documents(spark, data_dir)).decisions()
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY length(whole) DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS content
      FROM documents)"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 20% `held_out` split from training to measure accuracy."""
    held_out = F.expr("crc32(string(doc_id)) % 5 <=> 0")
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    return (
        train_language_identifier(docs.filter("NOT held_out"))
        .identify(docs.drop("lang"))
        .drop("text")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster within its label, at a cosine similarity threshold of 0.98."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), min_cosine=0.98
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return allocate_word_budget(read_documents(spark, data_dir), TRAINING_MIX)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return each document's removal counts and a hash of what remains."""
    return remove_repeats(read_documents(spark, data_dir), min_bytes=400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at a Jaccard similarity threshold of 0.8 over word bigrams."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinHash(shingle_words=2, similarity_pct=80)
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(read_documents(spark, data_dir))
