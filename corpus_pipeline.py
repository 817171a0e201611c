"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema,
including extra columns. Every stage accepts an empty DataFrame and treats null text as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession

from tillsift.common.scratch import materialize_to_parquet
from tillsift.llm.exact_dedup import deduplicate
from tillsift.llm.language import drop_rejected, train_language_identifier
from tillsift.llm.minhash import MinHash
from tillsift.llm.mixing import mix_documents
from tillsift.llm.near_dedup import drop_near_duplicates
from tillsift.llm.packing import pack_documents
from tillsift.llm.queries import (
    EOS_TOKEN_ID,
    TRAINING_MIX,
    read_documents,
    get_tokenizer_path,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the `lang` column.

    A null `lang` does not by itself cause a document to be dropped.
    """
    return drop_rejected(docs, train_language_identifier(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace.

    Keeps the longest text, breaking ties by smallest ID. Fully identical rows are also deduplicated.
    """
    return deduplicate(docs).survivors()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID per cluster. Rows with no words or a null ID are retained."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, similarity_pct=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target size. Rows with no words are dropped."""
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including duplicates, into sequences of 2,048 token IDs."""
    return pack_documents(docs, get_tokenizer_path(), EOS_TOKEN_ID)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results to Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return PIPELINE_STAGES[-1][1](spark, docs, sf_dir)
