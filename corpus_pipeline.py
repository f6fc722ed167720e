"""Pipeline from raw documents to training token ids: filter, deduplicate, redact secrets, resample and tokenize.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
preserve the input columns, regardless of their names. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from deskbook.llm.jobs import SENTENCEPIECE_MODEL_FILE, TRAINING_MIXTURE
from deskbook.llm.mixing import resample_documents
from deskbook.llm.near_duplicates import drop_near_duplicates
from deskbook.llm.pieces import encode_pieces
from deskbook.llm.quality import drop_low_quality
from deskbook.llm.secret_scan import redact_secrets
from deskbook.llm.tokenizing import tokenizer_path
from deskbook.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates pass or fail together."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the rows with the lowest id in each near-duplicate group. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`, keeping every row. For a null text, both columns remain null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times to meet its source's target. Copies keep their id; null counts as a source."""
    return resample_documents(docs, TRAINING_MIXTURE)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with SentencePiece `ids` and `n_tokens`. Null text yields null ids; empty text, an empty array."""
    return encode_pieces(docs, tokenizer_path(SENTENCEPIECE_MODEL_FILE)).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
