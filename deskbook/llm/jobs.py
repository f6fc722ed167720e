"""Report jobs that run the corpus operators with production settings on a directory's `documents` and `embeddings`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from deskbook.llm.language_id import identify_languages, train_identifier
from deskbook.llm.license_scan import scan_licenses
from deskbook.llm.license_templates import MENTION_TEMPLATES
from deskbook.llm.mixing import MixtureConfig, compute_copy_counts
from deskbook.llm.near_duplicates import find_near_duplicates
from deskbook.llm.neighbours import build_forest, search_forest
from deskbook.llm.pieces import encode_pieces
from deskbook.llm.quality import evaluate_quality
from deskbook.llm.repeated_spans import remove_repeated_spans
from deskbook.llm.secret_scan import GENERIC_RULES, scan_secrets
from deskbook.llm.token_store import TokenStore
from deskbook.llm.tokenizing import TextEncoder, tokenizer_path
from deskbook.storage.scratch import resolve_output_path

TRAINING_MIXTURE = MixtureConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1
NEIGHBOUR_RELAXATION = 2.0


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mixture, with its source's size and target."""
    copy_counts_df = compute_copy_counts(
        _read_documents(spark, source_dir, "source"), TRAINING_MIXTURE
    )
    return copy_counts_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write documents as compressed token ids, then read them back and report each one's offset, length and checksum."""
    encoder = TextEncoder(
        tokenizer_file or tokenizer_path(WORD_TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
        by_word=not tokenizer_file,
    )
    store = TokenStore(spark, resolve_output_path(spark, output_dir))
    store.write(_read_documents(spark, source_dir), encoder)
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a language identifier on a 75% split of the documents and predict the language of every document."""
    docs = _read_documents(spark, source_dir, "lang").withColumn(
        "held_out", expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    identifier = train_identifier(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), identifier).drop("text")


def repeated_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove spans that already occur earlier in the corpus and report what was removed from each document."""
    return remove_repeated_spans(_read_documents(spark, source_dir))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is the one to keep."""
    return find_near_duplicates(_read_documents(spark, source_dir))


def sentence_pieces(
    spark: SparkSession, source_dir: str, model_file: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece ids and whether they round-trip to the original text."""
    docs = _read_documents(spark, source_dir)
    return encode_pieces(
        docs, model_file or tokenizer_path(SENTENCEPIECE_MODEL_FILE), verify=True
    ).drop("text")


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a digest of the generic rules' matches."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(_read_documents(spark, source_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's licence keyword mentions, all matched labels and the highest match score."""
    notices = col("notices")
    mentions = F.filter(
        notices,
        lambda notice: notice["label"].isin(
            *[template.label for template in MENTION_TEMPLATES]
        ),
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_licenses(_read_documents(spark, source_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["word"]).alias("first_word"),
        array_max(mentions["word"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(notices["score"]), lit(0.0)).alias("score"),
    )


def nearest_neighbours(
    spark: SparkSession, source_dir: str, relaxation: float = NEIGHBOUR_RELAXATION
) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding the query itself."""
    embeddings_df = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return search_forest(
        build_forest(embeddings_df),
        embeddings_df.filter("vec_id % 20 = 0"),
        k=20,
        relaxation=relaxation,
    )


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's counts, its distances from its language's profile, and whether it passes the filters."""
    return evaluate_quality(_read_documents(spark, source_dir, "lang")).drop(
        "text", "lang"
    )


def _read_documents(
    spark: SparkSession, source_dir: str, *extra_columns: str
) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", "text", *extra_columns
    )
