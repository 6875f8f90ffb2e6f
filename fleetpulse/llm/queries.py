"""Predefined queries, each applying one operator to a full table in `data_dir`.

Tokenizer files are read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, ifnull, lit, regexp_extract

from fleetpulse.llm import curriculum, knn_join, language_id, packing, quality
from fleetpulse.llm.chat import render_dialogue_perspectives
from fleetpulse.llm.frames import with_file_order_index
from fleetpulse.llm.host_reputation import UrlRule, with_url_verdicts, extract_path
from fleetpulse.llm.line_dedup import remove_frequent_lines
from fleetpulse.llm.minhash import SimilarityConfig
from fleetpulse.llm.near_duplicates import find_near_duplicates
from fleetpulse.llm.texts import word_count
from fleetpulse.llm.token_counts import Shortcut, with_token_counts
from fleetpulse.operators.skew import salted_join
from fleetpulse.session import staged

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Source weights at the start, middle and end of training. They average 5, 2 and 1: high-weight
# sources decay, medium-weight sources peak halfway and low-weight sources ramp up.
SCHEDULES = ((7, 5, 3), (1.5, 2.5, 1.5), (0.5, 0.75, 2))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
TOKEN_LIMIT = 4096


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Flag each page as `good` if it is high quality and non-toxic; null if labels are inconclusive.

    Pages are joined to labels on the document id in the last URL path segment, e.g. `/en/123.html`.
    """
    doc_id = regexp_extract(extract_path("url"), r"/(\d+)(\.\w+|/)?\z", 1).try_cast(
        "long"
    )
    pages = pages.select("page_id", "url", doc_id.alias("doc_id"))
    page_counts = staged(pages.groupBy("doc_id").agg(count("*").alias("members")))
    doc_labels = labels.selectExpr(
        "CAST(doc_id AS BIGINT)", "quality = 1 AND toxic = 0 AS good"
    )
    return salted_join(
        pages, doc_labels, "doc_id", "page_id", sizes=page_counts
    ).select("url", "good")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to host reputation from labelled pages."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    labelled_pages = label_pages(pages, table(spark, data_dir, "labels"))
    return with_url_verdicts(pages, labelled_pages, URL_RULES).drop("url")


def build_training_mix(docs: DataFrame, size: Column) -> curriculum.Mix:
    """Mix the sources of `docs`, assigning `SCHEDULES` to them round-robin."""
    schedules = curriculum.assign_schedules_round_robin(docs, SCHEDULES)
    return curriculum.mix_sources(docs, size, schedules, MIX_BUDGET, MAX_EPOCHS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first and last position in the training mix."""
    docs = table(spark, data_dir, "documents")
    doc_sizes = staged(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix = build_training_mix(doc_sizes, col("size"))
    doc_usage = (
        doc_sizes.unionByName(mix.copies, allowMissingColumns=True)
        .groupBy("doc_id", "size", curriculum.source_key())
        .agg(
            (count("epoch") * col("size")).alias("taken"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
        )
    )
    sources = mix.sources.select("*", curriculum.source_key())
    return salted_join(doc_usage, sources, "origin", "doc_id").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "first_position",
        "last_position",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third are `held_out` from training for evaluation."""
    held_out = ifnull(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out)
    prototypes = language_id.learn_prototypes(docs.filter("NOT held_out"))
    unlabelled = docs.select("doc_id", "held_out", "text")
    return language_id.with_language(unlabelled, prototypes).drop("text")


def _tokenize_documents(
    docs: DataFrame, tokenizer_dir: str | None, *keep_cols: str
) -> DataFrame:
    tokenizer_path = _resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, keep_cols
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def pack_in_stored_order(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `docs` and pack them into sequences that follow their storage order."""
    indexed_docs = with_file_order_index(docs.select("doc_id", "text"), "doc_number")
    pieces = _tokenize_documents(indexed_docs, tokenizer_dir, "doc_number")
    return packing.pack_best_fit(
        pieces, SEQUENCE_TOKENS, documents=docs.count(), order="doc_number"
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    docs = table(spark, data_dir, "documents")
    pieces = _tokenize_documents(docs, tokenizer_dir).drop("ids")
    return packing.pack_best_fit(pieces, SEQUENCE_TOKENS, documents=docs.count())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, find the top 10 other embeddings by quantized inner product."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", knn_join.quantize("embedding", 1024).alias("vector")
    )
    return knn_join.top_k(
        vectors.filter("vec_id % 100 = 0"), vectors, 10, skip_own_id=True
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity on three-word shingles."""
    docs = table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=3, percent=85))


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    shortcut = Shortcut.prove(
        _resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return with_token_counts(table(spark, data_dir, "documents"), shortcut).selectExpr(
        "doc_id",
        "CAST(ifnull(octet_length(text), 0) AS BIGINT) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each role's perspective, with the spans to train on."""
    return render_dialogue_perspectives(table(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it is kept."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = quality.with_quality_verdicts(
        table(spark, data_dir, "documents"), report=metric_names
    )
    too_short, repetitive = (rule.rejects(evaluated) for rule in quality.BASE_RULES)
    return evaluated.select(
        "doc_id", *metric_names, (too_short | repetitive).alias("base_failed"), "kept"
    )


def line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10 or more documents; return line counts and a hash of the remaining text."""
    return remove_frequent_lines(table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(ifnull(text, ''), 256) AS kept_sha256"
    )
