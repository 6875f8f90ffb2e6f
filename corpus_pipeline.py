"""Convert raw documents into packed training sequences in five stages.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
but the last return the `documents` schema. Intermediate results are written to Parquet, so losing
an executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation and returns empty output for empty
input. Extra columns pass through unchanged, regardless of name, until the packing stage drops them.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <inputs> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from fleetpulse.llm.frames import (
    with_passthrough_columns,
    passthrough_col,
    restore_passthrough_columns,
)
from fleetpulse.llm.line_dedup import remove_frequent_lines
from fleetpulse.llm.near_duplicates import remove_near_duplicates
from fleetpulse.llm.quality import filter_by_quality
from fleetpulse.llm.queries import pack_in_stored_order, table, build_training_mix
from fleetpulse.llm.texts import word_count
from fleetpulse.session import build_session, staged


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    The rules depend only on the text, so duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs)


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and update `n_chars`.

    No rows are dropped, and duplicate rows count as separate documents. Null and empty texts are
    unchanged, and a text with all its lines removed becomes an empty string.
    """
    cleaned_df = remove_frequent_lines(with_passthrough_columns(docs, "doc_id", "text"))
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(
        passthrough_col("n_chars")
    )
    return restore_passthrough_columns(cleaned_df, "text", n_chars=n_chars)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Rows with the same id collapse into one. Null and empty texts never match other documents and
    are kept, as are rows with a null id.
    """
    return remove_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice for the training mix and return rows in training order.

    A null source is treated as its own source, and duplicate rows count separately. Texts with no
    words are dropped. Ties in position are broken by a hash of the id.
    """
    df = with_passthrough_columns(docs, "doc_id", "source")
    return restore_passthrough_columns(
        build_training_mix(df, word_count(passthrough_col("text"))).copies
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks and assign each chunk a sequence and a position in it.

    Sequence ids follow the stored row order, which is the curriculum order. A document sampled
    twice is packed twice, with `doc_number` distinguishing the copies. A null or empty text yields
    only the end token, and ties in chunk length are broken by id.
    """
    return pack_in_stored_order(docs)


STAGES = [
    ("quality_rules", drop_junk),
    ("line_dedup", drop_frequent_lines),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("inputs", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.inputs).write.parquet(
        arguments.output
    )
