"""Pipeline that converts raw documents to token IDs in training order.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS OUTPUT

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Its result is
materialized to shared storage, so losing an executor only recomputes part of one stage.

All stages treat null text as empty, accept null IDs, null sources and duplicate rows, return empty
output for empty input, and pass extra columns through. See each operator's docstring for details.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import bpe, mixing, quality, secret_scan, simhash
from footfall.llm.queries import CURRICULUM, read_corpus
from footfall.llm.rows import sanitize_text, with_file_order
from footfall.session import build_session
from footfall.storage import Scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality rule or by the forest model calibrated on `labels`."""
    return quality.drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest `doc_id` (nulls last) in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets, leaving documents without secrets unchanged."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times according to the curriculum, in curriculum order."""
    return mixing.mix_documents(docs, mixing.build_cyclic_schedule(docs, CURRICULUM))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`; `lossless` flags an exact decode round trip.

    `position` is the row's index in the order written by the previous stage.
    """
    n_tokens = F.size("token_ids").cast("bigint")
    lossless = F.col("decoded") == sanitize_text()
    encoded = bpe.round_trip(with_file_order(docs, "position"))
    return encoded.withColumns({"n_tokens": n_tokens, "lossless": lossless}).drop(
        "text", "decoded"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, freeing each intermediate table once the next is written."""
    docs = read_corpus(spark, sf_dir, "documents")
    with Scratch() as scratch:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
            scratch.keep_only(docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token ids in training order."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
