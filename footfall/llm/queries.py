"""Predefined queries that each run one operator on a stored corpus, as it runs in production.

A corpus is a directory with the Parquet tables `documents` (doc_id, text, source, ...), `labels`
(doc_id, quality), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding). Large outputs
are reported as SHA-256 digests so that runs or implementations can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    bpe,
    extraction,
    mixing,
    neighbours,
    quality,
    repeats,
    simhash,
    token_counts,
    warc,
)
from footfall.llm.rows import with_file_order, word_count
from footfall.storage import frees_intermediates, materialize, create_work_folder

QUERY_ID_STEP = 20
NUM_NEIGHBOURS = 20
# Source weights at the start and end of training. They start equal and average 3, 1 and 2.
CURRICULUM = ((2, 4), (2, 0), (2, 2))


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose ID is divisible by 20, find the top 20 others by inner product."""
    vectors_df = read_corpus(spark, data_dir, "embeddings")
    queries_df = vectors_df.where(F.col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.nearest_neighbours(vectors_df, queries_df, NUM_NEIGHBOURS)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its connected component.

    Documents are linked when their fingerprints are within Hamming distance 4.
    """
    groups_df = simhash.near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


@frees_intermediates
def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicates, and report what is read back."""
    work_dir = create_work_folder(spark, "archives")
    try:
        path = f"{work_dir.path}/pages"
        warc.write_warc(read_corpus(spark, data_dir, "pages"), path)
        payload_bytes = F.length("payload").cast("bigint")
        records_df = warc.read_warc(spark, path).withColumn(
            "payload_bytes", payload_bytes
        )
        metadata_df = materialize(records_df.drop("payload", "url", "captured_at"))
    finally:
        work_dir.remove()
    return warc.resolve_revisits(
        metadata_df, ["payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def run_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the default tokenizer."""
    round_trip_df = bpe.round_trip(read_corpus(spark, data_dir, "documents"))
    return round_trip_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on sampled and synthetic pages."""
    pages_df = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = extraction.extract_main_text(
        pages_df, extraction.fit_extractor(pages_df)
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


@frees_intermediates
def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training mix with sources weighted by `CURRICULUM` and report usage per document.

    The budget is 150% of the corpus word count, with at most two epochs. The mix is sorted into
    training order, then aggregated into each document's words `taken` and its first and last
    position and step (null if unused). A step is a zero-based row index in the mix.
    """
    docs = read_corpus(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select(
            "doc_id", "source", word_count().alias("size"), mixing.sampling_hash()
        )
    )
    schedule = mixing.build_cyclic_schedule(sizes_df, CURRICULUM)
    plan_df = mixing.plan_mix(
        sizes_df, schedule, size=F.col("size"), order=F.col("draw")
    )
    # Document IDs may not be unique, so add a surrogate key to join usage back to the plan.
    plan_df = materialize(
        plan_df.drop("taken").withColumn("entry", F.monotonically_increasing_id())
    )
    mix_df = materialize(
        mixing.order_mix(plan_df, "source", "draw").select("entry", "size", "position")
    )
    steps_df = with_file_order(mix_df, "step")
    usage_df = steps_df.groupBy("entry").agg(
        F.sum("size").alias("taken"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )
    targets_df = plan_df.select("entry", "doc_id", "size", "source_size", "target")
    return (
        targets_df.join(usage_df.hint("merge"), "entry", "left")
        .drop("entry")
        .fillna(0, ["taken"])
    )


@frees_intermediates
def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and quality filter result."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    stats_df = materialize(quality.compute_rule_statistics(docs).drop("text"))
    model = quality.fit_quality_model(stats_df, read_corpus(spark, data_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    predictions_df = quality.predict_quality(stats_df, model)
    return predictions_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly"
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word sequences and report word counts and a digest of what remains."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", digest)
