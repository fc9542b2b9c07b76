"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and tokenize.

Each stage reads the previous stage's output. All but the last preserve their input columns,
including extra ones, and all return an empty result for empty input. Intermediate results are
written as Parquet to shared storage, so losing an executor never recomputes a completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from tastemill.llm import jobs, mixing, pieces, quality, secret_scan, simhash
from tastemill.llm.columns import unique_column_name
from tastemill.session import build_session, new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts.

    The classifier is trained on the labelled documents in ``sf_dir``. Duplicate rows are either
    all kept or all dropped.
    """
    return quality.filter_by_quality(docs, jobs.build_quality_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id (nulls last)."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust ``n_chars`` by the change in length.

    No rows are dropped. Rows without secrets, including null and empty texts, are unchanged.
    """
    tagger = secret_scan.bootstrap_secret_tagger(docs)
    length_col = unique_column_name(docs, "length")
    redacted_df = secret_scan.redact_secrets(
        docs.withColumn(length_col, length("text")), tagger
    )
    length_delta = zeroifnull(length("text") - col(length_col))
    return redacted_df.withColumn("n_chars", col("n_chars") + length_delta).drop(
        length_col
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the target source weights, and shuffle them.

    Upsampled copies keep the original document id. A null source is treated as its own source.
    """
    rates = mixing.compute_sampling_rates(docs, temperature=jobs.MIX_TEMPERATURE)
    return mixing.resample_documents(docs, rates, numbered=False)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip``.

    Null text is treated as empty.
    """
    return pieces.encode_checked(docs, pieces.load_model()).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to a subdirectory named after it under ``output_dir``, which must be new.
    """
    base_dir = output_dir or new_scratch_path(spark)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{base_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the stages' results")
    options = parser.parse_args()
    run(build_session(), options.data, options.output)
