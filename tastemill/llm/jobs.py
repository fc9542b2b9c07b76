"""Jobs over a directory of Parquet tables: ``documents``, their ``labels``, and raw ``pages``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    transform,
    zeroifnull,
)

from tastemill.llm import (
    imatch,
    main_text,
    mixing,
    pieces,
    quality,
    secret_scan,
    sharding,
    simhash,
    urls,
    warc,
)
from tastemill.llm.columns import apply_corpus_defaults
from tastemill.session import materialize, new_scratch_path

# Sample sources in proportion to the square root of their size, which upsamples small sources.
MIX_TEMPERATURE = 2.0


def read_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    apply_corpus_defaults(spark)
    return spark.read.parquet(f"{data.rstrip('/')}/{name}.parquet")


def tokenized_documents(
    spark: SparkSession, data: str, *, model: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    docs = read_table(spark, data, "documents").select("doc_id", "text")
    return pieces.encode_checked(docs, pieces.load_model(model)).drop("text")


def url_report(
    spark: SparkSession, data: str, *, rules: str | None = None
) -> DataFrame:
    """Classify each page's URL with a model trained on the ``url_labels`` table (url, blocked).

    ``rules`` is the path to a Parquet table (rule, verdict) that overrides the model's predictions.
    """
    model = urls.train_url_model(read_table(spark, data, "url_labels"))
    pages = read_table(spark, data, "pages").select("page_id", "url")
    return urls.classify_urls(pages, spark.read.parquet(rules) if rules else {}, model)


def secret_report(spark: SparkSession, data: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    Spans are formatted as ``kind:start:end``. ``base_sha256`` hashes only the fixed-pattern spans,
    so it is stable when the tagger is retrained. A pattern's span covers the full match, so for an
    assignment it runs from the keyword to the end of the value.
    """
    docs = read_table(spark, data, "documents")
    tagger = secret_scan.bootstrap_secret_tagger(docs)
    scanned = secret_scan.find_secrets(docs, tagger, whole_matches=True)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_spans(secret_scan.TAGGED),
    )


def build_quality_model(spark: SparkSession, data: str) -> quality.QualityModel:
    docs, labels = (read_table(spark, data, name) for name in ("documents", "labels"))
    return quality.train_quality_model(docs, labels)


def quality_report(
    spark: SparkSession,
    data: str,
    *,
    min_probability: float = quality.QualityRules.min_probability,
) -> DataFrame:
    """Report each document's quality metrics and whether it passes the rules and the classifier."""
    docs = read_table(spark, data, "documents").select("doc_id", "text")
    rules = quality.QualityRules(min_probability=min_probability)
    scored = quality.score_quality(docs, build_quality_model(spark, data), rules)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "probability", "tier"
    )


def sharded_documents(
    spark: SparkSession, data: str, folder: str | None = None, *, num_shards: int = 8
) -> DataFrame:
    """Write the documents to shards balanced by byte size and return a manifest of their contents.

    ``law`` names the balancing criterion. ``grown_shard`` is null because byte balancing makes no
    guarantee about a row's assignment when a shard is added.
    """
    sharded = sharding.assign_shards(read_table(spark, data, "documents"), num_shards)
    return sharding.write_shards(sharded, folder or new_scratch_path(spark)).select(
        "doc_id",
        "size",
        zeroifnull(crc32("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_report(
    spark: SparkSession, data: str, *, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Report each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data, "documents")
    groups = simhash.near_duplicate_groups(docs, max_distance=max_distance)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(
    spark: SparkSession, data: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, read it back, and return each page's record metadata.

    Sizes and digests are computed from the payloads read back. A revisit record uses the payload
    of the response it refers to.
    """
    folder = folder or new_scratch_path(spark)
    warc.write_archive(read_table(spark, data, "pages"), folder)
    with_payload_stats = warc.read_archive(spark, folder).withColumns(
        {
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": warc.sha1_to_base32(sha1("payload")),
        }
    )
    records = materialize(with_payload_stats.drop("payload", "url"))
    resolved = warc.resolve_revisits(records, ["payload_bytes", "payload_digest"])
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def mixed_documents(
    spark: SparkSession,
    data: str,
    *,
    weights: Mapping[str, float] | None = None,
    temperature: float = MIX_TEMPERATURE,
    epochs: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Return a shuffled mix of sources in target proportions, ``epochs`` times the corpus size.

    Proportions follow ``weights``, e.g. {"web": 3, "books": 1}. By default they follow the source
    sizes, smoothed by ``temperature`` so that no source dominates.
    """
    docs = read_table(spark, data, "documents")
    rates = mixing.compute_sampling_rates(
        docs, weights, temperature=temperature, epochs=epochs
    )
    return mixing.resample_documents(docs, rates, seed=seed)


def page_texts(spark: SparkSession, data: str) -> DataFrame:
    """Extract the main text of each page, removing site templates."""
    pages = read_table(spark, data, "pages")
    extracted = main_text.extract_main_text(pages, main_text.find_site_templates(pages))
    num_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", num_chars, "template_chars")


def document_fingerprints(spark: SparkSession, data: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the full corpus."""
    docs = read_table(spark, data, "documents")
    return imatch.with_fingerprints(docs, imatch.Lexicon(docs)).select(
        "doc_id", "fingerprint"
    )
