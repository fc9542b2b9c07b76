"""Mix sources to target weights by Poisson resampling, using only DataFrame operations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    octet_length,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tastemill.functions.barriers import evaluate_once
from tastemill.llm.columns import (
    LookupTable,
    get_shuffle_partitions,
    hash_uniform,
    unpack_row,
    with_generator_column,
)
from tastemill.llm.repeats import number_duplicates
from tastemill.session import materialize

# Copies are generated in blocks of this size. If any rate exceeds it, the blocks are repartitioned
# before being exploded to avoid skew.
COPIES_PER_BLOCK = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 1.0,
    epochs: float = 1.0,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the ``size``, target ``share`` and required sampling ``rate`` of each ``source``.

    Sizes are UTF-8 bytes of text plus one per document, and the target size of the mix is
    ``epochs`` times the corpus size. Shares are proportional to ``weights``: unlisted sources get
    weight zero, and weights of sources without documents are ignored. Without ``weights``, shares
    are proportional to ``size ** (1 / temperature)``. Null is treated as a regular source.
    """
    if temperature <= 0 or epochs < 0 or min((weights or {}).values(), default=0) < 0:
        raise ValueError(
            "the temperature must be positive, and epochs and weights not negative"
        )
    size = F.sum(zeroifnull(octet_length(text)).cast("long") + 1).alias("size")
    sizes_df = materialize(docs.groupBy(col(source).alias("source")).agg(size))
    if weights is None:
        max_size = sizes_df.agg(F.max("size")).first()[0] or 1
        weight = F.pow(col("size") / max_size, 1 / temperature)
    else:
        cases = [
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        weight = coalesce(*cases, lit(0.0))
    # Decimal sums are exact, so the rates do not depend on row order.
    total_weight, total_size = sizes_df.agg(
        F.sum(weight.cast("decimal(38,18)")), F.sum("size")
    ).first()
    share = weight / float(total_weight or 1)
    rate = share * (epochs * (total_size or 0)) / col("size")
    return sizes_df.withColumns({"share": share, "rate": rate})


def resample_documents(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 42,
    numbered: bool = True,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Replicate each document a Poisson number of times at its source's rate, then shuffle.

    Each copy gets a ``shuffle_key`` in [0, 1). The output is range-partitioned and sorted by that
    key, so the written files are globally shuffled. If ``numbered`` is set, ``shuffle_key`` and a
    zero-based ``copy`` index are added, replacing any existing columns with those names.

    Counts and order depend only on the seed and each document's id and text, either of which may be
    null, so the result is deterministic across retries and partitionings. Rows with the same id,
    text and source are numbered and sampled independently, so even heavily duplicated rows match
    their source's rate and are spread across the output. Documents whose source has no rate are
    dropped. Texts are never truncated, and empty input gives empty output.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    rate_lookup = LookupTable(rates.select(xxhash64("source").alias("key"), "rate"))
    keyed_df = docs.select(
        struct("*").alias("row"),
        col(doc_id).alias("id"),
        xxhash64(lit(seed), doc_id, text).alias("identity"),
        xxhash64(source).alias("source"),
    )
    salted_hash = when(col("repeat") > 0, xxhash64("identity", "repeat")).otherwise(
        col("identity")
    )
    keyed_df = number_duplicates(keyed_df, "id", "identity", "source").withColumn(
        "identity", salted_hash
    )
    with_rate_df = rate_lookup.attach(keyed_df, col("source"), "mix")
    num_copies = poisson_quantile(hash_uniform("identity"), zeroifnull("mix.rate"))
    sampled_df = with_generator_column(
        with_rate_df, "count", evaluate_once(num_copies)
    ).where(col("count") > 0)
    last_index = col("count") - 1
    block_starts = sequence(lit(0), last_index, lit(COPIES_PER_BLOCK))
    blocks_df = with_generator_column(sampled_df, "first", explode(block_starts))
    if not rates.where(col("rate") > COPIES_PER_BLOCK).isEmpty():
        blocks_df = blocks_df.repartition(num_partitions, "identity", "first")
    copy_indices = sequence(
        "first", least(col("first") + COPIES_PER_BLOCK - 1, last_index)
    )
    copies_df = with_generator_column(blocks_df, "copy", explode(copy_indices))
    copies_df = copies_df.select(
        "row", "copy", hash_uniform("identity", "copy").alias("shuffle_key")
    )
    partition_id = floor(col("shuffle_key") * num_partitions).cast("int")
    shuffled_df = copies_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")
    if not numbered:
        return shuffled_df.select("row.*")
    return unpack_row(
        shuffled_df, docs, copy=col("copy"), shuffle_key=col("shuffle_key")
    )


def poisson_quantile(probability: Column, rate: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``.

    The PMF is computed in log space because ``exp(-rate)`` underflows for large rates. The sum
    stops ten standard deviations above the mean, where the tail mass is below double precision.
    """

    def make_state(log_pmf: Column, cdf: Column, count: Column) -> Column:
        return struct(
            log_pmf.alias("log_mass"), cdf.alias("below"), count.alias("count")
        )

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        log_pmf = acc["log_mass"] + log(rate / count)
        next_state = make_state(log_pmf, acc["below"] + exp(log_pmf), count)
        return when(acc["below"] > probability, acc).otherwise(next_state)

    counts = sequence(lit(1).cast("long"), ceil(rate + 10 * sqrt(rate) + 10))
    initial_state = make_state(-rate, exp(-rate), lit(0).cast("long"))
    return aggregate(counts, initial_state, accumulate_cdf)["count"]
