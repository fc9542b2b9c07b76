"""Approximate rating statistics using sketches and sampling to avoid costly exact computation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expm1,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    log1p,
    percentile_approx,
    rand,
    sequence,
    when,
)

from tastemill.functions.vectors import seeded_uniform
from tastemill.model import union_model_sides
from tastemill.operators.joins import prepare_lookup
from tastemill.operators.leaderboards import explode_tags
from tastemill.operators.ranking import top_k
from tastemill.operators.ratings import filter_complete_ratings
from tastemill.session import materialize

# Oversampling margin for candidate rows, in standard deviations.
SAMPLE_MARGIN = 8

# Minimum expected occurrences in the pre-sample of a duplicated row that could be selected. The
# probability that it occurs fewer than three times, and so is not counted, is 5e-11.
REPEAT_WITNESSES = 30
_SUSPECT_WITNESSES = 3
_COPIES_PER_BLOCK = 100_000


def estimate_tag_audiences(
    ratings: DataFrame, catalog: DataFrame, precision: int
) -> DataFrame:
    """Return the rating count and approximate distinct user count per genre and studio.

    One HyperLogLog sketch with ``2 ** precision`` registers is built per title and then merged by
    tag, which avoids duplicating ratings for each tag.
    """
    title_sketches = (
        filter_complete_ratings(ratings)
        .groupBy("anime_id")
        .agg(
            count("*").alias("num_ratings"),
            hll_sketch_agg("user_id", precision).alias("users"),
        )
    )
    # Union the sketch with itself so that the estimate does not depend on insertion order.
    approx_users = hll_sketch_estimate(hll_union("users", "users")).alias(
        "approx_users"
    )
    return (
        explode_tags(catalog, distinct=True)
        .join(title_sketches, "anime_id")
        .groupBy("kind", "tag")
        .agg(
            F.sum("num_ratings").alias("num_ratings"),
            hll_union_agg("users").alias("users"),
        )
        .select("kind", "tag", "num_ratings", approx_users)
    )


def support_quantiles(
    ratings: DataFrame, per_mille: Sequence[int], accuracy: int
) -> DataFrame:
    """Estimate quantiles of user and title rating counts, with rank error up to ``1 / accuracy``."""
    complete = filter_complete_ratings(ratings)
    probabilities = [level / 1000 for level in per_mille]
    quantiles = arrays_zip(
        lit(list(per_mille)).alias("per_mille"), col("counts").alias("approx_count")
    )
    return (
        union_model_sides(
            complete.groupBy("user_id").count(), complete.groupBy("anime_id").count()
        )
        .groupBy("side")
        .agg(
            count("*").alias("num_ids"),
            percentile_approx("count", probabilities, accuracy).alias("counts"),
        )
        .select("side", "num_ids", inline(quantiles))
        .select("side", "per_mille", "num_ids", "approx_count")
    )


def sample_per_title(ratings: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` ratings per title without replacement, or all of them if there are fewer.

    Each row gets a sample key (``lot``), a seeded hash of its values and its index among duplicates,
    and the lowest keys are selected. The sample is therefore uniform and independent of
    partitioning and row order. The output includes each title's ``num_ratings``.

    Only titles with more than ``size`` ratings are ranked, and only keys below a threshold that
    slightly oversamples, following Meng, "Scalable Simple Random Sampling and Stratified Sampling"
    (2013). In the rare case that too few rows remain, sampling is retried without the threshold.
    """
    rated = ratings.where("anime_id IS NOT NULL AND rating IS NOT NULL")
    counts = prepare_lookup(
        rated.groupBy("anime_id").agg(count("*").alias("num_ratings"))
    )
    rows = rated.join(counts, "anime_id").select(*ratings.columns, "num_ratings")
    needs_sampling = col("num_ratings") > size

    def draw_sample(threshold: Column) -> DataFrame:
        candidates = _filter_by_sample_key(rows.where(needs_sampling), threshold, seed)
        return materialize(
            top_k(candidates, size, ["lot"], per=["anime_id"]).select(rows.columns)
        )

    oversample_size = size + SAMPLE_MARGIN * (math.sqrt(size) + SAMPLE_MARGIN)
    sample = draw_sample(oversample_size / col("num_ratings"))
    if sample.count() < size * counts.where(needs_sampling).count():
        sample = draw_sample(lit(1.0))
    return rows.where(~needs_sampling).unionByName(sample)


def _filter_by_sample_key(rows: DataFrame, threshold: Column, seed: int) -> DataFrame:
    """Return rows whose sample key (``lot``) is below ``threshold``, without shuffling most others.

    The minimum key among ``m`` identical rows is derived from their hash ``u`` and is at least
    ``u / m``. Rows with a high hash therefore qualify only if they are heavily duplicated. A small
    random pre-sample detects those few rows, which are then counted exactly.
    """
    row_hash = seeded_uniform(lit(seed), *rows.columns)
    rate = REPEAT_WITNESSES * threshold / row_hash
    min_key = -expm1(log1p(-row_hash) / col("count"))
    is_exact = rate >= 1
    needs_recount = (rate < 1) & (col("count") >= _SUSPECT_WITNESSES)
    presample = rows.where(rand(seed) < rate).groupBy(rows.columns).count()
    presample = materialize(
        presample.where((is_exact & (min_key < threshold)) | needs_recount)
    )
    groups = presample.where(is_exact)
    heavy_hitters = presample.where(needs_recount)
    if not heavy_hitters.isEmpty():
        recount_hashes = prepare_lookup(heavy_hitters.select(row_hash.alias("wanted")))
        duplicates = rows.join(recount_hashes, row_hash == col("wanted"), "left_semi")
        groups = groups.unionByName(duplicates.groupBy(rows.columns).count())

    # A row may have billions of duplicates, so index them in blocks distributed across partitions.
    last_index = col("count") - 1
    step = lit(_COPIES_PER_BLOCK)
    blocks = groups.withColumn("block", explode(sequence(lit(0), last_index, step)))
    if not groups.where(last_index >= step).isEmpty():
        blocks = blocks.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, "block"
        )
    copy_indices = sequence("block", least(col("block") + step - 1, last_index))
    key_offset = when(col("copy") == 0, 0.0).otherwise(seeded_uniform(row_hash, "copy"))
    copies = blocks.withColumn("copy", explode(copy_indices))
    return copies.withColumn("lot", min_key + (1 - min_key) * key_offset).where(
        col("lot") < threshold
    )
