"""Jobs that generate and explain recommendations.

Jobs that need a factor model train one unless ``data`` specifies a saved ``model``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, least, xxhash64

from tastemill.model import AlsSettings
from tastemill.operators import selection
from tastemill.operators.audiences import top_k_by_audience_overlap
from tastemill.operators.audits import merge_counts
from tastemill.operators.factorization import train, materialize_user_factors
from tastemill.operators.ranking import top_k
from tastemill.operators.ratings import distinct_users
from tastemill.operators.reasons import compute_score_contributions
from tastemill.operators.scoring import top_titles
from tastemill.operators.selection import LIST_LENGTH, POOL_SIZE, ListSettings
from tastemill.operators.shortlists import Shortlists, ShortlistSettings
from tastemill.operators.title_stats import PRIOR_WEIGHT
from tastemill.plans.similarity import MIN_AUDIENCE, NUM_NEIGHBOURS
from tastemill.plans.steps import TargetUsers, merged_ratings, load_or_train_model
from tastemill.session import materialize
from tastemill.sources.exports import build_personal_list_datasets
from tastemill.sources.inputs import Inputs, Locations
from tastemill.sources.outputs import Outputs


def personal_recommendations(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    als: AlsSettings = AlsSettings(),
    rules: ListSettings = ListSettings(),
) -> DataFrame:
    """Train on all ratings and recommend unseen series and movies to every target user.

    Publishes ``export``: the CSV folders ``series`` and ``peliculas``, and ``merge_counts`` with
    each user's rating count before and after merging in their personal ratings.
    """
    inputs = Inputs(spark, data)
    targets = TargetUsers(inputs)
    catalog = inputs.read("anime_catalog")
    picks = targets.picks(targets.model(als), catalog, rules)
    picks = materialize(selection.format_for_export(picks, catalog))
    audit = merge_counts(
        targets.community_rows, inputs.read("personal_ratings"), targets.users
    )
    export_folder = Outputs(spark, output).folder("export")
    export_folder.publish(
        {**build_personal_list_datasets(picks), "merge_counts": audit}
    )
    return picks


def als_candidates(
    spark: SparkSession,
    data: Locations,
    *,
    als: AlsSettings = AlsSettings(),
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Return each target user's top candidates, including seen and uncatalogued titles."""
    model = TargetUsers(Inputs(spark, data)).model(als)
    return top_titles(model.users, model.titles, pool_size)


def candidates_already_rated(
    spark: SparkSession,
    data: Locations,
    *,
    als: AlsSettings = AlsSettings(),
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Return the candidates that each target user has already rated.

    This is a sanity check: a good model retrieves titles the user rated highly.
    """
    targets = TargetUsers(Inputs(spark, data))
    model = targets.model(als)
    candidates = top_titles(model.users, model.titles, pool_size)
    return selection.get_rated_candidates(candidates, targets.own_ratings())


def candidate_funnel(
    spark: SparkSession,
    data: Locations,
    *,
    als: AlsSettings = AlsSettings(),
    rules: ListSettings = ListSettings(),
) -> DataFrame:
    """Count each target user's candidates by filter outcome to diagnose short or empty lists."""
    inputs = Inputs(spark, data)
    targets = TargetUsers(inputs)
    model = materialize_user_factors(targets.model(als))
    candidates = top_titles(model.users, model.titles, rules.pool_size)
    outcome_counts = selection.count_candidate_outcomes(
        candidates, inputs.read("anime_catalog"), targets.own_ratings()
    )
    return (
        distinct_users(targets.users)
        .join(
            model.users.selectExpr("user_id", "num_ratings AS num_trained"),
            "user_id",
            "left",
        )
        .join(outcome_counts, "user_id", "left")
        .fillna(0)
        .withColumn("is_short", least("num_series", "num_movies") < rules.list_length)
    )


def recommendation_reasons(
    spark: SparkSession,
    data: Locations,
    *,
    als: AlsSettings = AlsSettings(),
    rules: ListSettings = ListSettings(),
    num_reasons: int = 3,
) -> DataFrame:
    """Explain each recommendation with the user's rated titles that contribute most to its score.

    The recommendations match :func:`personal_recommendations`. Summed over all titles the user has
    rated, a recommendation's ``contribution`` values equal its ``predicted_rating``.
    """
    inputs = Inputs(spark, data)
    targets = TargetUsers(inputs)
    catalog = inputs.read("anime_catalog")
    model = targets.model(als)
    contributions = compute_score_contributions(
        targets.picks(model, catalog, rules), targets.own_ratings(), model
    )
    top_contributions = top_k(
        contributions.withColumnRenamed("rank", "pick_rank"),
        num_reasons,
        [desc("contribution"), "reason_id"],
        per=["user_id", "anime_id"],
    )
    title_names = catalog.select("anime_id", "name")
    reasons = top_contributions.join(title_names, "anime_id").join(
        title_names.toDF("reason_id", "reason_name"), "reason_id", "left"
    )
    return reasons.selectExpr(
        "user_id",
        "type",
        "pick_rank AS rank",
        "anime_id",
        "name",
        "predicted_rating",
        "rank AS reason_rank",
        "reason_id",
        "reason_name",
        "own_rating",
        "contribution",
    )


def all_user_recommendations(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    als: AlsSettings = AlsSettings(),
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Write every user's top unseen series and movies to ``all_user_lists``, partitioned by type."""
    inputs = Inputs(spark, data)
    ratings = merged_ratings(inputs)
    model = inputs.saved_model() or train(ratings, als, with_seen=True)
    picks = selection.recommend_from_all_titles(
        model, inputs.read("anime_catalog"), ratings, list_length
    )
    return (
        Outputs(spark, output)
        .table("all_user_lists")
        .replace(picks, partition_by=["type"])
    )


def approx_all_user_candidates(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    als: AlsSettings = AlsSettings(),
    pool_size: int = POOL_SIZE,
    search: ShortlistSettings = ShortlistSettings(),
    num_checked_users: int = 1000,
) -> DataFrame:
    """Approximate every user's top candidates by scoring each user against a single shortlist.

    The table ``shortlist_recall`` reports recall against exact scoring for a sample of users.
    """
    inputs = Inputs(spark, data)
    model = materialize_user_factors(load_or_train_model(inputs, als))
    search = replace(search, shortlist_size=max(search.shortlist_size, pool_size))
    shortlists = Shortlists(model, search)

    sampled_users = materialize(
        top_k(model.users, num_checked_users, [xxhash64("user_id")])
    )
    Outputs(spark, output).table("shortlist_recall").replace(
        shortlists.recall(sampled_users, pool_size)
    )
    return shortlists.top_titles(model.users, pool_size)


def fallback_recommendations(
    spark: SparkSession,
    data: Locations,
    *,
    rules: ListSettings = ListSettings(),
    prior_weight: float = PRIOR_WEIGHT,
) -> DataFrame:
    """Recommend unseen series and movies by damped community rating, even to cold-start users."""
    inputs = Inputs(spark, data)
    targets = TargetUsers(inputs)
    catalog = inputs.read("anime_catalog")
    picks = targets.community_picks(catalog, rules, prior_weight)
    return selection.format_for_export(picks, catalog, "score")


def topped_up_recommendations(
    spark: SparkSession,
    data: Locations,
    *,
    als: AlsSettings = AlsSettings(),
    rules: ListSettings = ListSettings(),
    prior_weight: float = PRIOR_WEIGHT,
) -> DataFrame:
    """Return model recommendations, padding short or empty lists with top community titles.

    The ``source`` column labels each recommendation as ``model`` or ``community``.
    """
    inputs = Inputs(spark, data)
    targets = TargetUsers(inputs)
    catalog = inputs.read("anime_catalog")
    model_picks = targets.picks(targets.model(als), catalog, rules)
    fallback_picks = targets.community_picks(catalog, rules, prior_weight)
    picks_by_source = {
        "model": selection.format_for_export(model_picks, catalog),
        "community": selection.format_for_export(fallback_picks, catalog, "score"),
    }
    return selection.merge_lists_by_priority(picks_by_source, rules.list_length)


def neighbour_recommendations(
    spark: SparkSession,
    data: Locations,
    *,
    list_length: int = LIST_LENGTH,
    liked_from: int = 8,
    num_neighbours: int = NUM_NEIGHBOURS,
    min_audience: int = MIN_AUDIENCE,
) -> DataFrame:
    """Recommend unseen series and movies by audience overlap with a target user's liked titles."""
    inputs = Inputs(spark, data)
    targets = TargetUsers(inputs)
    target_ratings = materialize(targets.own_ratings())
    neighbours = top_k_by_audience_overlap(
        inputs.read("ratings"), num_neighbours, min_audience
    )
    candidates = selection.score_neighbours(target_ratings, neighbours, liked_from)
    order_by = [F.round("score", 9).desc(), "anime_id"]
    picks = selection.select_top_unseen(
        candidates, inputs.read("anime_catalog"), target_ratings, list_length, order_by
    )
    return picks.select("user_id", "type", "rank", "anime_id", "score", "num_sources")
