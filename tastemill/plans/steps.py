"""Input and model preparation steps shared by several jobs."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame

from tastemill.model import AlsSettings, FactorModel
from tastemill.operators.factorization import train
from tastemill.operators.ranking import top_k
from tastemill.operators.ratings import filter_by_users, merge_ratings
from tastemill.operators.scoring import top_titles
from tastemill.operators.selection import (
    ListSettings,
    select_picks_from_pool,
    select_picks_from_shared_pool,
)
from tastemill.operators.title_stats import damped_order, compute_damped_stats
from tastemill.session import materialize
from tastemill.sources.inputs import Inputs


def merged_ratings(inputs: Inputs) -> DataFrame:
    """Return the community ratings with the personal ratings appended."""
    return merge_ratings(inputs.read("ratings"), inputs.read("personal_ratings"))


def load_or_train_model(
    inputs: Inputs, als: AlsSettings, only_users: DataFrame | None = None
) -> FactorModel:
    """Load the saved model if the inputs specify one; otherwise train on the merged ratings."""
    model = inputs.saved_model()
    if model is None:
        return train(merged_ratings(inputs), als, only_users=only_users)
    return (
        model
        if only_users is None
        else replace(model, users=filter_by_users(model.users, only_users))
    )


class TargetUsers:
    """Provides ratings, factors and recommendations for the target users."""

    def __init__(self, inputs: Inputs):
        self._inputs = inputs
        self.users = inputs.read("target_users")

    @cached_property
    def community_rows(self) -> DataFrame:
        """The target users' community ratings, materialized to avoid repeated scans."""
        return materialize(filter_by_users(self._inputs.read("ratings"), self.users))

    def own_ratings(self) -> DataFrame:
        """Return the target users' community and personal rows, including unusable ratings."""
        personal = filter_by_users(self._inputs.read("personal_ratings"), self.users)
        return merge_ratings(self.community_rows, personal)

    def model(self, als: AlsSettings) -> FactorModel:
        """Return a model trained on all ratings, with user factors for the target users only."""
        return load_or_train_model(self._inputs, als, only_users=self.users)

    def picks(
        self, model: FactorModel, catalog: DataFrame, rules: ListSettings
    ) -> DataFrame:
        """Select unseen series and movies from each user's top-scoring candidates."""
        candidates = top_titles(model.users, model.titles, rules.pool_size)
        return select_picks_from_pool(
            candidates, catalog, self.own_ratings(), rules.list_length
        )

    def community_picks(
        self, catalog: DataFrame, rules: ListSettings, prior_weight: float
    ) -> DataFrame:
        """Select unseen series and movies from the top titles by damped community rating."""
        damped_stats = compute_damped_stats(self._inputs.read("ratings"), prior_weight)
        candidates = top_k(damped_stats, rules.pool_size, damped_order())
        candidates = candidates.withColumnRenamed("damped_rating", "score")
        seen = self.own_ratings()
        return select_picks_from_shared_pool(
            candidates, self.users, catalog, seen, rules.list_length
        )
