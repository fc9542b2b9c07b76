"""Matrix factorization model and its training settings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DEFAULT_SEED = 42


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for alternating least squares (ALS).

    ``regularisation`` is scaled by the number of ratings of each user and title, as in Zhou et
    al., "Large-scale Parallel Collaborative Filtering for the Netflix Prize" (2008).
    """

    rank: int = 8
    iterations: int = 3
    regularisation: float = 0.15
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.regularisation <= 0:
            raise ValueError(
                f"rank, iterations and regularisation must be positive: {self}"
            )


@dataclass(frozen=True)
class FactorModel:
    """User and title factor vectors whose dot product predicts a rating.

    Each DataFrame has ``num_ratings`` and ``features``, keyed by ``user_id`` or ``anime_id``.
    """

    settings: AlsSettings
    users: DataFrame
    titles: DataFrame

    def factors(self) -> DataFrame:
        """Return the user and title factors as a single DataFrame."""
        return union_model_sides(self.users, self.titles)


def union_model_sides(users: DataFrame, titles: DataFrame) -> DataFrame:
    """Union per-user and per-title rows into one DataFrame keyed by ``side`` and ``id``."""

    def label_side(df: DataFrame, side: str, id_col: str) -> DataFrame:
        return df.withColumnRenamed(id_col, "id").select(lit(side).alias("side"), "*")

    return label_side(users, "user", "user_id").unionByName(
        label_side(titles, "title", "anime_id")
    )
