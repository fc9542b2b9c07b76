"""Versioned storage for factor models and their training settings."""

from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tastemill.model import AlsSettings, FactorModel
from tastemill.sources.outputs import (
    DELETED,
    MAX_CHANGE_SETS,
    VersionedFolder,
    apply_change_sets,
)


class ModelStore:
    """Stores user and title factors atomically, so a failed run leaves the previous model usable."""

    def __init__(self, folder: VersionedFolder):
        self._folder = folder

    @property
    def exists(self) -> bool:
        return self._folder.latest is not None

    @property
    def notes(self) -> Mapping[str, Any]:
        """The current model's settings and any metadata saved with it."""
        return self._folder.latest.notes if self.exists else {}

    def save(self, model: FactorModel, **notes: Any) -> FactorModel:
        """Publish ``model`` as the current version and return it reloaded from storage."""
        factors = {"users": model.users, "titles": model.titles}
        self._folder.publish(factors, {**notes, "settings": asdict(model.settings)})
        return self.load()

    def load(self) -> FactorModel:
        """Load the current model, ready for scoring."""
        version = self._folder.latest
        if version is None:
            raise FileNotFoundError("no model has been saved here")
        base_version, *update_versions = [*version.uses, version.name]
        change_sets = [version.read("changes", [name]) for name in update_versions]
        return FactorModel(
            AlsSettings(**version.notes["settings"]),
            apply_change_sets(
                version.read("users", [base_version]), change_sets, ["user_id"]
            ),
            version.read("titles", [base_version]),
        )

    def upsert_users(self, users: DataFrame) -> None:
        """Upsert user factors as a change set, rewriting other users only on compaction."""
        model, version = self.load(), self._folder.latest
        changes = users.withColumn(DELETED, lit(False))
        if len(version.uses) < MAX_CHANGE_SETS:
            parent_versions = [*version.uses, version.name]
            self._folder.publish(
                {"changes": changes}, version.notes, uses=parent_versions
            )
        else:
            merged = apply_change_sets(model.users, [changes], ["user_id"])
            self.save(
                FactorModel(model.settings, merged, model.titles), **version.notes
            )
