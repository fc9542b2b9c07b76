"""Resumable end-to-end pipeline from ratings to enriched recommendations and text reports."""

from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from tastemill.functions.text import format_report_line
from tastemill.model import AlsSettings
from tastemill.operators import metadata
from tastemill.operators.pick_lists import with_report_headers
from tastemill.operators.selection import ListSettings, format_for_export
from tastemill.plans.steps import TargetUsers
from tastemill.sources import exports
from tastemill.sources.inputs import MODEL, InputError, Inputs, Locations
from tastemill.sources.model_store import ModelStore
from tastemill.sources.outputs import Outputs, Version
from tastemill.sources.schemas import LIST_FOLDERS, PICK_COLUMNS

# Output name of each stage, in execution order.
STAGE_OUTPUTS = {
    "train": "target_model",
    "pick": "picks",
    "export": "export",
    "enrich": "enriched_picks",
    "report": "reports",
}
_RATING_TABLES = ["ratings", "personal_ratings", "target_users"]
_STAGE_INPUTS = {
    "train": _RATING_TABLES,
    "pick": [*_RATING_TABLES, "anime_catalog"],
    "enrich": ["api_responses"],
}


def recommend_and_publish(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    als: AlsSettings = AlsSettings(),
    rules: ListSettings = ListSettings(),
    stage: str | None = None,
) -> DataFrame:
    """Train a model, select recommendations, export them as CSV, enrich them and write reports.

    Each stage commits its output with lineage metadata and is skipped if its inputs and settings
    are unchanged. An interrupted run therefore resumes where it stopped, and new title metadata
    reruns only ``enrich``. Each user's two text reports can be looked up through the ``index`` and
    ``lines`` datasets stored alongside the text.

    Returns the enriched recommendations, or the output of ``stage`` if one is specified.
    """
    if stage is not None and stage not in STAGE_OUTPUTS:
        raise InputError(f"the stage must be one of {', '.join(STAGE_OUTPUTS)}")
    stage_names = [stage] if stage else list(STAGE_OUTPUTS)
    inputs = Inputs(spark, data)
    inputs.check(
        *sorted(
            {table for name in stage_names for table in _STAGE_INPUTS.get(name, [])}
        )
    )
    stages = _PipelineStages(inputs, Outputs(spark, output), als, rules)
    results = {name: getattr(stages, name)() for name in stage_names}
    return results[stage or "enrich"]


class _PipelineStages:
    """Pipeline stages, which pass data downstream only through committed outputs."""

    def __init__(
        self, inputs: Inputs, outputs: Outputs, als: AlsSettings, rules: ListSettings
    ):
        self._inputs = inputs
        self._als = als
        self._rules = rules
        self._folders = {
            stage: outputs.folder(name) for stage, name in STAGE_OUTPUTS.items()
        }
        self._models = ModelStore(self._folders["train"])

    def train(self) -> DataFrame:
        sources = [
            asdict(self._als),
            *self._inputs.fingerprint(*_STAGE_INPUTS["train"], MODEL),
        ]
        if lineage := self._notes_if_due("train", *sources):
            self._models.save(TargetUsers(self._inputs).model(self._als), **lineage)
        return self._models.load().factors()

    def pick(self) -> DataFrame:
        sources = [
            asdict(self._rules),
            *self._inputs.fingerprint(*_STAGE_INPUTS["pick"]),
        ]
        if lineage := self._notes_if_due("pick", self._output("train").name, *sources):
            catalog = self._inputs.read("anime_catalog")
            picks = TargetUsers(self._inputs).picks(
                self._models.load(), catalog, self._rules
            )
            self._folders["pick"].publish(
                {"rows": format_for_export(picks, catalog)}, lineage
            )
        return self._output("pick").read("rows")

    def export(self) -> DataFrame:
        picks = self._output("pick")
        if lineage := self._notes_if_due("export", picks.name):
            self._folders["export"].publish(
                exports.build_personal_list_datasets(picks.read("rows")), lineage
            )
        return self._exported()

    def enrich(self) -> DataFrame:
        sources = self._inputs.fingerprint(*_STAGE_INPUTS["enrich"])
        if lineage := self._notes_if_due(
            "enrich", self._output("export").name, *sources
        ):
            enriched = metadata.enrich(
                self._exported(), self._inputs.read("api_responses")
            )
            datasets = {"picks": enriched.select("*", metadata.lookup_result())}
            self._folders["enrich"].publish(
                datasets, lineage, partition_by={"picks": ["lookup"]}
            )
        rating = col("rating").cast("double")
        enriched = self._output("enrich").read("picks")
        return enriched.select(
            "user_id", "type", "rank", "anime_id", rating, "line", "title", "error"
        )

    def report(self) -> DataFrame:
        body = (
            self._exported()
            .withColumnsRenamed({"type": "folder", "rank": "place"})
            .replace(LIST_FOLDERS, subset=["folder"])
        )
        lines = with_report_headers(body, body.select("user_id", "folder"))
        if lineage := self._notes_if_due("report", self._output("export").name):
            self._folders["report"].publish(
                exports.build_report_datasets(lines, "user_id"), lineage
            )
        return self._output("report").read("lines")

    def _exported(self) -> DataFrame:
        fields = array(*(col(name).cast("string") for name in PICK_COLUMNS))
        picks = exports.read_personal_lists(self._output("export"))
        return picks.withColumn("line", format_report_line(fields))

    def _output(self, stage: str) -> Version:
        if self._folders[stage].latest is None:
            raise FileNotFoundError(f"the stage {stage} has to finish first")
        return self._folders[stage].latest

    def _notes_if_due(self, stage: str, *sources: Any) -> dict[str, Any] | None:
        """Return the lineage metadata to commit, or None if the stage's output is up to date."""
        latest = self._folders[stage].latest
        is_current = latest is not None and latest.notes.get("made_from") == list(
            sources
        )
        return None if is_current else {"made_from": list(sources)}
