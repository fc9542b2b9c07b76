"""Jobs that export result folders, read them back and convert them to text reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemill.functions.numbers import rounded_ratio
from tastemill.operators import pick_lists
from tastemill.operators.export_audit import validate_exported_lists
from tastemill.operators.leaderboards import MIN_RATINGS, filter_by_min_ratings
from tastemill.operators.selection import LIST_LENGTH, filter_eligible_titles
from tastemill.operators.title_stats import get_rated_titles
from tastemill.session import materialize
from tastemill.sources import exports
from tastemill.sources.inputs import Inputs, Locations
from tastemill.sources.outputs import Outputs
from tastemill.sources.schemas import PICK_COLUMNS


def leaderboard_csv_export(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Export one CSV leaderboard each for series and movies with at least ``min_ratings`` ratings.

    Titles are sorted by descending rating. Returns the rows read back from ``leaderboard_export``.
    """
    inputs = Inputs(spark, data)
    rated_titles = get_rated_titles(
        inputs.read("ratings"), filter_eligible_titles(inputs.read("anime_catalog"))
    )
    avg_rating = rounded_ratio(col("rating_sum"), col("num_ratings"), 2)
    titles = materialize(
        filter_by_min_ratings(rated_titles, min_ratings).withColumn(
            "rating", avg_rating
        )
    )
    folder = Outputs(spark, output).folder("leaderboard_export")
    return exports.read_leaderboards(
        folder.publish(exports.build_leaderboard_datasets(titles))
    )


def pick_csv_read(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Read exported result folders back as one numbered list per export, series first.

    The table ``missing_lists`` records exports with a missing folder or data file.
    """
    files = Inputs(spark, data).read("pick_files")
    Outputs(spark, output).table("missing_lists").replace(
        pick_lists.missing_lists(files)
    )
    picks = pick_lists.number_picks(
        pick_lists.parse_exported_picks(pick_lists.filter_list_files(files))
    )
    return picks.select("export_id", "pick_no", "folder", *PICK_COLUMNS)


def text_reports(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Convert each exported result folder to a pipe-delimited text report.

    Publishes ``reports``: the ``text`` ordered by list and export, an ``index`` of report start
    positions, the same ``lines`` as a table, and the ``missing_lists`` that produced no report.
    """
    files = Inputs(spark, data).read("pick_files")
    reports = exports.build_report_datasets(
        pick_lists.build_report_lines(files), "export_id"
    )
    reports["missing_lists"] = pick_lists.missing_lists(files)
    return Outputs(spark, output).folder("reports").publish(reports).read("lines")


def pick_export_audit(
    spark: SparkSession, data: Locations, *, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Validate exported lists against the catalog and export rules to find those to regenerate.

    Returns one series row and one movie row per export. Valid lists have no ``faults``.
    """
    inputs = Inputs(spark, data)
    return validate_exported_lists(
        inputs.read("pick_files"), inputs.read("anime_catalog"), list_length
    )
