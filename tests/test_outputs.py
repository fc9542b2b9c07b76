from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnull, raise_error

from tastemill.session import new_scratch_path, get_shared_folder
from tastemill.sources import outputs
from tastemill.sources.outputs import StoredTable, VersionedFolder
from tests.support import to_sorted_rows, stop_before_commit


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key int, value string").coalesce(
        1
    )


def list_version_names(folder: Path) -> list[str]:
    return sorted(path.name for path in folder.glob("v*"))


@pytest.mark.parametrize(
    ("max_change_sets", "rewrite_share", "num_layers"),
    [
        pytest.param(16, 0.25, 5, id="piled up"),
        pytest.param(1, 100.0, 3, id="merged"),
        pytest.param(2, 0.25, 1, id="rewritten"),
    ],
)
def test_upserts_replace_and_delete_by_key(
    spark, tmp_path, pairs, monkeypatch, max_change_sets, rewrite_share, num_layers
):
    monkeypatch.setattr(outputs, "MAX_CHANGE_SETS", max_change_sets)
    monkeypatch.setattr(outputs, "REWRITE_SHARE", rewrite_share)
    table = StoredTable(spark, tmp_path)
    table.append(
        pairs((1, "a"), (1, "a"), (2, "b"), (5, "gone for good"), (None, "no key"))
    )
    table.append(pairs((3, "c"), (3, "c")))
    for changes in (
        [(1, "x"), (1, "y"), (2, None), (5, None)],
        [(1, "z"), (4, "d")],
        [(4, None), (2, "e")],
    ):
        table.upsert(pairs(*changes), ["key"], deleted=isnull("value"))

    expected = [(None, "no key"), (1, "z"), (2, "e"), (3, "c"), (3, "c")]
    assert to_sorted_rows(StoredTable(spark, tmp_path).read()) == expected
    assert len(VersionedFolder(spark, tmp_path).latest.uses) + 1 == num_layers
    table.append(pairs((4, "f")))
    assert to_sorted_rows(table.read()) == [*expected, (4, "f")]


def test_appends_are_compacted_without_data_loss(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr(outputs, "APPENDS_PER_MERGE", 2)
    table = StoredTable(spark, tmp_path)
    table.replace(pairs((0, "row")))
    for key in range(1, 8):
        table.append(pairs((key, "row")))
    assert to_sorted_rows(table.read()) == [(key, "row") for key in range(8)]
    assert VersionedFolder(spark, tmp_path).latest.uses == [
        "v00000001",
        "v00000005",
        "v00000007",
    ]


def test_interrupted_write_preserves_previous_version(spark, tmp_path, pairs):
    path = tmp_path / "table"
    StoredTable(spark, path).replace(pairs((1, "old")), note="first")
    with stop_before_commit("table"):
        StoredTable(spark, path).replace(pairs((1, "lost")), note="second")

    table = StoredTable(spark, path)
    assert (to_sorted_rows(table.read()), table.notes) == (
        [(1, "old")],
        {"note": "first"},
    )
    assert to_sorted_rows(table.replace(pairs((1, "new")))) == [(1, "new")]


def test_no_dataset_is_published_if_one_fails(spark, tmp_path, pairs):
    failing_df = pairs((1, "a")).select(raise_error("broken").cast("int").alias("key"))
    with pytest.raises(Exception, match="broken"):
        VersionedFolder(spark, tmp_path).publish(
            {"good": pairs((1, "a")), "bad": failing_df}
        )
    assert VersionedFolder(spark, tmp_path).latest is None


def test_run_deletes_only_its_own_superseded_versions(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(outputs, "KEPT_VERSIONS", 1)
    (tmp_path / "notes.txt").write_text("somebody else's")
    StoredTable(spark, tmp_path).replace(pairs((1, "earlier run")))

    table = StoredTable(spark, tmp_path)
    table.replace(pairs((2, "superseded")))
    table.replace(pairs((3, "still used")))
    table.append(pairs((4, "newest")))

    assert list_version_names(tmp_path) == ["v00000001", "v00000003", "v00000004"]
    assert (tmp_path / "notes.txt").exists()
    assert VersionedFolder(spark, tmp_path).superseded() == [
        str(tmp_path / "v00000001")
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or get_shared_folder(
        spark
    )
    assert checkpoint_dir in new_scratch_path(spark)
    assert new_scratch_path(spark) != new_scratch_path(spark)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
