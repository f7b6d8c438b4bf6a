from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.records import row_multiset, frame
from tillworks.errors import (
    ConcurrentCommitError,
    MissingTablesError,
    NullConstraintError,
)
from tillworks.jobs.maintenance import expire_versions, maintain_table
from tillworks.storage import layer as layer_module
from tillworks.storage.layer import TableDefinition, Layer, ParquetFileSet
from tillworks.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    shared_folder,
    staged,
)


def make_key_value_df(layer, *rows):
    return frame(layer.spark, rows, "key string, value int")


def publish(layer, run_id, *rows):
    with layer.transaction(run_id) as txn:
        txn.replace("things", make_key_value_df(layer, *rows))


def test_snapshot_is_isolated_from_later_commits(layer):
    publish(layer, "first", ("a", 1))
    snapshot = layer.snapshot()
    publish(layer, "second", ("b", 2))
    assert snapshot.read("things").collect() == [("a", 1)]
    assert layer.read("things").collect() == [("b", 2)]


def test_failed_transaction_commits_nothing(layer):
    publish(layer, "first", ("a", 1))
    with pytest.raises(ZeroDivisionError), layer.transaction("second") as txn:
        txn.replace("things", make_key_value_df(layer, ("b", 2)))
        txn.properties["note"] = 1 / 0
    assert layer.snapshot().commit == 1
    assert layer.read("things").collect() == [("a", 1)]


def test_rejects_second_commit_of_concurrent_transactions(layer):
    with pytest.raises(ConcurrentCommitError), layer.transaction("slow") as txn:
        txn.replace("things", make_key_value_df(layer, ("a", 1)))
        publish(layer, "quick", ("b", 2))
    assert layer.read("things").collect() == [("b", 2)]


def test_restore_creates_new_version_and_preserves_history(layer):
    publish(layer, "good", ("a", 1))
    publish(layer, "bad")
    layer.restore("things", 1)
    history = [
        (version.number, version.operation, version.run_id)
        for version in layer.history("things")
    ]
    assert history == [
        (1, "write", "good"),
        (2, "write", "bad"),
        (3, "restore", "good"),
    ]
    assert [layer.read("things", number).count() for number in (1, 2, 3)] == [1, 0, 1]


def test_error_identifies_missing_table_or_version(layer):
    publish(layer, "first")
    with pytest.raises(MissingTablesError, match="others"):
        layer.read("others")
    with pytest.raises(MissingTablesError, match="version 2"):
        layer.read("things", 2)


def test_merges_and_appends_apply_in_order_and_survive_compaction(layer, monkeypatch):
    monkeypatch.setattr(layer_module, "MAX_PATCHES", 2)
    publish(layer, "first", ("a", 1), ("b", 1), (None, 1), ("c", 1))
    with layer.transaction("second") as txn:
        txn.merge(
            "things",
            make_key_value_df(layer, ("a", 2)),
            make_key_value_df(layer, ("a", 0), ("b", 0), (None, 0)).select("key"),
        )
        txn.append("things", make_key_value_df(layer, ("a", 3)))
    with layer.transaction("third") as txn:
        txn.upsert("things", make_key_value_df(layer, ("b", 4)), ["key"])
    assert row_multiset(layer.read("things")) == Counter(
        [("a", 2), ("a", 3), ("b", 4), ("c", 1)]
    )

    with layer.transaction("fourth") as txn:
        txn.upsert("things", make_key_value_df(layer, ("a", 5)), ["key"])
    assert layer.version("things").patches == []
    assert row_multiset(layer.read("things")) == Counter([("a", 5), ("b", 4), ("c", 1)])


def test_compaction_consolidates_appended_folders(layer):
    for i in range(3):
        with layer.transaction(str(i)) as txn:
            txn.append("things", make_key_value_df(layer, ("a", 1)))
    layer.compact("things")
    assert len(layer.version("things").rows.folders) == 1
    assert row_multiset(layer.read("things")) == {("a", 1): 3}


def test_appends_keep_folder_count_bounded_without_rewriting_large_initial_load(layer):
    publish(layer, "large", *((str(i), i) for i in range(50_000)))
    initial_folders = layer.version("things").rows.folders
    for i in range(50):
        with layer.transaction(str(i)) as txn:
            txn.append("things", make_key_value_df(layer, ("new", i)))
        assert len(layer.version("things").rows.folders) <= layer_module.MAX_FOLDERS
    assert layer.version("things").rows.folders[:1] == initial_folders
    assert row_multiset(layer.read("things").filter("key = 'new'")) == Counter(
        ("new", i) for i in range(50)
    )


@pytest.mark.parametrize("written", [False, True], ids=["frame", "folder"])
def test_not_null_constraint_is_enforced_for_all_write_operations(layer, written):
    with layer.transaction("first") as txn:
        txn.replace(
            "things",
            make_key_value_df(layer, ("a", None)),
            TableDefinition("Some things.", ["key"]),
        )
    publish(layer, "a refresh keeps the declaration", ("b", None))
    invalid_data = (
        layer.write(make_key_value_df(layer, (None, 1)))
        if written
        else make_key_value_df(layer, ("c", 1), (None, 1))
    )
    for operation, args in {
        "replace": [],
        "append": [],
        "upsert": [["key"]],
        "merge": [invalid_data],
    }.items():
        with pytest.raises(
            NullConstraintError, match="no null in: key$"
        ), layer.transaction("bad") as txn:
            getattr(txn, operation)("things", invalid_data, *args)
    assert layer.snapshot().commit == 2 and layer.read("things").collect() == [
        ("b", None)
    ]


def test_expire_versions_deletes_only_unreferenced_folders(layer):
    publish(layer, "good", ("a", 1))
    publish(layer, "bad", ("b", 2))
    retained_path, expired_path = (
        Path(layer.locate(*version.folders)) for version in layer.history("things")
    )
    layer.restore("things", 1)
    assert expire_versions(layer, "things", keep_versions=1) == []
    assert (
        retained_path.exists()
        and not expired_path.exists()
        and layer.read("things").collect() == [("a", 1)]
    )
    for read_expired in (
        lambda: layer.read("things", 1),
        lambda: layer.snapshot(2).read("things"),
    ):
        with pytest.raises(MissingTablesError):
            read_expired()


def test_maintenance_lists_folders_from_earlier_runs_without_deleting_them(layer):
    publish(layer, "first", ("a", 1), ("a", 1), ("b", 2))
    folder = layer.locate(*layer.version("things").folders)
    assert maintain_table(
        Layer(layer.spark, layer.path), "things", keep_versions=1
    ) == [folder]
    (current,) = layer.history("things")
    assert (
        Path(folder).exists()
        and layer.count_files(current.folders) == 1
        and layer.read("things").count() == 3
    )


def test_view_automatically_reflects_refreshes_merges_and_restores(spark, warehouse):
    dev_layer, prod_layer = (
        warehouse.environment("following", env).gold for env in ("dev", "prod")
    )
    publish(prod_layer, "other", ("z", 0))
    reader_session = spark.newSession()
    observed_rows = []

    def upsert():
        with dev_layer.transaction("third") as txn:
            txn.upsert("things", make_key_value_df(dev_layer, ("a", 3)), ["key"])

    refreshes = [
        lambda value=value: publish(dev_layer, "refresh", ("a", value))
        for value in (1, 2)
    ]
    for apply_change in (*refreshes, upsert, lambda: dev_layer.restore("things", 1)):
        apply_change()
        observed_rows += reader_session.sql(
            "SELECT value FROM following_dev_gold.things"
        ).collect()
    assert observed_rows == [(1,), (2,), (3,), (1,)]
    assert reader_session.table("following_prod_gold.things").collect() == [("z", 0)]


def test_registered_views_expose_merged_and_empty_tables_across_sessions(
    spark, warehouse
):
    environment = warehouse.environment("spark_catalog", "views")
    layer = environment.gold
    publish(layer, "it's first", ("a", 1), ("b", 1), (None, 1))
    with layer.transaction("second") as txn:
        txn.upsert("things", make_key_value_df(layer, ("a", 2), (None, 2)), ["key"])
        txn.replace("nothing", ParquetFileSet([], "key string, tags array<string>"))

    assert environment.register_views() == [
        "spark_catalog.views_gold.things",
        "spark_catalog.views_gold.nothing",
    ]
    query = "SELECT * FROM IDENTIFIER(:catalog || '.' || :env || '_gold.things')"
    view_df = spark.newSession().sql(
        query, {"catalog": "spark_catalog", "env": "views"}
    )
    assert row_multiset(view_df) == Counter([("a", 2), ("b", 1), (None, 2)])
    assert spark.table("views_gold.nothing").dtypes == [
        ("key", "string"),
        ("tags", "array<string>"),
    ]
    assert spark.table("views_gold.nothing").isEmpty()


@pytest.mark.parametrize(
    "name",
    ["", "a b", "a.b", "../up", "a-b", "dev\n", "dév", "x'; --", None, 7, "e" * 21],
)
def test_rejects_unsafe_environment_names(warehouse, name):
    with pytest.raises(ValueError, match="environment"):
        warehouse.environment("retail", name)


def test_names_are_lowercased_and_catalog_has_higher_length_limit(warehouse):
    assert (
        warehouse.environment("R" * 64, "E" * 20).path
        == f"{warehouse.root}/{'r' * 64}/{'e' * 20}"
    )
    with pytest.raises(ValueError, match="catalog"):
        warehouse.environment("r" * 65, "dev")


def test_intermediate_results_use_shared_folder_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    (tmp_path / "theirs").touch()

    assert all(
        str(tmp_path) in path for path in materialize(session.range(3)).inputFiles()
    )
    with staged(session.range(3)) as staged_df:
        assert staged_df.count() == 3
    assert sorted(path.name.split("-")[0] for path in Path(tmp_path).iterdir()) == [
        "scratch",
        "theirs",
    ]


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_session)
