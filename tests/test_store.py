import pytest

from tallymill.sources import store as stores
from tallymill.sources.files import FileSystemClient
from tallymill.sources.store import CorruptManifest, MissingInput, Store
from tests.support import rows_of, table


def test_draft_changes_become_visible_atomically_on_commit(spark, store):
    store.publish("a", spark.range(1))
    old_snapshot = store.current()
    draft = store.draft()
    draft.replace("a", spark.range(2))
    draft.append("b", spark.range(3))
    assert store.read("a").count() == 1
    with pytest.raises(MissingInput):
        store.read("b")

    draft.commit(note="both")
    assert (
        store.read("a").count(),
        store.read("b").count(),
        store.current().facts,
    ) == (2, 3, {"note": "both"})
    assert old_snapshot.read("a").count() == 1


def test_conflicting_commit_is_rejected(spark, store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.commit(winner=1)
    with pytest.raises(FileExistsError):
        second_draft.commit(winner=2)
    assert store.current().facts == {"winner": 1}


def test_append_rejects_schema_mismatch(spark, store):
    store.publish("a", spark.range(1))
    with pytest.raises(ValueError, match="do not match"):
        store.draft().append("a", spark.range(1).selectExpr("string(id) AS id"))


def test_append_split_writes_readable_files_for_empty_output(spark, store):
    draft = store.draft()
    draft.append_split(
        spark.range(3).selectExpr("id", "-id AS other"),
        "'all'",
        {"all": ["id"], "none": ["other"]},
    )
    assert rows_of(draft.read("all")) == [(0,), (1,), (2,)]
    assert spark.read.parquet(*draft.tables["none"].folders).columns == ["other"]


def test_upserts_replace_and_delete_keys_and_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "MAX_CHANGE_FOLDERS", 3)
    expected = {}
    for changes in (
        {"a": 1, "b": 1, None: 1},
        {"a": 2, "b": None},
        {None: 3},
        {"b": 4, "a": None},
    ):
        draft = store.draft()
        draft.upsert(
            "t",
            table(spark, "key string, value int", changes.items()),
            ["key"],
            "value IS NULL",
        )
        expected = {
            key: value for key, value in {**expected, **changes}.items() if value
        }
        assert dict(rows_of(draft.commit().read("t"))) == expected
        assert len(store.current().tables["t"].folders) < 3


def test_small_changes_are_compacted_without_rewriting_large_table(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_CHANGE_FOLDERS", 3)
    for keys in (range(50_000), range(1), range(1, 2), range(2, 3)):
        draft = store.draft()
        draft.upsert(
            "t", spark.range(keys.start, keys.stop), ["id"], deleted=str(len(keys) == 1)
        )
        assert "=v1-" in draft.commit().tables["t"].folders[0]
    assert store.read("t").selectExpr("min(id)", "count(*)").first() == (3, 49_997)


def test_corrupt_manifest_raises_unless_store_is_rebuildable(spark, store, tmp_path):
    store.draft().commit()
    (tmp_path / "store/_manifests/0000000001.json").write_text("[")
    with pytest.raises(CorruptManifest):
        store.current()
    assert Store(spark, store.root, rebuildable=True).draft().version == 2


def test_replace_overwrites_entire_control_file(spark, tmp_path):
    fs = FileSystemClient(spark, str(tmp_path))
    path = tmp_path / "new/report.json"
    for text in ("a long first text", "é"):
        fs.replace(str(path), text)
    assert path.read_text() == "é" and list(path.parent.iterdir()) == [path]
