"""Seeds: JSON-array files, and folders of them."""

import pytest

from martforge.session import run_folder
from martforge.sources.json_seed import NotAJsonArray, ingest_json_arrays, seed_files
from martforge.sources.store import TableStore


def test_files_and_folders_replace_collections(spark, tmp_path):
    (tmp_path / "users.json").write_text("\ufeff" + " \n" * 500 + '[{"id": 1, "age": 30, "height": 170.5}, {"id": 2}]')
    (tmp_path / "carts").mkdir()
    (tmp_path / "carts" / "a.json").write_text('[{"id": 5, "products": [{"id": 1}]}]')
    (tmp_path / "carts" / "b.json").write_text("[]")
    (tmp_path / "notes.txt").write_text("not a seed")
    store = TableStore(spark, run_folder(spark, "t-seed"))
    for _ in range(2):
        assert ingest_json_arrays(spark, str(tmp_path), store) == ["carts", "users"]
    assert {(r.id, r.age, r.height) for r in store.read("users").collect()} == {(1, 30, "170.5"), (2, None, None)}
    assert [(r.id, r.products[0].id) for r in store.read("carts").collect()] == [(5, 1)]


@pytest.mark.parametrize("text", ["", '{"id": 1}'])
def test_other_files_are_refused(spark, tmp_path, text):
    (tmp_path / "users.json").write_text(text)
    with pytest.raises(NotAJsonArray):
        seed_files(spark, str(tmp_path))
