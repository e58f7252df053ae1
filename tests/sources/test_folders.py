from cardwatch.sources import folders


def test_large_folder_is_listed_in_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "BATCH_FILES", 2, raising=False)
    for name in "abcde":
        (tmp_path / name).touch()
    batches = [
        batch["file_name"].to_pylist()
        for batch in folders.list_files(tmp_path.as_uri(), iter([]))
    ]
    assert sorted(map(len, batches)) == [1, 2, 2]
    assert sorted(name for batch in batches for name in batch) == list("abcde")
