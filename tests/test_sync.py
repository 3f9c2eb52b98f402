"""Two folders are compared by size first, and by content only where the sizes agree."""

from __future__ import annotations

from ledgerline.sources import sync


def test_contents_are_read_only_where_sizes_agree(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sync, "FILES_PER_JOB", 1)
    stores = {"from": {"same.txt": "abc", "sub/edited [1].txt": "abc", "grown.txt": "x" * 50, "new.txt": "y" * 50},
              "to": {"same.txt": "abc", "sub/edited [1].txt": "abd", "grown.txt": "x" * 49, "old.txt": "z" * 50}}
    for store, files in stores.items():
        for name, text in files.items():
            path = tmp_path / store / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(text)
    limit = "spark.sql.sources.binaryFile.maxLength"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "10")  # reading a longer file fails
    try:
        plan = sync.folder_sync_plan(spark, str(tmp_path / "from"), str(tmp_path / "to")).collect()
    finally:
        spark.conf.set(limit, before)
    assert {row["path"]: row["action"] for row in plan} == {
        "same.txt": "unchanged", "sub/edited [1].txt": "changed", "grown.txt": "changed", "new.txt": "new", "old.txt": "delete"}
