"""Listings of folder trees that hold hidden and empty files, and links in a circle."""

import os

from opslens.sources.files import file_inventory


def test_every_file_is_listed(spark, tmp_path):
    made = {"a.txt": b"xyz", "_hidden": b"1", ".dot": b"", "sub/one two.csv": b"12345", "sub/_deep/.x/empty": b"", "sub/_deep/b%20c": b"7"}
    for k, (name, content) in enumerate(made.items()):
        path = tmp_path / "tree" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    (tmp_path / "tree" / "bare").mkdir()
    (tmp_path / "tree" / "sub" / "round").symlink_to(tmp_path / "tree")
    for root in (str(tmp_path / "tree"), f"file://{tmp_path}/tree"):
        rows = file_inventory(spark, root).collect()
        assert [(r["path"], r["size_bytes"]) for r in rows] == [(str(tmp_path / "tree" / n), len(c)) for n, c in reversed(made.items())]
        assert [r["name"] for r in rows] == [os.path.basename(n) for n in reversed(made)]
    assert file_inventory(spark, str(tmp_path / "tree" / "bare")).count() == 0
