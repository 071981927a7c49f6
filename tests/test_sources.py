"""Object-key globs used to choose archive files, and listings of what an archive holds."""

from __future__ import annotations

import re

import pytest

from postlake.sources.archive import archive_glob, file_manifest, glob_to_regex


@pytest.mark.parametrize(
    "glob,key,hit",
    [
        ("2016/03/*/*/*.json", "2016/03/01/00/00.json", True),
        ("2016/03/*/*/*.json", "2016/03/01/00/00.json.tmp", False),
        ("2016/03/*/*/*.json", "2016/03/01/00/x/00.json", False),
        ("2016/03/01/00/*.json", "2016/03/01/01/00.json", False),
        ("2016/03/0*/*/*.json", "2016/03/09/23/59.json", True),
        ("2016/03/0*/*/*.json", "2016/03/10/00/00.json", False),
        ("2016/03/0[1-3]/*/*.json", "2016/03/02/00/00.json", True),
        ("2016/03/0[!1-3]/*/*.json", "2016/03/02/00/00.json", False),
        ("2016/03/{01,15}/*/*.json", "2016/03/15/10/20.json", True),
        ("2016/03/?1/*/*.json", "2016/03/21/10/20.json", True),
        ("2016/03/01/00/00.json", "2016/03/01/00/00.json", True),
        ("2016/03/01/00/00.json", "2016/03/01/00/00xjson", False),
    ],
)
def test_glob_to_regex(glob, key, hit):
    assert bool(re.match(glob_to_regex(glob), key)) == hit


def test_archive_glob():
    assert archive_glob("/a", 2016, 3) == "/a/2016/03/*/*/*.json"
    assert archive_glob("/a/", 2016, 3, 1) == "/a/2016/03/01/*/*.json"
    assert archive_glob("/a", 2016, 3, 1, 7) == "/a/2016/03/01/07/*.json"
    with pytest.raises(ValueError):
        archive_glob("/a", 2016, 3, None, 7)


def test_manifest_lists_objects_at_every_depth(spark, tmp_path):
    sizes = {"top.json": 3, "2016/03/note": 1, "2016/03/01/00/00.json": 0, "2016/03/01/00/a+b c%20.json": 7, "2016/03/02/x/y/z.json": 2, "2016/03/02/.hidden": 4}
    for name, n in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * n)
    (tmp_path / "2016/03/01/00/.00.json.crc").write_bytes(b"checksum")
    (tmp_path / "2016/04/01").mkdir(parents=True)
    for depth in (1, 3, 9):
        got = file_manifest(spark, str(tmp_path), depth).collect()
        assert sorted(map(tuple, got)) == sorted(sizes.items())
