"""Tests that writers do not modify files they did not create."""

from pathlib import Path

import pytest

from cartweave.sources import filesystem


def test_ensure_version_skips_incomplete_and_reuses_complete_version(spark, tmp_path):
    incomplete_dir = tmp_path / "version-0000000001"
    incomplete_dir.mkdir()
    version_dir = filesystem.ensure_version(
        spark, str(tmp_path), lambda path: Path(path).mkdir()
    )
    assert Path(version_dir).name == "version-0000000002" and incomplete_dir.is_dir()
    assert filesystem.ensure_version(spark, str(tmp_path), pytest.fail) == version_dir
