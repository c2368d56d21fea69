"""Tests for the end-to-end jobs and their CLI."""

import numpy as np
import pytest

from cartweave import cli
from cartweave.models.evaluation import error_summary
from tests.test_dump import DUMP


@pytest.fixture
def dump_file(tmp_path):
    path = tmp_path / "dump.txt"
    path.write_text(DUMP, encoding="utf-8")
    return path


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(cli.find_queries())
