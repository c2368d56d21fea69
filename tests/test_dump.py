"""Tests for parsing the product dump from text files."""

import gzip

import pytest
from cartweave.operators import dump, dump_quality, reviews
from cartweave.sources.tables import SCHEMAS
from tests.support import assert_rows

# Synthetic test data with intentionally malformed records.
DUMP = """\
# catalog export

Id:   0
ASIN: 0000000001
  discontinued product

Id:   1
ASIN: 0000000002
  title: "Blue, Green": The Id: A Study
  group: Book
  similar: 3  0000000001  B00000000A  B00000000Z
    2020-1-9  customer: C1  rating: 4  votes:   2  helpful:   1
    2020-2-30  customer: C2  rating: 4  votes:   2  helpful:   1

Id:   2
ASIN: B00000000A trailing
  title: Café similar: 1 X
  group: Music
  similar: 9  0000000002  0000000002  B00000000A
  similar: 0

Id:   3
ASIN: B00000000B
  title: Draft
  title:
  group: DVD

Id:   4
ASIN:
  similar: 1  0000000002
    2021-3-4  customer: C3  rating: 5  votes:   0  helpful:   0

Id:   5
ASIN: B00000000C
  title: First
  group: Book
  similar: 1  0000000002

  Id:   6
ASIN: B00000000C
  title: Second
  similar: 1  B00000000A
"""

CATALOG = [
    ("0000000001", "N/A", "N/A", 1),
    ("0000000002", '"Blue, Green": The Id: A Study', "Book", 1),
    ("B00000000A", "Café similar: 1 X", "Music", 1),
    ("B00000000B", "N/A", "DVD", 1),
    ("B00000000C", "Second", "N/A", 2),
]


@pytest.fixture
def lines(spark):
    rows = [
        ("dump.txt", line_no, text) for line_no, text in enumerate(DUMP.splitlines(), 1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["dump_lines"])


def test_issues_reference_first_line_of_block(lines):
    expected = {
        3: ["no_title", "no_group"],
        15: ["bad_count", "self_link", "repeated_link"],
        22: ["no_title"],
        28: ["no_key"],
        33: ["superseded"],
        39: ["no_group"],
    }
    issues_df = dump_quality.find_block_issues(lines).select("first_line", "issue")
    assert_rows(
        issues_df,
        [(line, issue) for line, issues in expected.items() for issue in issues],
    )


def test_review_lines_are_split_into_valid_and_rejected(lines):
    parsed_df = reviews.parse_review_lines(lines)
    valid_df = reviews.filter_valid_reviews(parsed_df).select(
        "line_no", "asin", "customer_code", "stars"
    )
    assert_rows(valid_df, [(12, "0000000002", "C1", 4)])
    stripped_lines = [line.strip() for line in DUMP.splitlines()]
    assert_rows(
        reviews.rejected_reviews(parsed_df),
        [
            ("dump.txt", 13, "malformed", stripped_lines[12]),
            ("dump.txt", 31, "no_key", stripped_lines[30]),
        ],
    )
