"""Tests that compare query output on small inputs with hand-calculated results."""

from datetime import timedelta
from math import log2

import pytest

from cartweave.plans import (
    catalog,
    dump,
    evaluation,
    export_steps,
    exports,
    graph,
    purchases,
    ratings,
    reports,
)
from tests.odd_tables import START, write_tables
from tests.support import assert_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def visits(*pages):
    """Build product records from ``(asin, group, similar ASINs as one string)``, oldest first."""
    return [
        (n, asin, "t", group, list(similar))
        for n, (asin, group, similar) in enumerate(pages)
    ]


def orders(*baskets, times=None):
    """Build order lines from baskets of single-character ASINs."""
    lines = [
        (order_id, asin) for order_id, basket in enumerate(baskets) for asin in basket
    ]
    return [
        (n, order_id, "C", asin, 1, times and times[order_id])
        for n, (order_id, asin) in enumerate(lines)
    ]


def served(items_by_user):
    return [
        (user, [{"item_id": i, "rating": 0.5} for i in items])
        for user, items in items_by_user.items()
    ]


def make_line_rows(*lines):
    return [("file", 10 * index, line) for index, line in enumerate(lines)]


REC_ROWS = [
    (1, 5, "a", "Dune", "Book", 0.9),
    (1, 6, "b", "Dune", "DVD", 0.7),
    (2, 5, "a", "Dune", "Book", 0.5),
    (2, 7, "c", "Solo", None, None),
    (3, 8, "d", "N/A", "Book", 0.1),
]


def test_title_counts_labels_title_with_last_distinct_group(run):
    expected = [
        ("Dune", 3, 2, "DVD", "Dune (DVD)"),
        ("Solo", 1, 1, "N/A", "Solo (N/A)"),
    ]
    assert_rows(run(reports.title_counts, rec_rows=REC_ROWS), expected)


def test_recommendation_report_reads_groups_in_file_order(run):
    csv_lines = [
        "1,1,a,Dune,Book,0.1",
        "1,2,b,Dune,DVD,0.9",
        "1,1,a,Dune,Book,0.5",
        "1,3,c,None,,1",
    ]
    report_df = run(
        reports.recommendation_report,
        export_lines=make_line_rows(*csv_lines, "1,4,d,N/A,DVD,1"),
    )
    assert_rows(
        report_df,
        [(1, "Dune", "DVD", "Dune (DVD)", 3), (2, "None", "N/A", "None (N/A)", 1)],
    )


def test_dashboard_rollup_counts_distinct_users_at_each_level(run):
    rollup_df = run(reports.dashboard_rollup, rec_rows=REC_ROWS).filter(
        "title IS NULL OR title = 'Dune'"
    )
    columns = (
        "product_group",
        "title",
        "recommendations",
        "user_count",
        "item_count",
        "mean_score",
    )
    expected = [
        (None, None, 5, 3, 4, 2.2 / 4),
        ("Book", None, 3, 3, 2, 0.5),
        ("Book", "Dune", 2, 2, 1, 0.7),
        ("DVD", None, 1, 1, 1, 0.7),
        ("DVD", "Dune", 1, 1, 1, 0.7),
        ("N/A", None, 1, 1, 1, None),
    ]
    assert_rows(rollup_df.select(*columns), expected)


def test_ranking_metrics_with_one_relevant_and_one_empty_list(run):
    rating_rows = [(1, 12, 1.0), (1, 16, 1.0), (1, 99, 1.0), (1, 11, None), (2, 1, 5.0)]
    rec_lists = served({1: range(11, 17), 2: []})
    metrics_df = run(
        evaluation.ranking_metrics, ratings=rating_rows, rec_lists=rec_lists
    )
    ideal_dcg = 1 + 1 / log2(3) + 1 / 2
    expected = [
        (1, 2, 0, 0, 0, 0, 0),
        (5, 2, 1 / 10, 1 / 6, 1 / 2, 1 / 4, 1 / log2(3) / ideal_dcg / 2),
        (
            10,
            2,
            1 / 10,
            1 / 3,
            1 / 2,
            1 / 4,
            (1 / log2(3) + 1 / log2(7)) / ideal_dcg / 2,
        ),
    ]
    assert_rows(metrics_df, expected)


def test_gini_includes_products_never_recommended(run):
    coverage_df = run(
        evaluation.rec_coverage,
        product_records=visits(
            *((asin, "Book", "") for asin in "abc"), ("d", "DVD", "")
        ),
        product_ids=[(1, "a"), (2, "b"), (9, "gone")],
        rec_lists=served({1: [1, 2, 9], 2: [1], 3: [1]}),
    )
    assert_rows(
        coverage_df,
        [("Book", 3, 2, 2 / 3, 4, (2 + 3 + 1) / 12), ("DVD", 1, 0, 0, 0, None)],
    )


def test_ratings_profile_counts_distinct_user_item_pairs(run):
    rows = [
        (1, 1, 2.0),
        (1, 1, 3.0),
        (1, 2, 1.0),
        (1, 3, 1.0),
        (2, 1, 1.0),
        (3, 1, float("nan")),
    ]
    profile_df = run(ratings.ratings_profile, ratings=[(*row, None) for row in rows])
    expected = [
        ("user", 2, 1, 1, 3, 3, 4, 4 / 6, 1),
        ("item", 3, 2, 1, 2, 2, 4, 4 / 6, 1),
    ]
    assert_rows(profile_df, expected)


def test_backtest_holdout_starts_exactly_672_hours_before_latest_order(run):
    times = [START - timedelta(microseconds=1), START, START + timedelta(hours=672)]
    result_df = run(
        evaluation.copurchase_backtest, purchases=orders("ab", "ac", "abd", times=times)
    )
    assert_rows(
        result_df, [("copurchase", 5, 3, 2, 2 / 5), ("bestseller", 5, 5, 4, 4 / 5)]
    )


def test_basket_rules_require_min_support_and_confidence(run):
    rules_df = run(
        purchases.basket_rules, purchases=orders(*["abcc"] * 5, *"a" * 6, *"b" * 5)
    )
    expected = [
        ("b", None, "a", 5, 1 / 2, 8 / 11),
        ("b", None, "c", 5, 1 / 2, 8 / 5),
        ("c", None, "a", 5, 1, 16 / 11),
        ("c", None, "b", 5, 1, 16 / 10),
        ("a", "b", "c", 5, 1, 16 / 5),
        ("a", "c", "b", 5, 1, 16 / 10),
        ("b", "c", "a", 5, 1, 16 / 11),
    ]
    assert_rows(rules_df, expected)


def test_link_changes_ignore_order_and_duplicates(run):
    records = visits(
        ("a", "g", "bc"), ("z", "g", ""), ("a", "g", "cbb"), ("a", "g", "cd")
    )
    changes_df = run(catalog.link_changes, product_records=records).drop(
        "source_asin", "crawled_at"
    )
    expected = [
        (0, "b", "added"),
        (0, "c", "added"),
        (3, "b", "removed"),
        (3, "d", "added"),
    ]
    assert_rows(changes_df, expected)


def test_link_triangles_on_triangle_with_leaf_node(run):
    records = visits(("a", "g", "abcd"), ("b", "g", "ac"))
    expected = [("a", 3, 1, 1 / 3), ("b", 2, 1, 1), ("c", 2, 1, 1), ("d", 1, 0, 0)]
    assert_rows(run(graph.link_triangles, product_records=records), expected)


def test_product_is_counted_once_per_category_of_latest_record(run):
    dump_lines = make_line_rows(
        *("Id: 1", "ASIN: a", "|Old[9]"),
        *("Id: 2", "ASIN: a", "similar: 1 b", "|Books[1]|Art[2]", "|Books[1]|Law[3]"),
        *("Id: 3", "ASIN: b", "|Books[1]|Art[2]"),
    )
    expected = [
        ("Books[1]", 1, 2, 1),
        ("Books[1]|Art[2]", 2, 2, 1),
        ("Books[1]|Law[3]", 2, 1, 1),
    ]
    assert_rows(run(dump.category_product_counts, dump_lines=dump_lines), expected)


def test_unknown_item_id_decodes_to_na_placeholder(run):
    decoded_df = run(
        export_steps.decode_items, rec_lists=served({1: [2, 3]}), product_ids=[(2, "b")]
    )
    assert_rows(decoded_df.select("item_id", "asin"), [(2, "b"), (3, "N/A")])


def test_rows_with_byte_order_mark_are_dropped_regardless_of_file_split(run):
    # The first three lines are intentionally malformed.
    export_lines = make_line_rows(
        "\ufeff1,1,a,T,G,1", "\ufeff2,2,a,T,G,1", "\x1b3,3,a,T,G,1", "4,4,a,T,G,1"
    )
    assert_rows(
        run(exports.read_export_csv, export_lines=export_lines).select("userId"), [(4,)]
    )


def test_read_csv_reads_from_files_and_includes_line_numbers(run):
    result_df = run(
        export_steps.read_csv,
        export_lines=make_line_rows("", "bad", '1,2,007,"a, b",N/A,0.5'),
    )
    assert_rows(result_df, [("file", 3, 1, 2, "007", "a, b", None, 0.5)])
    assert not any(".parquet" in path for path in result_df.inputFiles())
