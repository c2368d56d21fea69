"""Tests for next-order recommendations and point-in-time joins of orders to product pages."""

from datetime import timedelta
from cartweave.plans import purchases
from tests.odd_tables import START, write_tables
from tests.support import assert_rows


def day(offset):
    return None if offset is None else START + timedelta(days=offset)


def make_order_lines(*orders):
    """Build purchase rows from ``(order_id, customer, single-character ASINs, day offset)``."""
    lines = [
        (order_id, customer, asin, 1, day(offset))
        for order_id, customer, asins, offset in orders
        for asin in asins
    ]
    return [(purchase_id, *line) for purchase_id, line in enumerate(lines)]


def test_next_order_recs_joins_consecutive_orders_per_customer(spark, tmp_path):
    order_lines = make_order_lines(
        (9, "x", "A", 0),
        (9, "x", "AB", 8),
        (2, "x", "D", 1),
        (1, "x", "AC", 1),
        (9, "y", "A", 2),
        (3, "y", "C", 300),
        (4, None, "E", 3),
        (5, "y", "E", None),
    )
    result_df = purchases.next_order_recs(
        spark, write_tables(tmp_path, {"purchases": order_lines})
    )
    expected = [
        ("A", 1, "C", 2, 2 / 3),
        ("A", 2, "D", 1, 1 / 3),
        ("B", 1, "A", 1, 1.0),
        ("B", 2, "C", 1, 1.0),
        ("C", 1, "D", 1, 1.0),
    ]
    assert_rows(result_df, expected)


def test_link_follow_through_uses_latest_record_as_of_order_time(spark, tmp_path):
    pages = [
        (5, ["B", "B", "A", "", None, "C", "D"], 1),
        (3, ["E"], 2),
        (6, None, 4),
        (7, ["B"], 6),
        (8, ["E"], None),
    ]
    tables = {
        "product_records": [
            (record_id, "A", "t", "g", links, day(offset))
            for record_id, links, offset in pages
        ],
        "purchases": make_order_lines(
            (1, None, "AB", 0),
            (2, None, "AB", 1),
            (3, None, "C", 3),
            (3, None, "AAE", 5),
            (4, None, "AB", 5),
            (5, None, "A", 400),
        ),
    }
    result_df = purchases.link_follow_through(spark, write_tables(tmp_path, tables))
    assert_rows(
        result_df,
        [("A", "B", 3, 1, 1 / 3), ("A", "C", 2, 1, 0.5), ("A", "D", 2, 0, 0.0)],
    )
