"""Raw tables as CSV exports."""

from __future__ import annotations

import datetime as dt

from orderlens.sources.load import RawSource, read_csv_table
from orderlens.sources.schemas import ORDERS, RAW_SCHEMAS, REVIEWS


def test_reviews_with_quoted_newlines_missing_values_and_bad_numbers(spark, tmp_path):
    # Made-up reviews.
    (tmp_path / "order_reviews.csv").write_text(
        'Review_ID,order_id ,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n'
        'r1,o1,5,NA,"two lines,\nand a ""quote""",2023-01-02 00:00:00,2023-01-03 10:00:00\n'
        "r2,o2,five,n/a,  fine ,2023-02-30 00:00:00,\n"
        "r3,o3,4.0,good,null,2023-01-05,2023-01-06 00:00:00\n"
        "r3,o3,4.0,good,null,2023-01-05,2023-01-06 00:00:00\n",
        encoding="utf-8",
    )
    src = RawSource(spark, str(tmp_path), fmt="csv")
    assert src.raw(REVIEWS).schema.names == RAW_SCHEMAS[REVIEWS].names and src.raw(REVIEWS).count() == 4
    rows = {r.review_id: r for r in src.loaded(REVIEWS).collect()}
    assert len(rows) == 3
    assert rows["r1"].review_comment_message == 'two lines,\nand a "quote"' and rows["r1"].review_comment_title is None
    assert [rows[r].review_score for r in ("r1", "r2", "r3")] == [5, None, 4]
    assert rows["r2"].review_comment_message == "fine" and rows["r2"].review_creation_date is None
    assert rows["r3"].review_creation_date == dt.datetime(2023, 1, 5) and rows["r3"].review_comment_message is None


def test_absent_columns_are_null_and_stored_order_is_listed(spark, tmp_path):
    (tmp_path / "shop_orders.csv").write_text("order_status,Order ID,extra\ndelivered,o1,x\n", encoding="utf-8")
    src = RawSource(spark, str(tmp_path), fmt="csv")
    row = src.raw(ORDERS).first()
    assert (row.order_id, row.order_status, row.customer_id) == ("o1", "delivered", None)
    assert src.stored_columns(ORDERS).names == ["order_status", "order_id", "extra"]
    assert read_csv_table(spark, src.path(ORDERS)).columns == ["order_status", "order_id", "extra"]
