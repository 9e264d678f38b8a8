"""Tests for the order-line ETL, the stored monthly summary and the star schema."""

import pytest
from tallymill.retail import sql
from tallymill.retail.reports import customer_deciles
from tallymill.sources.tables import read_table
from tests.support import stored, table, collect_sorted_tuples


def test_fewer_than_ten_customers_leave_the_highest_deciles_unused(spark):
    rows = [
        {"customer_name": name, "sales_amount": len(name)}
        for name in ("a", "bb", "ccc")
    ]
    ranked_df = customer_deciles(table(spark, "retail_orders", rows))
    assert collect_sorted_tuples(ranked_df, "sales_rank", "decile") == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]
