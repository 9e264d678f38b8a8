"""Tests for document import and keyword search."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tallymill.listings.documents import ImportCountError, import_documents
from tallymill.listings.search import search
from tests.support import stages, stored, table, collect_sorted_tuples


def feed(spark, *listings):
    rows = [
        {"row_no": row_no, "listing": text}
        for row_no, text in enumerate(listings, start=1)
    ]
    return table(spark, "stg_products", rows)


def test_import_overwrites_collection_and_quarantines_malformed_rows(spark, tmp_path):
    now = datetime(2025, 7, 1, 6)
    fields = {"Actual Price": "₹99.996", "name": "Lamp", "colour": " ", "size": None}
    import_documents(feed(spark, "{}", "{}"), str(tmp_path), "earlier", now)
    # The second listing simulates truncated JSON.
    import_documents(
        feed(spark, json.dumps(fields), '{"name": "La'), str(tmp_path), "export", now
    )

    (document,) = stored(spark, tmp_path / "product_documents").collect()
    assert document.doc_id == "PROD_000001"
    assert (document.source, document.imported_at) == ("export", now)
    assert document.original_data == {"Actual Price": "₹99.996", "name": "Lamp"}
    assert (
        document.pricing.actual_price == Decimal("100.00")
        and not document.analytics.premium
    )
    assert collect_sorted_tuples(stored(spark, tmp_path / "unreadable_listings")) == [
        (2, '{"name": "La')
    ]


def test_import_preserves_existing_collection_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    now = datetime(2025, 7, 1, 6)
    import_documents(feed(spark, "{}"), str(tmp_path), "earlier", now)
    monkeypatch.setattr(
        "tallymill.listings.documents.product_documents", lambda df: df.limit(1)
    )
    with pytest.raises(ImportCountError):
        import_documents(feed(spark, "{}", "{}"), str(tmp_path), "lossy", now)
    assert collect_sorted_tuples(
        stored(spark, tmp_path / "product_documents"), "source"
    ) == [("earlier",)]
    assert ("import", "FAILED") in stages(spark, tmp_path)
