"""Test reading CSV uploads. The edge-case and malformed records are synthetic."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cartweave.plans import orders as jobs
from cartweave.sources.scratch import scratch_path
from cartweave.sources.uploads import read_uploads, write_uploads
from tests.support.results import frame, rows

HEADER = (
    "client_id,client_order_id,product_id,product_name,"
    "product_price,product_url,product_sku,product_type,quantity"
)
EDGE_CASE_STRINGS = [None, "", " ", "007", "#x", "null", "限定 🎁"]
EDGE_CASE_STRINGS += ['"', '""', '",', "\\", '\\"', "a\r\nb", "\r", "\n"]
text_strategy = st.none() | st.text(alphabet='a ,"\\\r\n\t#é', max_size=6)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(text_strategy, text_strategy), min_size=100, max_size=200))
@example([(first, last) for first in EDGE_CASE_STRINGS for last in EDGE_CASE_STRINGS])
def test_csv_round_trip_preserves_arbitrary_text(spark, pairs):
    original_df = frame(spark, pairs, "first string, last string")
    folder = scratch_path(spark, "uploads")
    write_uploads(original_df, folder)
    loaded_df = read_uploads(spark, folder, original_df.schema)
    assert rows(loaded_df.where("size(unreadable) = 0"), "first", "last") == rows(
        original_df
    )


def upload(shop, tmp_path, *records):
    (tmp_path / "upload").mkdir()
    (tmp_path / "upload" / "lines.csv").write_bytes("\r\n".join(records).encode())
    return shop.run(jobs.load_upload_files, folder=str(tmp_path / "upload"))


def test_malformed_records_are_quarantined_with_raw_text(shop, tmp_path):
    shop.add("staged_items", client_order_id="earlier")
    records = [
        "1,good,P1,,9.5,,,,2",
        '1,price,P1,,"9,5",,,,2',
        "x,both,P1,,9,,,,many",
        "1,short",
    ]
    after = upload(shop, tmp_path, HEADER, *records)
    staged_rows = rows(after.staged_items, "client_order_id", "quantity")
    assert staged_rows == [("earlier", None), ("good", 2)]
    assert rows(
        after.staged_items_damaged, "client_order_id", "quantity", "unreadable"
    ) == [
        ("both", None, {"client_id": "x", "quantity": "many"}),
        ("price", 2, {"product_price": "9,5"}),
        ("short", None, {"_record": "1,short"}),
    ]


def test_rejects_file_with_reordered_columns(shop, tmp_path):
    reversed_header = ",".join(reversed(HEADER.split(",")))
    with pytest.raises(Exception, match="header does not conform"):
        upload(shop, tmp_path, reversed_header, "1,,,,9,,P1,N1,1")
