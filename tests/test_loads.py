"""Bulk loads, name resolution and batch publishing on made-up requests."""

import pytest
from pyspark.sql import functions as F
from ledgerlake.sources.schema import SCHEMAS
from ledgerlake.sources.store import Store

USER_REQ = "request_seq long, user_first_name string, user_last_name string, user_email string, user_phone_number long"
PURCHASE_REQ = ("request_seq long, user_first_name string, vendor_name string, transaction_description string, "
                "transaction_date string, product_name string, product_price decimal(18,2)")


def _users(spark):
    # Made-up sign-ups: a malformed email and a nine-digit phone are accepted, a null field and
    # a 16-digit phone are not.
    return spark.createDataFrame([
        (30, "Ana", "Li", "ana@", 123456789),
        (10, "Bo", "Ng", "bo@example.test", 5550001111),
        (20, None, "Xu", "x@example.test", 5550002222),
        (40, "Cy", "Oz", "c@example.test", 1234567890123456),
    ], USER_REQ)


def test_unrecorded_attempt_is_invisible(spark, out_dir):
    store = Store(spark, out_dir)
    attempt = store.new_attempt("b9")
    store.write_rows("bank", attempt, spark.createDataFrame([(1, "Half", 1)], SCHEMAS["bank"]))
    assert store.table("bank").count() == 0
    assert store.recorded("b9") is None
