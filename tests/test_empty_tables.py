"""Jobs over landing tables without a row, as before the first export."""

import os

import pytest

from ledgerlake import jobs
from ledgerlake.sources.schema import LANDING_TABLES, SCHEMAS


@pytest.mark.parametrize("job", [jobs.quarantine_invalid_rows, jobs.stream_purchase_ingest, jobs.spending_segments,
                                 jobs.apply_balance_batches, jobs.stream_balance_changes, jobs.stream_balance_alerts, jobs.monthly_statements])
def test_empty_tables_give_empty_results(spark, out_dir, job):
    for name in [*LANDING_TABLES, "account_owner"]:
        spark.createDataFrame([], SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    assert job(spark, out_dir).count() == 0
