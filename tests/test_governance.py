from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starstream.model import ORDER_LINES
from starstream.plans import governance
from starstream.sources.inputs import SOURCE_CONTRACTS, folder_reader


def test_error_reports_missing_required_column(spark, sample_dir):
    read = folder_reader(spark, sample_dir)
    governance.compute_target_completeness(lambda table: read(table).drop("channel"))
    with pytest.raises(ValueError, match="fact_refund_by_day lacks .* refund_reason"):
        governance.compute_target_completeness(
            lambda table: read(table).drop("refund_reason")
        )


def test_masked_exports_do_not_leak_customer_ids_or_salt(spark, warehouse, sample_dir):
    # Dummy salt used only in this test.
    read = folder_reader(spark, sample_dir)
    salt = "pinch-of-test-salt"
    governance.export_masked_facts(read, read(SOURCE_CONTRACTS), salt, warehouse)

    output_files = [path for path in Path(warehouse.root).rglob("*") if path.is_file()]
    exported_text = str(
        [
            pq.read_table(path).to_pylist()
            for path in output_files
            if path.suffix == ".parquet"
        ]
    )
    customer_ids = {row.customer_id for row in read(ORDER_LINES).collect()}
    assert not any(
        customer_id in exported_text
        for customer_id in customer_ids
        if customer_id and len(customer_id) > 8
    )
    assert salt not in exported_text and not any(
        salt.encode() in path.read_bytes() for path in output_files
    )
    with pytest.raises(ValueError, match="salt"):
        governance.export_masked_facts(read, read(SOURCE_CONTRACTS), "", warehouse)
