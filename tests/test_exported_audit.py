"""Test the audit of the exported standardized dataset."""

from pyspark.sql import functions as F

from supplymart.jobs.reports import audit_totals
from supplymart.queries import audit
from tests.building import add_file, make_dispatch_line
from tests.comparing import assert_matches_sql


def test_audit_splits_single_exported_file_across_partitions(
    spark, tmp_path, configure, monkeypatch
):
    # Synthetic product names with line breaks, quotes and delimiters that must not affect record boundaries.
    product_names = ['GASA\r\n3/4"; X', '"\nVENDA', "A\x00B;\u2028C", "NA"]
    add_file(
        tmp_path,
        "dispatch_lines",
        [
            make_dispatch_line(n, producto=product_names[n % 4], total=str(n))
            for n in range(200)
        ],
    )
    audited_dfs = []
    monkeypatch.setattr(
        audit,
        "audit_totals",
        lambda lines_df, destination: audited_dfs.append(lines_df)
        or audit_totals(lines_df, destination),
    )
    configure("spark.sql.files.maxPartitionBytes", "8k")

    report_df = audit.audit_exported_dispatches(spark, str(tmp_path))
    assert_matches_sql(report_df, audit.EXPORTED_DISCREPANCIES_SQL, str(tmp_path))
    rows_per_partition = [
        row["count"]
        for row in audited_dfs[0].groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 200 and max(rows_per_partition) < 100
