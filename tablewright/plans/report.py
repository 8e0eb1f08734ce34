"""Revenue report job: revenue of orders with one status by region and year.

Run as ``python -m tablewright.plans.report --env-file report.env``.  The
environment file names the data folder, the output folder and the report
table; the order status is a setting too (default ``F``) and is bound as a
SQL parameter, never pasted into the statement.  The result is stored as a
new named table; an existing table of that name is an error.

Settings:

``TABLEWRIGHT_DATA_DIR``      folder with one Parquet file per input table
``TABLEWRIGHT_OUTPUT_DIR``    folder below which the report table is stored
``TABLEWRIGHT_REPORT_TABLE``  name of the report table
``TABLEWRIGHT_ORDER_STATUS``  order status to report on (default F)
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.core import revenue_by_region_year
from tablewright.settings import load_settings, require
from tablewright.sources.sinks import create_table_as


def revenue_report_job(spark: SparkSession, env_file: str) -> DataFrame:
    """Compute the report with the file's settings and store it as a table."""
    settings = load_settings(env_file)
    data_dir, out_dir, table = require(
        settings, "TABLEWRIGHT_DATA_DIR", "TABLEWRIGHT_OUTPUT_DIR", "TABLEWRIGHT_REPORT_TABLE"
    )
    status = settings.get("TABLEWRIGHT_ORDER_STATUS") or "F"
    report = revenue_by_region_year(spark, data_dir, status)
    return create_table_as(report, table, f"{out_dir.rstrip('/')}/{table}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--env-file", required=True, help="KEY=VALUE settings file")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("revenue_report").getOrCreate()
    stored = revenue_report_job(spark, args.env_file)
    print(f"stored {stored.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
