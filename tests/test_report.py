"""The revenue report job: settings file, bound status, stored table."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from tablewright.plans import core
from tablewright.plans.report import revenue_report_job
from tablewright.settings import load_settings, read_env_file
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


def _env(tmp, **values):
    path = os.path.join(tmp, "job.env")
    with open(path, "w") as fh:
        fh.write("# settings\n\n")
        for k, v in values.items():
            fh.write(f"export {k}={v}\n")
    return path


def test_env_file_parsing_and_override():
    tmp = tempfile.mkdtemp()
    path = _env(tmp, A="'x y'", B='"2"', C="plain # note")
    assert read_env_file(path) == {"A": "x y", "B": "2", "C": "plain"}
    assert load_settings(path, {"B": "3"})["B"] == "3"


def test_report_stored_and_name_clash_fails(spark, sf001):
    tmp = tempfile.mkdtemp()
    env = _env(tmp, TABLEWRIGHT_DATA_DIR=sf001, TABLEWRIGHT_OUTPUT_DIR=tmp,
               TABLEWRIGHT_REPORT_TABLE="revenue_report_test", TABLEWRIGHT_ORDER_STATUS="F")
    stored = revenue_report_job(spark, env)
    cols, want = duckdb_rows(sf001, core.JOIN_STAR_SQL)
    assert stored.columns == cols
    assert_same_rows(spark_rows(stored), want, "report")
    with pytest.raises(AnalysisException):
        revenue_report_job(spark, env)


def test_status_is_a_value_not_sql(spark, sf001):
    # A made-up hostile status value must match nothing rather than alter the query.
    df = core.revenue_by_region_year(spark, sf001, "F' OR '1'='1")
    assert df.count() == 0
