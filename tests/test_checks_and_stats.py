"""Statistics, checks and verdicts on small literal tables."""

import pytest
from pyspark.sql import functions as F

from pipecheck.config import Guard, refuse_production
from pipecheck.operators.checks import row_drift
from pipecheck.sources.specs import parse_spec, spec_catalog

SCHEMA = "user_id long, amount double"


@pytest.mark.parametrize(
    "n, baseline, ok",
    [(100, None, True), (105, 100, True), (50, 100, False), (110, 100, True), (111, 100, False), (100, 0, True)],
)
def test_row_drift_bounds(spark, n, baseline, ok):
    df = spark.createDataFrame([(n, baseline)], "n long, b long")
    assert df.select(row_drift(F.col("n"), F.col("b"), 0.10)).first()[0] is ok


SPEC = "warehouse: iceberg\niceberg_table: staging.daily_sales\nkey_columns:\n  - user_id\nsum_columns:\n  - amount\nbaseline_row_count: 3\nrow_count_tolerance: 0.10\n"


def test_spec_statuses():
    assert parse_spec("")["status"] == "empty"
    assert parse_spec("# nothing\n")["status"] == "empty"
    assert parse_spec("a: [")["status"] == "malformed"
    assert parse_spec("iceberg_table: t\nbaseline_row_count: true\n")["status"] == "malformed"
    ok = parse_spec("iceberg_table: s.t\n")
    assert (ok["status"], ok["key_columns"], ok["row_count_tolerance"], ok["baseline_row_count"]) == ("ok", [], 0.10, None)


def test_yaml_wins_over_yml(spark):
    files = spark.createDataFrame(
        [("config/checks/a.yml", "iceberg_table: s.old\n"), ("config/checks/a.yaml", "iceberg_table: s.new\n"),
         ("config/checks/README.txt", "not a spec")],
        "path string, content string",
    )
    rows = spec_catalog(files).collect()
    assert [(r.issue_id, r.table_name) for r in rows] == [("a", "s.new")]


@pytest.mark.parametrize("env", ["production", " Production ", "PRODUCTION"])
def test_production_is_refused(env):
    with pytest.raises(Guard):
        refuse_production(env)


def test_other_environments_pass():
    refuse_production("prod")
    refuse_production("staging")


def test_amounts_are_never_left_out_of_sums(spark):
    from pipecheck.operators.sales import money

    rows = spark.createDataFrame([(1.005e3,), (None,), (float("nan"),), (-2.5,)], "amount double")
    assert float(rows.agg(F.sum(money("amount"))).first()[0]) == 1002.5
    with pytest.raises(Exception, match="does not fit"):
        spark.createDataFrame([(1e17,)], "amount double").agg(F.sum(money("amount"))).collect()
