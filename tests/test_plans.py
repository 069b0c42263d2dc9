"""Physical plans: statistics scan a table once, reads are pruned, report jobs stay on the JVM."""

import pytest
from pipecheck.operators.sales import duplicate_delivery_report
from pipecheck.plans import building_blocks, repair, reports
from pipecheck.sources.tables import SCHEMAS, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [reports.null_key_diagnosis, reports.output_stats_by_partition, reports.null_key_trend, reports.late_arrival_report,
     reports.duplicate_delivery_report, reports.sale_id_conflicts, reports.latest_sales_snapshot, reports.orphan_keys,
     reports.segment_spend, reports.correction_feed_summary, reports.previous_run_drift, reports.check_custom,
     building_blocks.keyed_sum, building_blocks.output_stats_job],
)
def test_report_jobs_have_no_python(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_filters_reach_the_scan(spark, small_dir):
    text = plan_text(building_blocks.null_key_filter(spark, small_dir))
    assert "PushedFilters: [IsNotNull(user_id)]" in text


@pytest.mark.parametrize("compare", [duplicate_delivery_report, lambda raw: repair.multiset_difference(raw, raw)])
def test_rows_are_compared_without_shuffling_their_texts(spark, compare):
    import re

    raw = spark.createDataFrame([(None,) * len(SCHEMAS["raw_sales"])] * 3, SCHEMAS["raw_sales"])
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan_text(compare(raw)))
    assert shuffled and not any("note" in columns or "_row" in columns for columns in shuffled)
