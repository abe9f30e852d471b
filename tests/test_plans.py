"""Physical plans: no Python in the curate path, filters reach the scan,
partitions are pruned, repeated hours shrink map-side, dimensions are
broadcast."""

import contextlib
import io

from airlake import jobs
from airlake.operators.readings import lake_rows
from airlake.sources.lake import scan_lake
from airlake.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_fact_and_reports_stay_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for df in (jobs.fact(spark, root), jobs.yearly_report(spark, root), jobs.daily_avg(spark, root)):
        # Adaptive plans show their code-generated stages once executed.
        df.collect()
        text = plan(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "[codegen id :" in text


def test_cell_report_pushes_coordinates_to_the_scan(spark, data_dir):
    text = plan(jobs.daily_report(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(lat), IsNotNull(lon), GreaterThanOrEqual(lat," in text


def test_repeated_hours_shrink_before_the_shuffle(spark, data_dir):
    text = plan(lake_rows(read_table(spark, f"{data_dir}/sf0.001", "staged_readings")))
    assert text.count("WindowGroupLimit") >= 2


def test_lake_scan_prunes_day_folders(spark, data_dir, scratch):
    lake = jobs._loaded_lake(spark, f"{data_dir}/sf0.001")
    text = plan(scan_lake(spark, lake, "2025-04-01", "2025-04-03"))
    assert "PartitionFilters: [" in text and "PartitionFilters: []" not in text


def test_star_view_broadcasts_dimensions(spark, data_dir):
    view = jobs.hourly_star_view(spark, f"{data_dir}/sf0.001")
    view.collect()
    text = plan(view)
    assert "isFinalPlan=true" in text
    assert text.count("BroadcastHashJoin") >= 2
