"""Both logger loads over one folder with a header file and a worksheet file.

All file contents and worksheet rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from table_checks import FILES, SHEET, file_row, sheet_row, tables_dir

from tidewater.plans import pipelines
from tidewater.plans.loggers import LoggerChain
from tidewater.session import compilable_code

BLOCK = ("<SCHEADER>\n<USERID>TST</USERID>\n<PORT>Own Harbour</PORT>\n<LAT>45.0</LAT>\n<LON>-60.0</LON>\n"
         "<STARTDATE>01/06/2023T00:00:00</STARTDATE>\n<ENDDATE>02/06/2023T00:00:00</ENDDATE>\n<DEPTH>10</DEPTH>\n"
         "<DEPTHUNITS>m</DEPTHUNITS>\n<TZ>UTC</TZ>\n</SCHEADER>\n")
NATIVE = "Source Device: Minilog-II-T-{}\nPort: Far Harbour\nLatitude: 44.5\nQAQC: Bench_Checked\n"
BODY = ("Date(yyyy-mm-dd),Time(hh:mm:ss),Temperature (°C)\n2023-06-01,10:00:00,5.0\n2023-06-01,10:30:00,5.5\n"
        "2023-06-01,11:00:00,5.2\n2023-06-03,11:00:00,15.0\n")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("loads"))
    files = [file_row(1, "in/a.csv", 1, BLOCK + NATIVE.format(350001) + BODY),
             file_row(2, "raw/ABC001.csv", 1, NATIVE.format(350002) + BODY)]
    spark.createDataFrame(files, FILES).write.parquet(f"{path}/logger_files.parquet")
    sheet = [sheet_row(1, "ABC001", " ", "NA", "01/06/2023", "02/06/2023", "trial")]
    spark.createDataFrame(sheet, SHEET).write.parquet(f"{path}/deploy_sheet.parquet")
    for name in ("wx_stations", "wx_hourly", "review_windows", "store_meta"):
        spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


def test_blank_manifest_fields_come_from_the_file(spark, folder):
    rows = {r["declared_in"]: r for r in pipelines.merge_metadata(spark, folder).collect()}
    fields = ("recorder_type", "recorder_id", "port", "m_lat_dd", "qaqc")
    assert [rows["header"][f] for f in fields] == [
        "Minilog-II-T", "350001", "Own Harbour", 45.0, "Bench_Checked UserDef_Informed"]
    assert [rows["worksheet"][f] for f in fields] == [
        "Minilog-II-T", "350002", "Far Harbour", 44.5, "Bench_Checked UserDef_Informed"]
    assert all(r["haul_date_end"].hour == 11 and r["haul_date_end"].day == 1 for r in rows.values())


def test_every_deployment_gets_a_window_and_a_context(spark, folder):
    windows = pipelines.suggest_windows(spark, folder).collect()
    assert sorted((r["declared_in"], r["suggest_tag"], r["sug_start"].hour, r["sug_end"].hour) for r in windows) == [
        ("header", "UserDef_Informed", 10, 11), ("worksheet", "UserDef_Informed", 10, 11)]
    context = pipelines.review_context(spark, folder).groupBy("declared_in", "suggested").count().collect()
    assert sorted(map(tuple, context)) == [("header", False, 1), ("header", True, 3), ("worksheet", False, 1), ("worksheet", True, 3)]


def test_readings_are_not_shuffled_for_a_review(spark, folder):
    """A hot file or deployment would otherwise be one task's work, and every reading would move."""
    plan = pipelines.review_context(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" in plan and "hashpartitioning" not in plan


def test_files_of_one_partition_are_parsed_by_several_tasks(spark, folder):
    files = spark.createDataFrame([file_row(i, f"in/{i}.csv", 1, NATIVE.format(i) + BODY) for i in range(20)], FILES).coalesce(1)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # so few bytes would be put together again
    try:
        chain = LoggerChain(spark, folder, logger_files=files)
        assert len(chain.classified.inputFiles()) > 1
        assert chain.readings.count() == 20 * 4
    finally:
        spark.conf.set(coalesce, before)


def test_the_limit_on_generated_methods_is_put_back(spark):
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    with pytest.raises(ZeroDivisionError), compilable_code(spark):
        assert spark.conf.get(limit) == "8000"
        1 / 0
    assert spark.conf.get(limit) == before
