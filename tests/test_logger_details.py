"""Shared files, position columns, recorder names and one-day windows, each with known answers.

All file contents and worksheet rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from table_checks import FILES, SHEET, file_row, sheet_row, tables_dir

from tidewater.plans import loggers, pipelines

CTS = ("Recorder,Serial_number,Date,Time,Temperature,Log Depth(m),Latitude,Longitude\n"
       "VR,9000,2023-06-01,10:00:00,5,20,44.0,-61.0\nVR,9001,2023-06-01,10:00:00,6,30,45.0,62.0\n"
       "VR,9001,2023-06-01,11:00:00,7,30,45.0,62.0\n")
MINILOG = ("Source Device: Minilog-II-T-77\nLatitude: 40.0\nDate(yyyy-mm-dd),Time(hh:mm:ss),Latitude,Longitude,Temperature (°C),Depth (m)\n"
           "2023-06-01,10:00:00,43.5,-60.5,5.0,12\n2023-06-01,11:00:00,,-60.5,6.0,NA\n")
PLAIN = "Date,Time,Temp (°C),LONGITUDE,LATITUDE\n01/06/2023,10:00:00,5,61.5,42.5\n"
CHANNELS = "Serial Number,73724,\n#,Date-Time (AST/ADT),Ch: 1 - Temperature   (°C ),Host Connected\n1,06/01/2023 12:00:00,5,\n"
SEABIRD = ("* Sea-Bird SBE39 Data File:\n* S>\n SBE39   11136\nstart sample number = 1\n10.0, 0.0, 01 Jun 2023, 10:00:00\n")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("details"))
    texts = {"raw/CTS/AAA001.csv": CTS, "raw/BBB001.csv": MINILOG, "raw/p.csv": PLAIN, "raw/c.csv": CHANNELS, "raw/s.asc": SEABIRD,
             "raw/CCC001.csv": MINILOG.replace("Latitude", "X").replace("Longitude", "Y")}
    files = [file_row(i, name, 1, text) for i, (name, text) in enumerate(texts.items(), 1)]
    spark.createDataFrame(files, FILES).write.parquet(f"{path}/logger_files.parquet")
    day, next_day = "01/06/2023", "02/06/2023"
    sheet = [sheet_row(1, "AAA001", "x", "9001", day, day), sheet_row(2, "CCC001", "x", "1", next_day, next_day),
             sheet_row(3, "CCC001", "x", "1", day, day)]
    at = [c.split()[0] for c in SHEET.split(", ")].index("lat_dd")
    sheet = [(*r[:at], str(46 + i), *r[at + 1:]) for i, r in enumerate(sheet)]
    spark.createDataFrame(sheet, SHEET).write.parquet(f"{path}/deploy_sheet.parquet")
    for name in ("wx_stations", "wx_hourly", "review_windows", "store_meta"):
        spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


def test_a_deployment_on_a_shared_file_gets_its_own_logger(spark, folder):
    rows = pipelines.resolve_position_depth(spark, folder).where("t_uid = 'AAA001-1'").collect()
    assert sorted((r.file_id, r.temp, r.lat_dd, r.lon_dd, r.depth_m) for r in rows) == [(1, 6, 45, -62, 30), (1, 7, 45, -62, 30)]


def test_shared_files_are_listed_as_needing_a_worksheet(spark, folder):
    rejects = {r.path: r.reason for r in pipelines.folder_load_rejects(spark, folder).collect()}
    assert rejects["raw/CTS/AAA001.csv"] == "needs_worksheet" and rejects["raw/p.csv"] == "no_header" and len(rejects) == 6


def test_position_columns_and_one_day_windows(spark, folder):
    rows = pipelines.standardize_loggers(spark, folder).orderBy("file_id", "line_no").collect()
    got = [(r.file_id, r.temp, r.lat_dd, r.lon_dd, r.depth_m) for r in rows if r.file_id in (2, 3, 6)]
    # the last file has no position: of its two deployments, the one of that day gives it
    assert got == [(2, 5, 43.5, -60.5, 12), (2, 6, None, -60.5, None), (3, 5, 42.5, -61.5, None),
                   (6, 5, 48, None, 12), (6, 6, 48, None, None)]


def test_recorders_are_named(spark, folder):
    got = sorted((r.file_id, r.recorder_type, r.recorder_id) for r in loggers.read_native_metadata(spark, folder).collect())
    assert got == [(1, "VR", "9000"), (1, "VR", "9001"), (2, "Minilog-II-T", "77"), (3, "Unknown", "No_Header"),
                   (4, "Hobob", "73724"), (5, "SBE39", "11136"), (6, "Minilog-II-T", "77")]
