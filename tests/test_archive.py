"""Repeated arrivals and CTS deployments against plain-Python answers.

All file contents and worksheet rows below are made up for the tests.
"""

from __future__ import annotations

from table_checks import FILES, SHEET, file_row, sheet_row

from tidewater.operators import readers as rd
from tidewater.plans import archive

CTS_HEAD = "Recorder,Serial_number,Date,Time,Temperature,Log Depth(m),Latitude,Longitude\n"


def test_compare_reuploads_counts_repeats_and_unreadable_files(spark, tmp_path):
    head = "Date,Time,Temp\n"
    a, b, c = (f"01/02/2023,{h}:00:00,{t}\n" for h, t in ((10, 4.5), (11, 5), (12, "NA")))
    rows = [file_row(1, "x.csv", 1, head + a + a + a + b), file_row(2, "x.csv", 2, "junk"),
            file_row(3, "x.csv", 3, head + c + a), file_row(4, "once.csv", 1, head + a),
            file_row(6, "same.csv", 1, head + a), file_row(5, "same.csv", 1, head + a),
            file_row(7, "gone.csv", 1, head + a), file_row(8, "gone.csv", 2, ""),
            file_row(9, "Thumbs/x.csv", 1, head), file_row(10, "Thumbs/x.csv", 2, head)]
    spark.createDataFrame(rows, FILES).write.parquet(f"{tmp_path}/logger_files.parquet")
    got = {r["path"]: tuple(r)[1:] for r in archive.compare_reuploads(spark, str(tmp_path)).collect()}
    assert got == {"x.csv": (1, 3, False, 4, 2, 3, 1), "same.csv": (5, 6, True, 1, 1, 0, 0),
                   "gone.csv": (7, 8, False, 1, 0, 1, 0)}


def test_cts_deployments_get_their_own_logger_only(spark, tmp_path):
    body = "VR, 9000 ,2023-09-23,16:00:00,9.5,37,45.3,64.3\nVR,9001,2023-09-23,16:00:00,8,18,43.9,-60\n" \
           "VR,9000,2023-09-25,16:00:00,9,37,45.3,64.3\n"
    files = [file_row(1, "b/CTS/CTS_12.csv", 2, CTS_HEAD + body), file_row(2, "b/CTS/CTS_12.csv", 1, CTS_HEAD + body),
             file_row(3, "c/CTS/CTS_12.csv", 1, CTS_HEAD + body), file_row(4, "CTS", 1, "")]
    day = "23/09/2023"
    sheet = [sheet_row(1, "ABC001", "CTS12", "9000", day, day), sheet_row(2, "ABC001", "CTS1 ", " 9001", None, day),
             sheet_row(3, "ABC002", "CTS99", "9000", day, day), sheet_row(4, "ABC003", "CTS", "9000", day, day),
             sheet_row(5, "ABC004", "CTS12", "9000", day, day, "other"), sheet_row(6, "ABC005", "CTS12", "7", day, day)]
    spark.createDataFrame(files, FILES).write.parquet(f"{tmp_path}/archive_files.parquet")
    spark.createDataFrame(sheet, SHEET).write.parquet(f"{tmp_path}/archive_sheet.parquet")
    got = sorted((r["t_uid"], r["file_id"], r["line_no"], r["temp"], r["lon_dd"], r["in_window"])
                 for r in archive.load_cts_deployments(spark, str(tmp_path)).collect())
    assert got == [("ABC001-1", 2, 2, 9.5, -64.3, True), ("ABC001-1", 2, 4, 9.0, -64.3, False),
                   ("ABC001-2", 2, 3, 8.0, -60.0, None)]


def test_position_and_depth_by_format(spark):
    names = "format string, lat double, lon double, depth_m double, h_lat double, h_lon double, h_depth double, " \
            "d_lat double, d_lon double, d_depth double, has_position boolean, has_depth boolean, column_depth double"
    rest = (1.0, 2.0, 3.0, 4.0, 5.0, 6.0)
    none = (False, False, None)
    rows = [("cts", None, 7.0, None, *rest, True, False, None), ("seabird", None, None, 9.0, *rest, *none),
            ("minilog", None, None, None, *rest, *none), ("minilog", None, None, None, None, None, 3.0, 4.0, 5.0, None, *none),
            ("hobo_channels", None, None, None, *rest, *none), ("staroddi", None, None, 8.0, *rest, *none),
            ("minilog", 7.5, None, None, *rest, True, True, 8.5)]
    got = rd.resolve_position_depth(spark.createDataFrame(rows, names)).select("lat_dd", "lon_dd", "depth_m").collect()
    assert [tuple(r) for r in got] == [(None, -7.0, None), (1.0, -2.0, 9.0), (1.0, -2.0, 6.0), (4.0, -5.0, 3.0),
                                       (1.0, -2.0, None), (1.0, -2.0, None), (7.5, None, 8.5)]
