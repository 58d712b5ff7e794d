"""Readers against small logger files written here with known answers.

All file contents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tidewater.operators import manifest as mf
from tidewater.operators import readers as rd
from tidewater.sources import files as fl

MINILOG = (
    "<SCHEADER>\r\n<USERID>TST</USERID>\r\n<LAT>45.0, 46.0</LAT>\r\n<LON>-60.0,61.0</LON>\r\n"
    "<STARTDATE>01/06/2023T00:00:00,02/06/2023T12:00:00 </STARTDATE>\r\n"
    "<ENDDATE>02/06/2023T00:00:00,03/06/2023T00:00:00</ENDDATE>\r\n<DEPTH>10, NA</DEPTH>\r\n"
    "<DEPTHUNITS> Fathoms </DEPTHUNITS>\r\n<TZ>UTC</TZ>\r\n</SCHEADER>\r\n"
    "Source Device: Minilog-II-T-123\r\nMinilog Initialized: 2023-06-01 00:00:00 (UTC-3)\r\n"
    "Sample Interval: 00:30:00\r\nDate(yyyy-mm-dd),Time(hh:mm:ss),Temperature (°F)\r\n"
    "2023-06-01,10:00:00,50.0\r\n2023-06-01,10:30:00,NA\r\n2023-06-01,bad,51.8\r\n"
)
HOBO_EVENTS = (
    'Plot Title: test\n"Date Time, GMT -0330","Temp, (*C)",Water Detect,Host Connect,Button Down\n'
    "2023-02-24 06:00:00,5.0,,,\n2023-02-24 07:00:00,,In,,\n2023-02-24 08:00:00,2.5,,,\n"
    "2023-02-24 09:00:00,,Out,,\n2023-02-24 10:00:00,6.0,,,\n"
)
GENERIC_LATIN1 = "Date,Time,Temp (°C)\n01/02/2023,10:00:00,4.5\n".encode("latin-1")
SEABIRD = (
    "<SCHEADER>\n<LAT> 45.0 </LAT>\n<LON>-60</LON>\n</SCHEADER>\n* Sea-Bird SBE39 Data File:\n"
    "* SBE39 V 2.1  SERIAL NO. 11136\nstart time = 05 Nov 2023 00:00:00\nstart sample number = 1\n"
    "10.0, 100.0, 05 Nov 2023, 01:30:00\n11.0, 0.0, 12 Mar 2023, 02:30:00\n"
)
CTS = (
    "Recorder,Serial_number,Date,Time,Temperature,Log Depth(m),Latitude,Longitude\n"
    "VR, 9000 ,2023-09-23,16:00:00,9.87,37,45.35,-64.38\nVR,9001,2023-09-23,16:00:00,NA,18,43.9,-60.0\n"
)
CHANNELS = (
    "Serial Number,1\n#,Date-Time (AST/ADT),Ch: 1 - Temperature   (°F ),Host Connected\n"
    "1,07/01/2023 12:00:00,50.0,\n2,07/01/2023 12:15:00,,Logged\n"
)
STARODDI = "Date & Time,Temp(°C),Depth(m)\n1/17/2024 22:35,6.185,-0.1\n1/17/2024 23:05,NA,0.1\n"

FILES = [
    (1, "in/loggers/mini_1.csv", MINILOG.encode("utf-8")),
    (2, "in/loggers/hobo_2.csv", HOBO_EVENTS.encode("utf-8")),
    (3, "in/loggers/gene_3.csv", GENERIC_LATIN1),
    (4, "in/loggers/seab_4.asc", SEABIRD.encode("utf-8")),
    (5, "in/CTS/cts_5.csv", CTS.encode("utf-8")),
    (6, "in/loggers/chan_6.csv", CHANNELS.encode("utf-8")),
    (7, "in/loggers/star_7.csv", STARODDI.encode("utf-8")),
    (8, "in/loggers/unkn_8.csv", b"Stamp;Value\n2023-02-01 10:00;3.4\n"),
    (9, "in/Thumbs/junk.db", b"binary"),
    (10, "in/loggers/empty.csv", b""),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, p, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for i, p, c in FILES]
    files = spark.createDataFrame(
        rows, "file_id long, path string, received_at timestamp, size_bytes long, content binary")
    scanned = fl.scan_logger_files(files)
    classified = fl.classify(fl.with_lines(scanned)).cache()
    props = rd.file_properties(classified).cache()
    readings = rd.readings(props).cache()
    return scanned, classified, props, readings


def T(*a):
    return dt.datetime(*a)


def test_scan_skips_thumbs_and_decodes(parsed):
    scanned = {r.file_id: r.text for r in parsed[0].collect()}
    assert 9 not in scanned
    assert scanned[3].startswith("Date,Time,Temp (°C)")
    assert scanned[10] == ""


def test_classify(parsed):
    got = {r.file_id: (r.format, r.has_header) for r in parsed[1].collect()}
    assert got[1] == ("minilog", True)
    assert got[2] == ("hobo_events", False)
    assert got[3] == ("generic", False)
    assert got[4] == ("seabird", True)
    assert got[5] == ("cts", False)
    assert got[6] == ("hobo_channels", False)
    assert got[7] == ("staroddi", False)
    assert got[8] == ("unknown", False)
    assert got[10] == ("unknown", False)


def rows_of(readings, file_id, *cols):
    return sorted(tuple(getattr(r, c) for c in ("line_no",) + cols)
                  for r in readings.where(f"file_id = {file_id}").collect())


def test_minilog_offset_and_fahrenheit(parsed):
    got = rows_of(parsed[3], 1, "t_date", "temp")
    assert got == [(15, T(2023, 6, 1, 13, 0), pytest.approx(10.0)), (16, T(2023, 6, 1, 13, 30), None)]


def test_hobo_events_in_water_flag(parsed):
    got = rows_of(parsed[3], 2, "t_date", "temp", "inwater")
    assert got == [(3, T(2023, 2, 24, 9, 30), 5.0, 0), (5, T(2023, 2, 24, 11, 30), 2.5, 1),
                   (7, T(2023, 2, 24, 13, 30), 6.0, 0)]


def test_generic_latin1_day_first_halifax(parsed):
    assert rows_of(parsed[3], 3, "t_date", "temp") == [(2, T(2023, 2, 1, 14, 0), 4.5)]


def test_seabird_zone_edges_and_depth(parsed):
    got = rows_of(parsed[3], 4, "t_date", "temp", "depth_m")
    x = math.sin(math.radians(45.0)) ** 2
    p = 100.0
    g = 9.780318 * (1 + 5.2788e-3 * x + 2.36e-5 * x * x) + 1.092e-6 * p
    depth = (9.72659 * p - 2.2512e-5 * p ** 2 + 2.279e-10 * p ** 3 - 1.82e-15 * p ** 4) / g
    # 01:30 repeats in the autumn: the earlier (daylight) instant; 02:30 in the spring gap moves on.
    assert got == [(9, T(2023, 11, 5, 4, 30), 10.0, pytest.approx(depth)),
                   (10, T(2023, 3, 12, 6, 30), 11.0, 0.0)]


def test_cts_serials(parsed):
    got = rows_of(parsed[3], 5, "serial", "t_date", "temp", "depth_m", "lat", "lon")
    assert got == [(2, "9000", T(2023, 9, 23, 16), 9.87, 37.0, 45.35, -64.38),
                   (3, "9001", T(2023, 9, 23, 16), None, 18.0, 43.9, -60.0)]


def test_hobo_channels_and_staroddi_drop_null_temperatures(parsed):
    assert rows_of(parsed[3], 6, "t_date", "temp") == [(3, T(2023, 7, 1, 15), pytest.approx(10.0))]
    assert rows_of(parsed[3], 7, "t_date", "temp") == [(2, T(2024, 1, 18, 2, 35), 6.185)]


def test_sampling_interval_and_extent(parsed):
    _, _, props, readings = parsed
    rates = {(r.file_id, r.serial): r.recording_rate
             for r in rd.sampling_interval(readings, props).collect()}
    assert rates[(1, None)] == "00:30:00"
    assert rates[(5, "9000")] is None
    ext = {r.file_id: (r.start_time, r.end_time, r.n_readings)
           for r in rd.series_extent(readings).where("serial is null").collect()}
    # File order, not time order: the Sea-Bird file's last line is its earliest time.
    assert ext[4] == (T(2023, 11, 5, 4, 30), T(2023, 3, 12, 6, 30), 2)


def test_header_manifest_and_declared_deployments(parsed):
    classified = parsed[1]
    man = fl.header_manifest(classified)
    m = man.where("file_id = 1").first()
    assert (m.user_id, m.tz, m.depth_units, m.lat, m.lon) == ("TST", "UTC", "Fathoms", [45.0, 46.0],
                                                           [-60.0, 61.0])
    validity = fl.validate_manifest(man)
    deps = sorted(mf.explode_deployments(man, validity).where("file_id = 1").collect())
    assert [(d.j, d.start_time, d.end_time, d.lon_w) for d in deps] == [
        (1, T(2023, 6, 1), T(2023, 6, 2), -60.0), (2, T(2023, 6, 2, 12), T(2023, 6, 3), -61.0)]
    assert deps[0].depth_m == pytest.approx(18.288) and deps[1].depth_m is None
    v = {r.file_id: (r.valid, r.reason) for r in validity.collect()}
    assert v[4] == (True, None)
