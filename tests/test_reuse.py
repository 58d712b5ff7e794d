"""Corrected files, double recordings and the weekly atlas against known answers.

All file contents and readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from table_checks import FILES, tables_dir

from tidewater.operators.atlas import Atlas

COLUMNS = "Date(yyyy-mm-dd),Time(hh:mm:ss),Temperature (°C)\n"


def block(user="TST", starts=("01/06/2023T00:00:00",), lats="45.0"):
    ends = ",".join(x.replace("T00", "T12") for x in starts)
    return (f"<SCHEADER>\n<USERID>{user}</USERID>\n<LAT>{lats}</LAT>\n<LON>-60.0</LON>\n<STARTDATE>{','.join(starts)}</STARTDATE>\n"
            f"<ENDDATE>{ends}</ENDDATE>\n<DEPTH>10</DEPTH>\n<DEPTHUNITS>m</DEPTHUNITS>\n<TZ>UTC</TZ>\n</SCHEADER>\n")


def minilog(serial, *temps, day="2023-06-01", hour=1):
    return f"Source Device: Minilog-II-T-{serial}\n" + COLUMNS + "".join(
        f"{day},{hour + i:02d}:00:00,{t}\n" for i, t in enumerate(temps))


@pytest.fixture
def tables(spark, tmp_path):
    def write(files):
        spark.createDataFrame(files, FILES).write.parquet(f"{tmp_path}/logger_files.parquet")
        stored = spark.read.parquet(f"{tables_dir('sf0.001')}/store_meta.parquet")
        stored.limit(1).selectExpr("* EXCEPT (m_uid, pid, file_s)", "'TST007-1' m_uid", "'TST007' pid", "'stored.csv' file_s") \
            .write.parquet(f"{tmp_path}/store_meta.parquet")
        return str(tmp_path)
    return write


def test_atlas_updates_equal_a_rebuild(spark, tmp_path):
    names = "owner_id string, t_date timestamp, lat_dd double, lon_dd double, temp double"

    def rows(owner, *readings):
        return [(owner, dt.datetime(2023, 6, day), lat, -60.0, temp) for day, lat, temp in readings]
    a, b = rows("A", (5, 45.0, 1.0), (11, 45.0, 2.0), (12, None, 3.0)), rows("B", (6, 45.0, 6.0), (6, 45.0, None))
    changed = rows("A", (5, 45.0, 3.0))

    def weekly(*updates):
        atlas = Atlas(spark, f"{tmp_path}/{len(updates)}")
        for kind, part in updates:
            atlas.update(spark.createDataFrame(part, names), kind)
        return sorted((str(r.lat_dd), r.week_start.day, r.mean_temp, r.n_receiver, r.n_logger) for r in atlas.weekly().collect())
    assert weekly(("receiver", a), ("logger", b)) == [("45.0", 5, 3.0, 2, 1), ("None", 12, 3.0, 1, 0)]
    assert weekly(("receiver", a), ("logger", b), ("receiver", changed)) == [("45.0", 5, 4.5, 1, 1)]
