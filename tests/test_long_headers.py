"""Files whose readings begin after a long native header load whole.

All file contents are made up for the tests.
"""

from __future__ import annotations

import pytest

from tidewater.operators import readers as rd
from tidewater.sources import files as fl

FILLER = "".join(f"* note {i}\n" for i in range(150))
MINILOG = ("Source Device: Minilog-II-T-123\n" + FILLER + "Date(yyyy-mm-dd),Time(hh:mm:ss),Temperature (°C)\n"
           "2023-06-01,10:00:00,5.0\n2023-06-01,10:30:00,6.0\n")
SEABIRD = ("* Sea-Bird SBE39 Data File:\n" + FILLER + "start sample number = 1\n"
           "10.0, 100.0, 05 Nov 2023, 01:30:00\n11.0, 0.0, 05 Nov 2023, 02:30:00\n")


@pytest.mark.parametrize(("path", "text", "temperatures"), [
    ("in/mini.csv", MINILOG, [5.0, 6.0]), ("in/bird.asc", SEABIRD, [10.0, 11.0])])
def test_readings_after_line_150(spark, path, text, temperatures):
    rows = spark.createDataFrame([(1, path, bytearray(text.encode()))], "file_id long, path string, content binary")
    rows = rows.selectExpr("*", "timestamp '2024-01-01' as received_at")
    props = rd.file_properties(fl.classify(fl.with_lines(fl.scan_logger_files(rows))))
    assert props.first()["hdr_idx"] == 152
    assert [r.temp for r in rd.readings(props).orderBy("line_no").collect()] == temperatures
