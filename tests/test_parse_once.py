"""Texts are searched and parsed once for each line, whatever is asked of them."""

from pyspark.sql import functions as F

from tidewater.operators import readers as rd
from tidewater.sources import files as fl

# A plain file made up for the tests: quoted cells, blanks around them, Windows line ends, a line without a time.
PLAIN = '<SCHEADER>\r\n</SCHEADER>\r\n"Date","Time","Temp"\r\n" 2023-07-01 ","10:00:00"," 4.5"\r\nNA,NA,5\r\n2023-07-01,11:00:00,NA\n'


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def plain_file(spark):
    rows = spark.createDataFrame([(1, "made-up.csv", PLAIN)], "file_id long, path string, text string")
    return fl.classify(fl.with_lines(rows))


def test_header_block_is_looked_for_once(spark):
    classified = plain_file(spark)
    assert plan_of(classified).count("<SCHEADER>") <= 2
    assert classified.select("format", "block_start", "block_end").first() == ("generic", 1, 2)


def test_lines_are_parsed_once_when_written_before_filtering(spark):
    lines = rd.parsed_lines(rd.file_properties(plain_file(spark)), ["generic"])
    assert "Filter isnotnull(t_date" not in plan_of(lines) and "to_utc_timestamp" not in plan_of(lines).split("Generate")[1]
    got = rd.complete(lines).select("line_no", F.col("t_date").cast("string"), "temp").orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [(4, "2023-07-01 13:00:00", 4.5), (6, "2023-07-01 14:00:00", None)]
