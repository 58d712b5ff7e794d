"""Acoustic-receiver exports dropped as CSV files.

A file is one row until its first line has shown it to be an export; then each later line
becomes a row with the columns of the export table.  No step needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import to_double
from tidewater.sources.files import decode_text, split_lines

# Columns of an export in file order; the first may have the older name instead.
EXPORT_COLUMNS = ("project", "station_name", "date", "receiver", "data", "description", "rcv_serial_no",
                  "deploy_date", "recover_date", "recover_ind", "dep_lat", "dep_long", "the_geom", "catalognumber")
OLDER_FIRST_COLUMN = "otn_array"
NUMBERS = ("data", "dep_lat", "dep_long")

# One cell and the comma after it: in quotes, with doubled quotes inside, or plain.
CELL = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*),'


def csv_cells(line: Column) -> Column:
    """The cells of a CSV line; quotes around a cell go and doubled ones inside become one.

    A quote that does not open a whole cell is an ordinary character.
    """
    cells = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CELL), F.lit(1))
    return F.transform(cells, lambda c: F.when(
        (F.length(c) > 1) & c.startswith('"') & c.endswith('"'), F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c))


def receiver_file_rows(files: DataFrame) -> DataFrame:
    """The lines of all receiver exports among ``files``, with ``file_id``, path and line number.

    Other files give no rows.  Empty lines are left out but counted.  A cell ``NA`` and
    cells missing at the end of a line are null; text is kept as it stands; numbers are null
    if they cannot be read.
    """
    lines = files.select("file_id", F.col("path").alias("export_path"), split_lines(decode_text(F.col("content"))).alias("lines"))
    header = csv_cells(F.get("lines", F.lit(0)))
    known = [F.array(*map(F.lit, (first, *EXPORT_COLUMNS[1:]))) for first in (EXPORT_COLUMNS[0], OLDER_FIRST_COLUMN)]
    rows = lines.where((header == known[0]) | (header == known[1])).select(
        "file_id", "export_path", F.posexplode("lines").alias("at", "line")).where("at > 0 AND line <> ''")
    rows = rows.select("file_id", "export_path", (F.col("at") + 1).cast("long").alias("line_no"), csv_cells(F.col("line")).alias("cells"))

    def cell(i: int, name: str) -> Column:
        text = F.nullif(F.get("cells", F.lit(i)), F.lit("NA"))
        return (to_double(text) if name in NUMBERS else text).alias(name)
    return rows.select("file_id", "export_path", "line_no", *[cell(i, name) for i, name in enumerate(EXPORT_COLUMNS)])
