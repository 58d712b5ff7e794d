"""Receiver exports dropped as CSV files, against Python's CSV reader and the table load.

File contents other than those of the archive table are made up for the tests.
"""

from __future__ import annotations

import csv
import os
from collections import Counter

from table_checks import FILES, file_row, tables_dir

from tidewater.operators.store import Store
from tidewater.plans import receivers
from tidewater.sources.receiver_files import EXPORT_COLUMNS, receiver_file_rows
from tidewater.sources.tables import read_table

HEAD = ",".join(EXPORT_COLUMNS)


def test_quoted_cells_empty_lines_and_missing_cells(spark):
    rest = ",d,S1,2023-01-01,2023-02-01,Y,44.5,-63.1,POINT(1 2),cat"
    text = "\r\n".join([
        HEAD, f'hfx,"A, ""B""",2023-01-02,VR2-1,4.5{rest}', "", f'"","",NA,"NA",x{rest}', 'a"b,"open,',
        ' NA ,"", "q",,1e1' + rest, '"a""",",",""""', " "])
    other = ["otn_array" + HEAD[len("project"):], HEAD + ",more", HEAD.upper(), HEAD.replace("date", "time", 1), "", '"project"' + HEAD[7:]]
    files = [file_row(1, "x.csv", 1, text)] + [file_row(i + 2, f"{i}.csv", 1, f"{h}\np,s\n") for i, h in enumerate(other)]
    got = {(r.file_id, r.line_no): tuple(r)[3:] for r in receiver_file_rows(spark.createDataFrame(files, FILES)).collect()}
    tail = ("d", "S1", "2023-01-01", "2023-02-01", "Y", 44.5, -63.1, "POINT(1 2)", "cat")
    none = (None,) * 14
    assert got == {
        (1, 2): ("hfx", 'A, "B"', "2023-01-02", "VR2-1", 4.5, *tail), (1, 4): ("", "", None, None, None, *tail),
        (1, 5): ('a"b', '"open', "", *none[3:]), (1, 6): (" NA ", "", ' "q"', "", 10.0, *tail),
        (1, 7): ('a"', ",", '"', *none[3:]), (1, 8): (" ", *none[1:]),
        (2, 2): ("p", "s", *none[2:]), (7, 2): ("p", "s", *none[2:])}


def test_lines_match_a_csv_reader_and_staging_matches_the_table_load(spark, tmp_path):
    source = tables_dir("sf0.001")
    files = read_table(spark, source, "archive_files")
    want = Counter()
    for r in files.collect():
        try:
            text = bytes(r.content).decode()
        except UnicodeDecodeError:
            text = bytes(r.content).decode("latin-1")
        lines = text.replace("\r\n", "\n").split("\n")
        header = next(csv.reader(lines[:1]), [])
        if tuple(header[1:]) == EXPORT_COLUMNS[1:] and header[0] in ("project", "otn_array"):
            want.update((r.file_id, i, *next(csv.reader([x]))[:4]) for i, x in enumerate(lines[1:], 2) if x)
    rows = receivers.load_receiver_files(spark, source, f"{tmp_path}/store")
    got = Counter((r.file_id, r.line_no, *("NA" if x is None else x for x in tuple(r)[3:7])) for r in rows.collect())
    assert got == want and want

    os.symlink(f"{source}/store_meta.parquet", f"{tmp_path}/store_meta.parquet")
    first = files.groupBy("path").agg({"received_at": "min"}).join(files, "path").where("received_at = `min(received_at)`")
    rows.join(first.groupBy("path").agg({"file_id": "min"}).withColumnRenamed("min(file_id)", "file_id"), "file_id", "left_semi") \
        .drop("file_id").write.parquet(f"{tmp_path}/rx_export.parquet")
    staged = Store(spark, f"{tmp_path}/store").deployments(staged=True)
    assert staged.count() > 0
    assert sorted(map(str, staged.collect())) == sorted(map(str, receivers.ingest_receivers(spark, str(tmp_path)).collect()))
