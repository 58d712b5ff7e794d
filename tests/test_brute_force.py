"""File classification and header blocks against a plain-Python reading of the
same files, over the whole logger_files table of two scales."""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from tidewater.plans import loggers

from table_checks import tables_dir

SCALES = ["sf0.01", "odd"]


def _files(folder):
    t = pq.read_table(f"{folder}/logger_files.parquet", columns=["file_id", "path", "content"])
    for fid, path, content in zip(*(t.column(c).to_pylist() for c in ("file_id", "path", "content"))):
        if "ReceiverPlots" in path or "Thumbs" in path:
            continue
        try:
            text = content.decode("utf-8")
        except UnicodeDecodeError:
            text = content.decode("latin-1")
        yield fid, path, re.split(r"\r?\n", text)


def _block(head):
    s = next((i for i, l in enumerate(head) if "<SCHEADER>" in l), None)
    e = next((i for i, l in enumerate(head) if "</SCHEADER>" in l), None)
    return (s, e) if s is not None and e is not None else None


def classify(path, lines):
    head = lines[:80]
    b = _block(head)
    rest = [l for i, l in enumerate(head) if not (b and b[0] <= i <= b[1])]
    fmt = "generic" if rest and "Date" in rest[0] and "Temp" in rest[0] else "unknown"
    tests = [
        ("minilog", any("Minilog" in l for l in rest)),
        ("cts", "CTS" in path),
        ("seabird", any("Sea-Bird" in l for l in rest)),
        ("hobo_events", any("Water Detect,Host Connect,Button Down" in l for l in rest)),
        ("hobo_channels", any(re.match(r"#,Date-Time \((AST|ADT|AST/ADT)\),Ch: ?1.*Temperature", l)
                              for l in rest)),
        ("staroddi", any("Date & Time,Temp(" in l and "Depth(m)" in l for l in rest)),
    ]
    for name, hit in tests:
        if hit:
            fmt = name
    return fmt, b is not None


@pytest.mark.parametrize("scale", SCALES)
def test_classify_files_matches_python(spark, scale):
    folder = tables_dir(scale)
    want = {fid: classify(path, lines) for fid, path, lines in _files(folder)}
    got = {r.file_id: (r.format, r.has_header) for r in loggers.classify_files(spark, folder).collect()}
    assert got == want


def _tag(block, tag):
    m = re.search(rf"<{tag}>([^\n]*?)</{tag}>", block)
    return None if m is None else m.group(1).strip(" \t\r\n")


def _num(x):
    x = x.strip(" \t\r\n")
    return float(x) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", x) else None


@pytest.mark.parametrize("scale", SCALES)
def test_header_manifest_matches_python(spark, scale):
    folder = tables_dir(scale)
    want = {}
    for fid, path, lines in _files(folder):
        head = lines[:50]
        b = _block(head)
        if not classify(path, lines)[1]:
            continue
        block = "\n".join(head[b[0]:b[1] + 1]) if b else ""

        def lst(tag):
            v = _tag(block, tag)
            return [] if v is None else [x.strip(" \t\r\n") for x in v.split(",")]

        def scalar(tag, default=None):
            v = _tag(block, tag)
            return v if v else default
        want[fid] = (scalar("USERID", "UNK"), scalar("PROJECT"), scalar("TZ", "America/Halifax"),
                     scalar("DEPTHUNITS", "meters"), [_num(x) for x in lst("LAT")],
                     [_num(x) for x in lst("LON")], lst("STARTDATE"), lst("ENDDATE"), lst("DEPTH"))
    got = {r.file_id: (r.user_id, r.project, r.tz, r.depth_units, r.lat, r.lon, r.start_text,
                       r.end_text, r.depth_text)
           for r in loggers.read_header_manifest(spark, folder).collect()}
    assert got == want


# A plain-Python reading of every logger format, line by line.

HALIFAX = ZoneInfo("America/Halifax")


def _cell(cells, i):
    if i is None or i >= len(cells):
        return None
    v = cells[i].replace('"', "").strip(" \t\r\n")
    return None if v in ("", "NA") else v


def _to_utc(local, zone):
    if local is None:
        return None
    if zone == "UTC":
        return local
    return local.replace(tzinfo=HALIFAX).astimezone(dt.timezone.utc).replace(tzinfo=None)


def _parse(text, pattern):
    if text is None:
        return None
    try:
        return dt.datetime.strptime(text, pattern)
    except ValueError:
        return None


def read_python(fmt, path, lines, block_end):
    def first(pred):
        return next((i for i, l in enumerate(lines[:100]) if pred(l)), None)
    hdr = {"minilog": first(lambda l: "Date(" in l),
           "seabird": first(lambda l: l.startswith("start sample number")),
           "hobo_events": first(lambda l: "Water Detect" in l),
           "hobo_channels": first(lambda l: l.startswith("#,Date-Time")),
           "staroddi": first(lambda l: "Date & Time" in l),
           "cts": 0, "generic": (block_end + 1) if block_end is not None else 0}[fmt]
    if hdr is None:
        return []
    head = lines[hdr]
    sep = "," if fmt == "seabird" or "," in head else "\t"
    names = [c.replace('"', "").strip(" \t\r\n").lower() for c in head.split(sep)]
    fahr = ("°F" in head or "?F" in head or "*F" in head) if fmt not in ("seabird", "cts") else \
        (fmt == "seabird" and any("deg F" in l for l in lines[:hdr + 1]))
    pre = "\n".join(lines[:hdr + 1])
    out = []
    gen_order = None
    if fmt == "generic":
        di = next((i for i, n in enumerate(names) if "date" in n), None)
        for l in lines[hdr + 1:]:
            d = _cell(l.split(sep), di)
            if d is not None:
                gen_order = "ymd" if "-" in d else ("dmy" if "/" in d else None)
                break
    for n, line in enumerate(lines[hdr + 1:], start=hdr + 2):
        c = line.split(sep)
        temp = None
        if fmt == "minilog":
            m = re.search(r"\(UTC([+-]\d+(?:\.\d+)?)\)", pre)
            local = _parse(f"{_cell(c, 0)} {_cell(c, 1)}", "%Y-%m-%d %H:%M:%S")
            t = None if local is None else local - dt.timedelta(hours=float(m.group(1)) if m else 0)
            temp = _cell(c, 2)
        elif fmt == "seabird":
            zone = "UTC" if any(l.startswith("start time") and "UTC" in l for l in lines[:hdr + 1]) else "H"
            t = _to_utc(_parse(f"{_cell(c, 2)} {_cell(c, 3)}", "%d %b %Y %H:%M:%S"), zone)
            temp = _cell(c, 0)
        elif fmt == "hobo_events":
            g = re.search(r"GMT\s*([+-])(\d{1,2}):?(\d{2})", head)
            off = 0 if g is None else (-1 if g.group(1) == "-" else 1) * (int(g.group(2)) * 60 + int(g.group(3)))
            local = _parse(_cell(c, 0), "%Y-%m-%d %H:%M:%S")
            t = None if local is None else local - dt.timedelta(minutes=off)
            temp = _cell(c, 1)
        elif fmt == "hobo_channels":
            t = _to_utc(_parse(_cell(c, 1), "%m/%d/%Y %H:%M:%S"), "H")
            temp = _cell(c, 2)
        elif fmt == "staroddi":
            t = _to_utc(_parse(_cell(c, 0), "%m/%d/%Y %H:%M"), "H")
            temp = _cell(c, 1)
        elif fmt == "cts":
            ix = {k: names.index(k) if k in names else None for k in ("date", "time", "temperature")}
            t = _parse(f"{_cell(c, ix['date'])} {_cell(c, ix['time'])}", "%Y-%m-%d %H:%M:%S")
            temp = _cell(c, ix["temperature"])
        else:
            ix = [next((i for i, nm in enumerate(names) if k in nm), None) for k in ("date", "time", "temp")]
            d, tm = _cell(c, ix[0]), _cell(c, ix[1] if ix[1] != ix[0] else None)
            text = d if tm is None else f"{d} {tm}"
            pats = {"ymd": ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"],
                    "dmy": ["%d/%m/%Y %H:%M:%S", "%d/%m/%Y %H:%M", "%d/%m/%Y"]}.get(gen_order, [])
            t = next((x for x in (_parse(text, p) for p in pats) if x is not None), None)
            t = _to_utc(t, "H")
            temp = _cell(c, ix[2])
        v = _num(temp) if temp is not None else None
        if v is not None and fahr:
            v = (v - 32) * 5 / 9
        if t is None:
            continue
        if fmt in ("hobo_events", "hobo_channels", "staroddi") and v is None:
            continue
        out.append((n, t, None if v is None else round(v, 6)))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_union_readings_matches_python(spark, scale):
    folder = tables_dir(scale)
    want = set()
    for fid, path, lines in _files(folder):
        fmt, has_header = classify(path, lines)
        if fmt == "unknown":
            continue
        b = _block(lines[:80]) if has_header else None
        for n, t, v in read_python(fmt, path, lines, b[1] if b else None):
            want.add((fid, n, t, v))
    got = {(r.file_id, r.line_no, r.t_date, None if r.temp is None else round(r.temp, 6))
           for r in loggers.union_readings(spark, folder).collect()}
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_allocate_project_ids_matches_python(spark, scale):
    folder = tables_dir(scale)
    meta = pq.read_table(f"{folder}/logger_files.parquet", columns=["file_id", "path", "received_at"])
    arrived = dict(zip(meta.column("file_id").to_pylist(), meta.column("received_at").to_pylist()))
    store = pq.read_table(f"{folder}/store_meta.parquet", columns=["file_s", "pid"])
    stored_paths = set(store.column("file_s").to_pylist())
    stored_pids = [p for p in store.column("pid").to_pylist() if p is not None]
    first = {}
    for fid, path, lines in _files(folder):
        if path in stored_paths:
            continue
        key = (arrived[fid], fid)
        if path not in first or key < first[path][0]:
            first[path] = (key, fid, lines)
    by_user = {}
    for path, (_, fid, lines) in first.items():
        head = lines[:50]
        b = _block(head)
        if b is None:
            continue
        block = "\n".join(head[b[0]:b[1] + 1])

        def count(tag):
            v = _tag(block, tag)
            return 0 if v is None else len(v.split(","))
        if count("LAT") != count("LON") or (count("ENDDATE") and count("STARTDATE") != count("ENDDATE")):
            continue
        user = _tag(block, "USERID") or "UNK"
        by_user.setdefault(user, []).append((path, fid))
    want = {}
    for user, files in by_user.items():
        nums = [int(m.group(1)) for p in stored_pids if (m := re.fullmatch(re.escape(user) + r"(\d+)", p))]
        base = max(nums, default=0)
        for i, (_, fid) in enumerate(sorted(files), 1):
            want[fid] = f"{user}{base + i:03d}"
    got = {r.file_id: r.pid for r in loggers.allocate_project_ids(spark, folder).collect()}
    assert got == want
