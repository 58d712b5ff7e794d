"""Logger files dropped into a loading folder: decoding, format, header block.

A logger file is small (kilobytes to a few megabytes) and is kept whole in
one row.  Everything that is a property of the file, such as its format,
the line holding its column header, its separator, units or zone, is
computed on that row with higher-order array functions over its lines.
Only then are lines exploded, each carrying its file's properties, so that
parsing a folder needs no shuffle and no per-file join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import strip_ws, to_double

# Folders whose files are never loggers (plots and thumbnail caches).
SKIPPED_PATH_PARTS = ("ReceiverPlots", "Thumbs")

# Lines examined to decide a file's format, and to find its header block.
CLASSIFY_LINES = 80
HEADER_LINES = 50
# Leading lines kept apart from the full line array: a file's format and its
# header block are read from them.
HEAD_LINES = max(CLASSIFY_LINES, HEADER_LINES)

BLOCK_START = "<SCHEADER>"
BLOCK_END = "</SCHEADER>"

# Column-header pattern of a HOBO channel export.
HOBO_CHANNEL_HEADER = r"^#,Date-Time \((AST|ADT|AST/ADT)\),Ch: ?1.*Temperature"

# Header-block tags holding comma-separated lists, one entry per deployment.
LIST_TAGS = ("LAT", "LON", "STARTDATE", "ENDDATE", "DEPTH")
# Header-block scalar tags and their defaults when absent or blank.
SCALAR_TAGS = (
    ("USERID", "user_id", "UNK"),
    ("PROJECT", "project", None),
    ("LOCATION", "location", None),
    ("PORT", "port", None),
    ("NOTES", "notes", None),
    ("DEPTHUNITS", "depth_units", "meters"),
    ("TZ", "tz", "America/Halifax"),
)

def decode_text(content: Column) -> Column:
    """Bytes as text: UTF-8 when the bytes are valid UTF-8, else Latin-1."""
    as_utf8 = content.cast("string")
    return F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(F.decode(content, "ISO-8859-1"))


def split_lines(text: Column) -> Column:
    """The lines of a text; CRLF or LF ends a line, and nothing else is removed."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def considered(logger_files: DataFrame) -> DataFrame:
    """Dropped files a load considers: those outside plot and thumbnail folders."""
    keep = F.lit(True)
    for part in SKIPPED_PATH_PARTS:
        keep = keep & ~F.col("path").contains(part)
    return logger_files.where(keep)


def scan_logger_files(logger_files: DataFrame) -> DataFrame:
    """Dropped files a load considers, with their content decoded to text.

    Every arrival of a path is its own row.
    """
    return considered(logger_files).select(
        "file_id", "path", "received_at", decode_text(F.col("content")).alias("text"))


def first_index(lines: Column, predicate) -> Column:
    """1-based index of the first line satisfying ``predicate``, 0 if none."""
    return F.array_position(F.transform(lines, predicate), True)


def _block_bounds(head: Column):
    start = first_index(head, lambda l: l.contains(BLOCK_START))
    end = first_index(head, lambda l: l.contains(BLOCK_END))
    return start, end


def with_head(scanned: DataFrame) -> DataFrame:
    """Add ``head``, the file's first lines, from a split that stops after them."""
    return scanned.withColumn("head", F.slice(F.split(F.col("text"), "\r?\n", HEAD_LINES + 1), 1, HEAD_LINES))


def with_lines(scanned: DataFrame) -> DataFrame:
    """Add ``lines``, the array of the file's lines, and ``head``, its first lines."""
    return scanned.withColumn("lines", split_lines(F.col("text"))).withColumn("head", F.slice("lines", 1, HEAD_LINES))


def classify(lines_df: DataFrame) -> DataFrame:
    """Add ``format``, ``has_header``, ``block_start`` and ``block_end``.

    The first 80 lines are examined with the header block left out.  The
    format tests run in a fixed order and the last one that matches wins;
    with none matching a file is generic when its first remaining line names
    a date and a temperature column, else unknown.
    """
    head = F.slice(F.col("head"), 1, CLASSIFY_LINES)
    b_start, b_end = F.col("b_start"), F.col("b_end")
    has_header = (b_start > 0) & (b_end > 0)
    # Columns of their own: written out, the bounds would be looked for again at every line of every test.
    bounds = dict(zip(("b_start", "b_end"), _block_bounds(head)))
    rest = F.when(has_header, F.filter(head, lambda l, i: ((i + 1) < b_start) | ((i + 1) > b_end))) \
        .otherwise(head)
    bounded = lines_df.withColumns(bounds).withColumn("rest", rest)

    def any_line(pred):
        return F.exists("rest", pred)

    tests = (
        ("minilog", any_line(lambda l: l.contains("Minilog"))),
        ("cts", F.col("path").contains("CTS")),
        ("seabird", any_line(lambda l: l.contains("Sea-Bird"))),
        ("hobo_events", any_line(lambda l: l.contains("Water Detect,Host Connect,Button Down"))),
        ("hobo_channels", any_line(lambda l: l.rlike(HOBO_CHANNEL_HEADER))),
        ("staroddi", any_line(lambda l: l.contains("Date & Time,Temp(") & l.contains("Depth(m)"))),
    )
    first = F.get("rest", F.lit(0))
    fmt = F.when(first.contains("Date") & first.contains("Temp"), F.lit("generic")) \
        .otherwise(F.lit("unknown"))
    for name, test in tests:
        fmt = F.when(F.coalesce(test, F.lit(False)), F.lit(name)).otherwise(fmt)
    return bounded.select(
        *lines_df.columns, fmt.alias("format"), has_header.alias("has_header"),
        F.when(has_header, b_start).alias("block_start"),
        F.when(has_header, b_end).alias("block_end"))


def classify_files(scanned: DataFrame) -> DataFrame:
    """Format and header presence of every scanned file."""
    return classify(with_lines(scanned)).select("file_id", "path", "format", "has_header")


def _tag_value(block: Column, tag: str) -> Column:
    """Text between <TAG> and </TAG> on one line, trimmed; null if absent."""
    pattern = f"<{tag}>([^\\n]*?)</{tag}>"
    return F.when(block.rlike(pattern), strip_ws(F.regexp_extract(block, pattern, 1)))


def _split_list(value: Column) -> Column:
    return F.when(value.isNull(), F.array().cast("array<string>")).otherwise(
        F.transform(F.split(value, ","), lambda x: strip_ws(x)))


def header_manifest(classified: DataFrame) -> DataFrame:
    """Declared deployment lists and scalar defaults from each header block.

    Only the first 50 lines are searched for the block.  List tags split on
    commas (an absent tag gives an empty list); scalar tags are never split.
    """
    head = F.slice(F.col("head"), 1, HEADER_LINES)
    b_start, b_end = _block_bounds(head)
    found = (b_start > 0) & (b_end > 0)
    block = F.array_join(F.slice(head, b_start, b_end - b_start + 1), "\n")
    rows = classified.where(F.col("has_header")).select("file_id", "path", found.alias("found"),
                                                        F.when(found, block).alias("block"))
    blk = F.col("block")
    scalars = []
    for tag, name, default in SCALAR_TAGS:
        v = _tag_value(blk, tag)
        v = F.when(v != "", v)
        scalars.append((F.coalesce(v, F.lit(default)) if default else v).alias(name))
    lists = {tag: _split_list(_tag_value(blk, tag)) for tag in LIST_TAGS}
    return rows.select(
        "file_id", "path", *scalars,
        F.transform(lists["LAT"], lambda x: to_double(x)).alias("lat"),
        F.transform(lists["LON"], lambda x: to_double(x)).alias("lon"),
        lists["STARTDATE"].alias("start_text"),
        lists["ENDDATE"].alias("end_text"),
        lists["DEPTH"].alias("depth_text"),
    )


def validate_manifest(manifest: DataFrame) -> DataFrame:
    """Whether each header's lists line up, with the first reason if not."""
    lat_lon = F.size("lat") != F.size("lon")
    start_end = (F.size("start_text") != F.size("end_text")) & (F.size("end_text") > 0)
    reason = F.when(lat_lon, F.lit("lat_lon_length")).when(start_end, F.lit("start_end_length"))
    return manifest.select("file_id", reason.isNull().alias("valid"), reason.alias("reason"))
