"""Reference SQL (DuckDB dialect) for the worksheet and review jobs.

``WORKSHEET`` turns the worksheet into typed, numbered deployments; the
constants end it with the SELECT of one job each.
"""

from __future__ import annotations

_WS = "chr(32) || chr(9) || chr(13) || chr(10)"


def _text(col: str) -> str:
    t = f"trim({col}, {_WS})"
    return f"CASE WHEN {t} = '' OR {t} = 'NA' THEN NULL ELSE {t} END"


def _num(col: str) -> str:
    t = _text(col)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) END")


def _date(col: str) -> str:
    return f"try_strptime({_text(col)}, '%d/%m/%Y')"


WORKSHEET = f"""
WITH numbered AS (
  SELECT *, {_text('project_id')} AS pid_t,
    row_number() OVER (PARTITION BY {_text('project_id')} ORDER BY row_no) AS n
  FROM deploy_sheet
), sheet AS (
  SELECT pid_t || '-' || CAST(n AS VARCHAR) AS m_uid, pid_t AS pid,
    {_text('location')} AS location, {_text('project')} AS project,
    {_text('recorder_type')} AS recorder_type, {_text('recorder_id')} AS recorder_id,
    {_date('start_date')} AS start_date, {_date('end_date')} AS end_date,
    {_text('recording_rate')} AS recording_rate, {_text('port')} AS port,
    {_text('file_name')} AS file_name, {_num('lat_dd')} AS lat, {_num('lon_dd')} AS lon,
    {_num('observed_depth')} AS observed_depth, {_text('units_for_temp')} AS units_for_temp,
    {_text('qaqc')} AS qaqc, {_text('notes')} AS notes,
    {_date('haul_date_start')} AS haul_date_start, {_date('haul_date_end')} AS haul_date_end
  FROM numbered
  WHERE NOT coalesce(contains({_text('notes')}, 'no FSRS'), false)
    AND NOT coalesce(contains(pid_t, 'was'), false)
), arrivals AS (
  SELECT path, arg_min(file_id, (received_at, file_id)) AS file_id FROM logger_files GROUP BY path
), named AS (
  SELECT s.m_uid, a.file_id, a.path, 'named' AS match_kind
  FROM sheet s JOIN arrivals a ON a.path = s.file_name
), searched AS (
  SELECT s.m_uid, arg_min(a.file_id, (NOT ends_with(a.path, '.csv'), a.path)) AS file_id,
    arg_min(a.path, (NOT ends_with(a.path, '.csv'), a.path)) AS path, 'search' AS match_kind
  FROM sheet s JOIN arrivals a ON contains(a.path, s.pid)
  WHERE s.m_uid NOT IN (SELECT m_uid FROM named)
  GROUP BY s.m_uid
), matches AS (
  SELECT * FROM named UNION ALL SELECT * FROM searched
  UNION ALL
  SELECT m_uid, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), 'missing' FROM sheet
  WHERE m_uid NOT IN (SELECT m_uid FROM named UNION ALL SELECT m_uid FROM searched)
), reviews AS (
  SELECT uid, arg_max(review_id, (reviewed_at, review_id)) AS review_id,
    arg_max(least(start_time, end_time), (reviewed_at, review_id)) AS start_time,
    arg_max(greatest(start_time, end_time), (reviewed_at, review_id)) AS end_time
  FROM review_windows
  WHERE end_time IS NOT NULL AND uid IN (SELECT m_uid FROM sheet)
  GROUP BY uid
)
"""

READ_WORKSHEET_MANIFEST_SQL = WORKSHEET + "SELECT * FROM sheet"

MATCH_RAW_FILES_SQL = WORKSHEET + "SELECT * FROM matches"

RESOLVE_REVIEW_WINDOWS_SQL = WORKSHEET + "SELECT * FROM reviews"
