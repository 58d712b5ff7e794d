"""Reference SQL (DuckDB dialect) for the receiver-export jobs.

Every statement reads the raw tables registered as views under their own
names and states, in plain SQL, what the matching Spark job returns.  The
tests run them side by side.  ``RECEIVER_CHAIN`` is the common prefix of CTEs;
each constant ends it with the SELECT of one job.
"""

from __future__ import annotations

_WS = "chr(32) || chr(9) || chr(13) || chr(10)"


def _formats(order: str) -> tuple[str, str]:
    """(date-only format, list of date-time formats) of a field order."""
    d = {"dmy": "%d/%m/%Y", "mdy": "%m/%d/%Y", "ymd": "%Y-%m-%d"}[order]
    times = ", ".join(f"'{d}{t}'" for t in (" %H:%M:%S", "T%H:%M:%S", " %H:%M", "T%H:%M"))
    return f"'{d}'", f"[{times}]"


def _parse(col: str, order_col: str, date_only_hours: int) -> str:
    v = f"trim({col}, {_WS})"
    cases = []
    for order in ("dmy", "mdy", "ymd"):
        date_only, with_time = _formats(order)
        day = f"try_strptime({v}, {date_only})"
        if date_only_hours:
            day = f"{day} + INTERVAL {date_only_hours} HOUR"
        cases.append(f"WHEN '{order}' THEN coalesce({day}, try_strptime({v}, {with_time}))")
    return f"CASE {order_col} {' '.join(cases)} END"


def _count(order: str) -> str:
    date_only, with_time = _formats(order)
    v = "value"
    return (f"count(*) FILTER (WHERE coalesce(try_strptime({v}, {date_only}), "
            f"try_strptime({v}, {with_time})) IS NOT NULL) AS {order}")


TEMPERATURE_CHANNELS_SQL = ("'Temperature', 'Average temperature', 'ambient_mean_deg_c', "
                            "'ambient_deg_c', 'internal_deg_c'")

_KEY_MATCH = ("{a}.export_path = {b}.export_path "
              "AND {a}.station_name IS NOT DISTINCT FROM {b}.station_name "
              "AND {a}.effective_deploy_time IS NOT DISTINCT FROM {b}.effective_deploy_time")

RECEIVER_CHAIN = f"""
WITH v AS (
  SELECT export_path, 'date' AS column_name, trim(date, {_WS}) AS value FROM rx_export
  UNION ALL SELECT export_path, 'deploy_date', trim(deploy_date, {_WS}) FROM rx_export
  UNION ALL SELECT export_path, 'recover_date', trim(recover_date, {_WS}) FROM rx_export
), vc AS (
  SELECT export_path, column_name, {_count('dmy')}, {_count('mdy')}, {_count('ymd')}
  FROM v GROUP BY export_path, column_name
), vg AS (SELECT *, greatest(dmy, mdy, ymd) AS best FROM vc
), votes AS (
  SELECT export_path, column_name,
    CASE WHEN best = 0 THEN NULL WHEN dmy = best THEN 'dmy' WHEN mdy = best THEN 'mdy' ELSE 'ymd' END AS date_order,
    CAST(best AS BIGINT) AS matches,
    best > 0 AND (CAST(dmy = best AS INTEGER) + CAST(mdy = best AS INTEGER)
                  + CAST(ymd = best AS INTEGER)) > 1 AS tied
  FROM vg
), orders AS (
  SELECT export_path,
    max(CASE WHEN column_name = 'date' THEN date_order END) AS d_o,
    max(CASE WHEN column_name = 'deploy_date' THEN date_order END) AS dd_o,
    max(CASE WHEN column_name = 'recover_date' THEN date_order END) AS rd_o
  FROM votes GROUP BY export_path
), parsed AS (
  SELECT r.*,
    {_parse('r.date', 'o.d_o', 12)} AS reading_time,
    {_parse('r.deploy_date', 'o.dd_o', 0)} AS deploy_time,
    {_parse('r.recover_date', 'o.rd_o', 0)} AS recover_time
  FROM rx_export r LEFT JOIN orders o ON r.export_path = o.export_path
), stats AS (
  SELECT export_path, station_name, count(DISTINCT deploy_time) AS n_deploy_dates,
         min(deploy_time) AS min_deploy
  FROM parsed GROUP BY export_path, station_name
), collapsed AS (
  SELECT p.*, s.n_deploy_dates, s.n_deploy_dates > 50 AS collapsed,
    CASE WHEN s.n_deploy_dates > 50 THEN s.min_deploy ELSE p.deploy_time END AS effective_deploy_time
  FROM parsed p JOIN stats s
    ON p.export_path = s.export_path AND p.station_name IS NOT DISTINCT FROM s.station_name
), temps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY export_path, station_name, effective_deploy_time, reading_time, receiver
      ORDER BY line_no) AS rn
    FROM collapsed
    WHERE description IN ({TEMPERATURE_CHANNELS_SQL}) AND reading_time IS NOT NULL)
  WHERE rn = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY export_path, station_name, effective_deploy_time
                               ORDER BY reading_time, line_no) AS k
  FROM temps
), deps AS (
  SELECT export_path, station_name, effective_deploy_time,
    first(project ORDER BY reading_time, line_no) AS project,
    first(receiver ORDER BY reading_time, line_no) AS receiver,
    first(rcv_serial_no ORDER BY reading_time, line_no) AS rcv_serial_no,
    first(dep_lat ORDER BY reading_time, line_no) AS dep_lat,
    first(dep_long ORDER BY reading_time, line_no) AS dep_long,
    first(catalognumber ORDER BY reading_time, line_no) AS catalognumber,
    coalesce(effective_deploy_time, min(reading_time)) AS start_time,
    CASE WHEN count(*) FILTER (WHERE recover_time IS NULL) > 0 THEN max(reading_time)
         ELSE max(recover_time) END AS end_time,
    CAST(epoch(max(reading_time) FILTER (WHERE k = 2))
         - epoch(max(reading_time) FILTER (WHERE k = 1)) AS BIGINT) AS gap_s,
    count(*) AS n_readings
  FROM ranked GROUP BY export_path, station_name, effective_deploy_time
), deployments AS (
  SELECT * EXCLUDE (gap_s),
    CASE WHEN gap_s IS NOT NULL THEN printf('%02d:%02d:%02d', gap_s // 3600, (gap_s % 3600) // 60, gap_s % 60) END
      AS recording_rate
  FROM deps
), win AS (
  SELECT export_path, station_name, effective_deploy_time, start_time,
    start_time + INTERVAL 1 DAY AS window_start, end_time - INTERVAL 1 DAY AS window_end
  FROM deployments WHERE end_time - INTERVAL 1 DAY > start_time + INTERVAL 1 DAY
), inwin AS (
  SELECT w.export_path, w.station_name, w.effective_deploy_time, count(*) AS n_in_window
  FROM win w JOIN temps t ON {_KEY_MATCH.format(a='t', b='w')}
  WHERE t.reading_time BETWEEN w.window_start AND w.window_end
  GROUP BY w.export_path, w.station_name, w.effective_deploy_time
), stored AS (
  SELECT regexp_replace(m_uid, '-[0-9]+$', '') AS station_name, count(*) AS n_stored
  FROM store_meta GROUP BY 1
), windows AS (
  SELECT w.station_name || '-' || CAST(coalesce(s.n_stored, 0) + row_number() OVER (
      PARTITION BY w.station_name
      ORDER BY w.start_time, w.export_path, w.effective_deploy_time NULLS LAST) AS VARCHAR) AS m_uid,
    w.export_path, w.station_name, w.effective_deploy_time, w.window_start, w.window_end,
    CAST(i.n_in_window AS BIGINT) AS n_in_window
  FROM win w JOIN inwin i ON {_KEY_MATCH.format(a='w', b='i')}
  LEFT JOIN stored s ON s.station_name = w.station_name
), readings AS (
  SELECT w.m_uid AS t_uid, t.reading_time AS t_date, t.dep_lat AS lat_dd, t.dep_long AS lon_dd,
    t.data AS temp, CAST(NULL AS DOUBLE) AS depth_m, CAST(NULL AS INTEGER) AS inwater
  FROM temps t JOIN windows w ON {_KEY_MATCH.format(a='t', b='w')}
  WHERE t.reading_time BETWEEN w.window_start AND w.window_end
)
"""

VOTE_DATETIME_FORMAT_SQL = RECEIVER_CHAIN + "SELECT * FROM votes"

PARSE_RECEIVER_DATES_SQL = RECEIVER_CHAIN + (
    "SELECT export_path, line_no, reading_time, deploy_time, recover_time FROM parsed")

COLLAPSE_DEPLOY_DATES_SQL = RECEIVER_CHAIN + (
    "SELECT export_path, line_no, station_name, CAST(n_deploy_dates AS BIGINT) AS n_deploy_dates, "
    "collapsed, effective_deploy_time FROM collapsed")

ORDER_SERIES_SQL = RECEIVER_CHAIN + """
SELECT export_path, station_name,
  row_number() OVER (PARTITION BY export_path, station_name ORDER BY reading_time, line_no) AS seq,
  line_no, reading_time
FROM parsed WHERE reading_time IS NOT NULL"""

RECEIVER_TEMPERATURE_READINGS_SQL = RECEIVER_CHAIN + (
    "SELECT export_path, line_no, station_name, receiver, effective_deploy_time, reading_time, "
    "recover_time, description, data AS temp FROM temps")

RECEIVER_DEPLOYMENTS_SQL = RECEIVER_CHAIN + (
    "SELECT export_path, station_name, effective_deploy_time, project, receiver, rcv_serial_no, "
    "dep_lat, dep_long, catalognumber, start_time, end_time, recording_rate, "
    "CAST(n_readings AS BIGINT) AS n_readings FROM deployments")

BUFFER_WINDOWS_SQL = RECEIVER_CHAIN + "SELECT * FROM windows"

RECEIVER_READINGS_SQL = RECEIVER_CHAIN + "SELECT * FROM readings"

WEEKLY_POSITION_MEAN_SQL = RECEIVER_CHAIN + """
SELECT lat_dd, lon_dd,
  regexp_replace(CAST(lat_dd AS VARCHAR), '\\.0$', '') || ',' || regexp_replace(CAST(lon_dd AS VARCHAR), '\\.0$', '') AS pos,
  date_trunc('week', t_date) AS week_start, avg(temp) AS mean_temp, count(*) AS n_readings
FROM readings WHERE temp IS NOT NULL
GROUP BY lat_dd, lon_dd, date_trunc('week', t_date)"""

_CLASSES = RECEIVER_CHAIN + """
, weekly AS (
  SELECT lat_dd, lon_dd, date_trunc('week', t_date) AS week_start, avg(temp) AS mean_temp
  FROM readings WHERE temp IS NOT NULL GROUP BY lat_dd, lon_dd, date_trunc('week', t_date)
), b AS (SELECT floor(min(mean_temp)) AS lo, ceil(max(mean_temp)) AS hi FROM weekly
), classes AS (
  SELECT lat_dd, lon_dd, week_start, mean_temp,
    CAST(CASE WHEN hi = lo THEN 1 ELSE greatest(1, ceil((mean_temp - lo) * 99 / (hi - lo))) END AS INTEGER)
      AS temp_class
  FROM weekly, b
)
"""

TEMPERATURE_CLASSES_SQL = _CLASSES + "SELECT * FROM classes"


_HAVERSINE = ("CASE WHEN p.lat IS NOT NULL AND p.lon IS NOT NULL THEN "
              "2 * 6378137.0 * asin(least(1.0, sqrt(pow(sin(radians(s.lat - p.lat) / 2), 2) "
              "+ cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.lon) / 2), 2)))) END")

_SERIES = """
, positions AS (
  SELECT w.m_uid AS t_uid, d.dep_lat AS lat, d.dep_long AS lon
  FROM windows w JOIN deployments d ON """ + _KEY_MATCH.format(a="w", b="d") + """
), extents AS (
  SELECT t_uid, year(min(t_date)) AS first_year, year(max(t_date)) AS last_year
  FROM readings GROUP BY t_uid
), eligible AS (
  SELECT e.t_uid, s.station_id, s.lat, s.lon
  FROM extents e JOIN wx_stations s
    ON s.hly_first_year IS NOT NULL AND s.hly_first_year < e.first_year
   AND s.hly_last_year IS NOT NULL AND s.hly_last_year >= e.last_year
)
"""

ELIGIBLE_STATIONS_SQL = RECEIVER_CHAIN + _SERIES + "SELECT t_uid, station_id FROM eligible"

NEAREST_STATION_SQL = RECEIVER_CHAIN + _SERIES + f"""
, dist AS (
  SELECT s.t_uid, s.station_id, {_HAVERSINE} AS distance_m
  FROM eligible s JOIN positions p ON p.t_uid = s.t_uid
)
SELECT t_uid, arg_min(station_id, (distance_m, station_id)) AS station_id, min(distance_m) AS distance_m
FROM dist WHERE distance_m IS NOT NULL GROUP BY t_uid"""

STEP_CHANGE_SQL = RECEIVER_CHAIN + """
, r AS (
  SELECT t.export_path, t.line_no, w.m_uid AS t_uid, t.reading_time AS t_date, t.data AS temp
  FROM temps t JOIN windows w ON """ + _KEY_MATCH.format(a="t", b="w") + """
  WHERE t.reading_time BETWEEN w.window_start AND w.window_end
)
SELECT export_path, line_no, t_uid, t_date,
  CASE WHEN row_number() OVER o = 1 THEN 0.0 ELSE abs(temp - lag(temp) OVER o) END AS step
FROM r WINDOW o AS (PARTITION BY t_uid ORDER BY t_date, export_path, line_no)"""


_LABEL_RULES = (  # (test, location, project label), applied in order; the last match wins
    ("contains(d.station_name, 'CBS')", "Cabot Strait", "OTN Cabot Strait"),
    ("contains(d.station_name, 'HFX')", "South of Halifax", "OTN Halifax"),
    ("contains(d.project, 'hfx')", "South of Halifax", "OTN Halifax"),
    ("contains(d.project, 'cbs')", "Cabot Strait", "OTN Cabot Strait"),
    ("contains(lower(d.project), 'sabmpa')", "SABMPA", "SABMPA"),
    ("contains(d.catalognumber, 'V2LSCF')", "SABMPA", "V2LSCF"),
)


def _label(pick: int) -> str:
    whens = " ".join(f"WHEN coalesce({test}, false) THEN '{rule[pick]}'"
                     for test, *rule in reversed(_LABEL_RULES))
    return f"CASE {whens} END"


_STAGED = RECEIVER_CHAIN + f"""
, staged AS (
  SELECT w.m_uid, w.station_name AS pid, {_label(1)} AS project, {_label(0)} AS location,
    CASE WHEN strpos(d.receiver, '-') > 0 THEN substr(d.receiver, 1, strpos(d.receiver, '-') - 1)
         ELSE d.receiver END AS recorder_type,
    d.rcv_serial_no AS recorder_id, d.start_time AS start_date, d.end_time AS end_date,
    d.recording_rate, CAST(NULL AS VARCHAR) AS port, w.export_path AS file_s,
    d.dep_lat AS m_lat_dd, d.dep_long AS m_lon_dd, CAST(NULL AS DOUBLE) AS observed_depth_meters,
    'Celsius' AS units_for_temp, 'Temp_Only One_Day_Buffer_Exclusion' AS qaqc,
    CAST(NULL AS VARCHAR) AS notes, w.window_start AS haul_date_start, w.window_end AS haul_date_end
  FROM windows w JOIN deployments d ON """ + _KEY_MATCH.format(a="w", b="d") + """
  WHERE w.m_uid IS NOT NULL AND w.m_uid NOT IN (SELECT m_uid FROM store_meta)
)
"""

INGEST_RECEIVERS_SQL = _STAGED + "SELECT * FROM staged"

PROMOTE_STAGING_SQL = _STAGED + """
SELECT m_uid, pid, project, location, recorder_type, recorder_id, start_date, end_date,
  recording_rate, port, file_s, m_lat_dd, m_lon_dd, observed_depth_meters, units_for_temp, qaqc,
  notes, haul_date_start, haul_date_end
FROM store_meta
UNION ALL SELECT * FROM staged"""

MERGED_VIEW_SQL = _STAGED + """
SELECT r.t_uid, r.t_date, r.lat_dd, r.lon_dd, r.temp, s.project, s.location, s.recorder_type,
  s.recorder_id, s.haul_date_start, s.haul_date_end
FROM readings r JOIN staged s ON r.t_uid = s.m_uid"""

WEEKLY_MAP_LAYERS_SQL = _CLASSES + """
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY lat_dd, lon_dd) AS INTEGER)
    AS point_no, lat_dd, lon_dd, mean_temp, temp_class
FROM classes WHERE lon_dd BETWEEN -70 AND -55 AND lat_dd BETWEEN 41.5 AND 49"""


_FEATURES = RECEIVER_CHAIN + _SERIES + f"""
, nearest AS (
  SELECT s.t_uid, arg_min(s.station_id, ({_HAVERSINE}, s.station_id)) AS station_id
  FROM eligible s JOIN positions p ON p.t_uid = s.t_uid
  WHERE {_HAVERSINE} IS NOT NULL GROUP BY s.t_uid
), r AS (
  SELECT t.export_path, t.line_no, w.m_uid AS t_uid, t.reading_time AS t_date, t.data AS temp
  FROM temps t JOIN windows w ON """ + _KEY_MATCH.format(a="t", b="w") + """
  WHERE t.reading_time BETWEEN w.window_start AND w.window_end
), hourly AS (
  SELECT station_id, obs_time, min(air_temp) AS air_temp FROM wx_hourly GROUP BY station_id, obs_time
), span AS (SELECT t_uid, min(t_date) AS first_t, max(t_date) AS last_t FROM r GROUP BY t_uid
), months AS (SELECT DISTINCT t_uid, date_trunc('month', t_date) AS m FROM r
), cands AS (
  SELECT n.t_uid, h.obs_time + INTERVAL 1 MINUTE AS air_time, h.air_temp
  FROM nearest n JOIN months mo ON mo.t_uid = n.t_uid
  JOIN hourly h ON h.station_id = n.station_id AND date_trunc('month', h.obs_time) = mo.m
  JOIN span sp ON sp.t_uid = n.t_uid
  WHERE h.obs_time + INTERVAL 1 MINUTE BETWEEN sp.first_t AND sp.last_t
), picked AS (
  SELECT r.export_path, r.line_no, r.t_uid, r.t_date, r.temp,
    arg_min({'t': c.air_time, 'v': c.air_temp},
            (abs(epoch_us(c.air_time) - epoch_us(r.t_date)), c.air_time)) AS best
  FROM r LEFT JOIN cands c ON c.t_uid = r.t_uid
  GROUP BY r.export_path, r.line_no, r.t_uid, r.t_date, r.temp
), matched AS (
  SELECT export_path, line_no, t_uid, t_date, temp, best.t AS air_time, best.v AS air_temp FROM picked
), means AS (
  SELECT t_uid, temp,
    CASE WHEN count(*) FILTER (WHERE air_temp IS NULL) = 0 THEN avg(air_temp) END AS mean_air
  FROM matched WHERE temp IS NOT NULL GROUP BY t_uid, temp
), feats AS (
  SELECT m.*, m.temp - ms.mean_air AS anomaly, m.temp - m.air_temp AS difference,
    CASE WHEN row_number() OVER o = 1 THEN 0.0 ELSE abs(m.temp - lag(m.temp) OVER o) END AS step
  FROM matched m LEFT JOIN means ms ON ms.t_uid = m.t_uid AND ms.temp = m.temp
  WINDOW o AS (PARTITION BY m.t_uid ORDER BY m.t_date, m.export_path, m.line_no)
)
"""


def _above(col: str, limit: float) -> str:
    return f"coalesce({col} > {limit} AND NOT isnan({col}), false)"


NEAREST_AIR_TEMP_SQL = _FEATURES + (
    "SELECT export_path, line_no, t_uid, t_date, air_time, air_temp FROM matched")

AIR_WATER_ANOMALY_SQL = _FEATURES + (
    "SELECT export_path, line_no, t_uid, anomaly, difference FROM feats")

SCORE_OUT_OF_WATER_SQL = _FEATURES + f"""
SELECT export_path, line_no, t_uid,
  CAST(0.1 AS DOUBLE) + CASE WHEN {_above('temp', 18)} THEN 1 ELSE 0 END + CASE WHEN {_above('temp', 20)} THEN 2 ELSE 0 END
      + CASE WHEN {_above('temp', 22)} THEN 3 ELSE 0 END + CASE WHEN {_above('temp', 24)} THEN 3 ELSE 0 END
      + CASE WHEN {_above('temp', 26)} THEN 3 ELSE 0 END + CASE WHEN {_above('step', 0.25)} THEN 5 ELSE 0 END
      + CASE WHEN {_above('anomaly', 0)} THEN 5 ELSE 0 END AS confidence
FROM feats"""
