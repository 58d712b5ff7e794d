-- Weather stations with trimmed names.
SELECT station_id, trim(station_name, chr(32) || chr(9) || chr(13) || chr(10)) AS station_name, lat, lon,
  CAST(hly_first_year AS INTEGER) AS hly_first_year, CAST(hly_last_year AS INTEGER) AS hly_last_year
FROM wx_stations
