-- One air temperature per station and hour: the smallest non-null value.
SELECT station_id, obs_time, min(air_temp) AS air_temp FROM wx_hourly GROUP BY station_id, obs_time
