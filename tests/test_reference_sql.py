"""Each job equals its reference SQL over the same input tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from tidewater.plans import detection, loggers, receivers
from tidewater.plans import receivers_sql as rs
from tidewater.plans import worksheet_sql as ws

from table_checks import assert_same_rows, duck, tables_dir

SQL_DIR = Path(receivers.__file__).parent / "sql"

CASES = {
    "loaded_keys": (receivers.loaded_keys, (SQL_DIR / "loaded_keys.sql").read_text()),
    "label_deployments": (receivers.label_deployments,
                          (SQL_DIR / "label_deployments.sql").read_text()),
    "split_compound_fields": (receivers.split_compound_fields,
                              (SQL_DIR / "split_compound_fields.sql").read_text()),
    "station_inventory": (detection.station_inventory,
                          (SQL_DIR / "station_inventory.sql").read_text()),
    "hourly_air_temp": (detection.hourly_air_temp, (SQL_DIR / "hourly_air_temp.sql").read_text()),
    "skip_loaded_files": (loggers.skip_loaded_files, (SQL_DIR / "skip_loaded_files.sql").read_text()),
    "vote_datetime_format": (receivers.vote_datetime_format, rs.VOTE_DATETIME_FORMAT_SQL),
    "parse_receiver_dates": (receivers.parse_receiver_dates, rs.PARSE_RECEIVER_DATES_SQL),
    "collapse_deploy_dates": (receivers.collapse_deploy_dates, rs.COLLAPSE_DEPLOY_DATES_SQL),
    "order_series": (receivers.order_series, rs.ORDER_SERIES_SQL),
    "receiver_temperature_readings": (receivers.receiver_temperature_readings,
                                      rs.RECEIVER_TEMPERATURE_READINGS_SQL),
    "receiver_deployments": (receivers.receiver_deployments, rs.RECEIVER_DEPLOYMENTS_SQL),
    "buffer_windows": (receivers.buffer_windows, rs.BUFFER_WINDOWS_SQL),
    "receiver_readings": (receivers.receiver_readings, rs.RECEIVER_READINGS_SQL),
    "weekly_position_mean": (receivers.weekly_position_mean, rs.WEEKLY_POSITION_MEAN_SQL),
    "temperature_classes": (receivers.temperature_classes, rs.TEMPERATURE_CLASSES_SQL),
    "ingest_receivers": (receivers.ingest_receivers, rs.INGEST_RECEIVERS_SQL),
    "promote_staging": (receivers.promote_staging, rs.PROMOTE_STAGING_SQL),
    "merged_view": (receivers.merged_view, rs.MERGED_VIEW_SQL),
    "weekly_map_layers": (receivers.weekly_map_layers, rs.WEEKLY_MAP_LAYERS_SQL),
    "eligible_stations": (detection.eligible_stations, rs.ELIGIBLE_STATIONS_SQL),
    "nearest_station": (detection.nearest_station, rs.NEAREST_STATION_SQL),
    "step_change": (detection.step_change, rs.STEP_CHANGE_SQL),
    "nearest_air_temp": (detection.nearest_air_temp, rs.NEAREST_AIR_TEMP_SQL),
    "air_water_anomaly": (detection.air_water_anomaly, rs.AIR_WATER_ANOMALY_SQL),
    "score_out_of_water": (detection.score_out_of_water, rs.SCORE_OUT_OF_WATER_SQL),
    "read_worksheet_manifest": (loggers.read_worksheet_manifest, ws.READ_WORKSHEET_MANIFEST_SQL),
    "match_raw_files": (loggers.match_raw_files, ws.MATCH_RAW_FILES_SQL),
    "resolve_review_windows": (loggers.resolve_review_windows, ws.RESOLVE_REVIEW_WINDOWS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = tables_dir(scale)
    cols, rows = duck(folder, sql)
    assert_same_rows(job(spark, folder), cols, rows)
