-- Location and project label per (station, project, catalog); the last matching rule wins.
WITH combos AS (SELECT DISTINCT station_name, project, catalognumber FROM rx_export)
SELECT station_name, project, catalognumber,
  CASE WHEN coalesce(contains(catalognumber, 'V2LSCF'), false) THEN 'SABMPA'
       WHEN coalesce(contains(lower(project), 'sabmpa'), false) THEN 'SABMPA'
       WHEN coalesce(contains(project, 'cbs'), false) THEN 'Cabot Strait'
       WHEN coalesce(contains(project, 'hfx'), false) THEN 'South of Halifax'
       WHEN coalesce(contains(station_name, 'HFX'), false) THEN 'South of Halifax'
       WHEN coalesce(contains(station_name, 'CBS'), false) THEN 'Cabot Strait' END AS location,
  CASE WHEN coalesce(contains(catalognumber, 'V2LSCF'), false) THEN 'V2LSCF'
       WHEN coalesce(contains(lower(project), 'sabmpa'), false) THEN 'SABMPA'
       WHEN coalesce(contains(project, 'cbs'), false) THEN 'OTN Cabot Strait'
       WHEN coalesce(contains(project, 'hfx'), false) THEN 'OTN Halifax'
       WHEN coalesce(contains(station_name, 'HFX'), false) THEN 'OTN Halifax'
       WHEN coalesce(contains(station_name, 'CBS'), false) THEN 'OTN Cabot Strait' END AS project_label
FROM combos
