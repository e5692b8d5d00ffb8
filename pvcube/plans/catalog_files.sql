-- Landed paths parsed into their parts.
WITH cat0 AS (
    SELECT file_id, path, landed_at,
           CASE WHEN regexp_matches(path, '^gfs-global-0p25/tile-(\d+)/(\d{8}T\d{4}Z)/[^/]*PT(\d+)H(\d+)M-([^/-]*)\.nc$') THEN 'gfs' WHEN regexp_matches(path, '^icon-eu/tile-(\d+)/[^/]+/[^/]+/icon-eu_europe_regular-lat-lon_single-level_(\d{10})_(\d{3})_([^/]+)\.grib2\.bz2$') THEN 'icon_eu' END AS provider
    FROM landed_files
), cat AS (
    SELECT file_id, path, landed_at, provider,
           CAST(CASE provider WHEN 'gfs' THEN regexp_extract(path, '^gfs-global-0p25/tile-(\d+)/(\d{8}T\d{4}Z)/[^/]*PT(\d+)H(\d+)M-([^/-]*)\.nc$', 1) WHEN 'icon_eu' THEN regexp_extract(path, '^icon-eu/tile-(\d+)/[^/]+/[^/]+/icon-eu_europe_regular-lat-lon_single-level_(\d{10})_(\d{3})_([^/]+)\.grib2\.bz2$', 1) END AS INTEGER) AS tile,
           CASE provider WHEN 'gfs' THEN strptime(regexp_extract(path, '^gfs-global-0p25/tile-(\d+)/(\d{8}T\d{4}Z)/[^/]*PT(\d+)H(\d+)M-([^/-]*)\.nc$', 2), '%Y%m%dT%H%MZ')
                         WHEN 'icon_eu' THEN strptime(regexp_extract(path, '^icon-eu/tile-(\d+)/[^/]+/[^/]+/icon-eu_europe_regular-lat-lon_single-level_(\d{10})_(\d{3})_([^/]+)\.grib2\.bz2$', 2), '%Y%m%d%H') END AS init_time,
           CASE provider WHEN 'gfs' THEN CAST(regexp_extract(path, '^gfs-global-0p25/tile-(\d+)/(\d{8}T\d{4}Z)/[^/]*PT(\d+)H(\d+)M-([^/-]*)\.nc$', 3) AS INTEGER) * 60 + CAST(regexp_extract(path, '^gfs-global-0p25/tile-(\d+)/(\d{8}T\d{4}Z)/[^/]*PT(\d+)H(\d+)M-([^/-]*)\.nc$', 4) AS INTEGER)
                         WHEN 'icon_eu' THEN CAST(regexp_extract(path, '^icon-eu/tile-(\d+)/[^/]+/[^/]+/icon-eu_europe_regular-lat-lon_single-level_(\d{10})_(\d{3})_([^/]+)\.grib2\.bz2$', 3) AS INTEGER) * 60 END AS step_minutes,
           CASE provider WHEN 'gfs' THEN regexp_extract(path, '^gfs-global-0p25/tile-(\d+)/(\d{8}T\d{4}Z)/[^/]*PT(\d+)H(\d+)M-([^/-]*)\.nc$', 5) WHEN 'icon_eu' THEN regexp_extract(path, '^icon-eu/tile-(\d+)/[^/]+/[^/]+/icon-eu_europe_regular-lat-lon_single-level_(\d{10})_(\d{3})_([^/]+)\.grib2\.bz2$', 4) END AS channel
    FROM cat0
), catalog AS (
    SELECT *, init_time + to_minutes(CAST(step_minutes AS BIGINT)) AS valid_time,
           CASE WHEN provider IS NULL THEN NULL
                ELSE (provider = 'gfs' AND channel IN ('dlwrf','dswrf','hcc','lcc','mcc','prate','r','t','tcc','u10','u100','v10','v100','vis')) OR (provider = 'icon_eu' AND channel IN ('T_2M','CLCT','CLCL','CLCM','CLCH','ASWDIR_S','ASWDIFD_S','ALB_RAD','U_10M','V_10M','RELHUM_2M','TOT_PREC')) END AS configured
    FROM cat
)
SELECT file_id, path, provider, tile, init_time, step_minutes, channel, valid_time, configured FROM catalog
