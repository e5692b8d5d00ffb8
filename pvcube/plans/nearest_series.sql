-- dswrf series at the global grid point nearest each located supply point.
WITH files AS (
    SELECT DISTINCT file_id, provider, init_time, step_minutes, channel FROM grid_fields
), ranked AS (
    SELECT f.file_id,
           row_number() OVER (PARTITION BY f.provider, f.init_time, f.step_minutes, f.channel,
                                           regexp_extract(l.path, '/tile-([0-9]+)/', 1)
                              ORDER BY l.landed_at NULLS LAST, f.file_id) AS rn
    FROM files f LEFT JOIN landed_files l USING (file_id)
), raw_cells AS (
    SELECT DISTINCT ON (file_id, latitude, longitude)
           file_id, provider, init_time, step_minutes, channel, latitude, longitude,
           CAST(value AS DOUBLE) AS raw_value
    FROM grid_fields
    WHERE file_id IN (SELECT file_id FROM ranked WHERE rn = 1)
), cells AS (
    SELECT file_id, provider, init_time, step_minutes, channel, latitude, longitude,
           CASE WHEN isnan(raw_value) THEN NULL ELSE raw_value END AS value
    FROM raw_cells
),
lats AS (
    SELECT DISTINCT latitude AS x FROM grid_fields WHERE provider = 'gfs'
), lons AS (
    SELECT DISTINCT longitude AS stored, CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END AS x
    FROM grid_fields WHERE provider = 'gfs'
), sites AS (
    SELECT gsp_id, latitude, CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END AS longitude
    FROM gsp_locations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), near_lat AS (
    SELECT s.gsp_id, arg_min(l.x, (abs(l.x - s.latitude), -l.x)) AS grid_latitude FROM sites s, lats l GROUP BY s.gsp_id
), near_lon AS (
    SELECT s.gsp_id, arg_min(l.stored, (abs(l.x - s.longitude), -l.x)) AS grid_longitude FROM sites s, lons l GROUP BY s.gsp_id
)
SELECT a.gsp_id, c.init_time, c.step_minutes, c.init_time + to_minutes(CAST(c.step_minutes AS BIGINT)) AS valid_time,
       a.grid_latitude, b.grid_longitude, c.value
FROM near_lat a JOIN near_lon b USING (gsp_id)
JOIN cells c ON c.provider = 'gfs' AND c.channel = 'dswrf' AND c.latitude = a.grid_latitude AND c.longitude = b.grid_longitude
