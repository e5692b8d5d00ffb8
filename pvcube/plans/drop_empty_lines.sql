-- Cells without empty latitudes, then empty longitudes.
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
)
, lat_keep AS (
    SELECT provider, latitude FROM cells GROUP BY provider, latitude HAVING count(value) > 0
), step1 AS (
    SELECT c.* FROM cells c JOIN lat_keep k ON c.provider = k.provider AND c.latitude = k.latitude
), lon_keep AS (
    SELECT provider, longitude FROM step1 GROUP BY provider, longitude HAVING count(value) > 0
)
SELECT s.provider, s.init_time, s.step_minutes, s.channel, s.latitude, s.longitude, s.value
FROM step1 s JOIN lon_keep k ON s.provider = k.provider AND s.longitude = k.longitude
