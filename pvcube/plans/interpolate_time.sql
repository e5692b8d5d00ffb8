-- Interior gaps of lead-time series filled linearly.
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
, ctx AS (
    SELECT c.*,
           (SELECT max(step_minutes) FROM cells p WHERE p.provider = c.provider AND p.channel = c.channel
               AND p.init_time = c.init_time AND p.latitude = c.latitude AND p.longitude = c.longitude
               AND p.step_minutes < c.step_minutes AND p.value IS NOT NULL) AS s1,
           (SELECT min(step_minutes) FROM cells n WHERE n.provider = c.provider AND n.channel = c.channel
               AND n.init_time = c.init_time AND n.latitude = c.latitude AND n.longitude = c.longitude
               AND n.step_minutes > c.step_minutes AND n.value IS NOT NULL) AS s2
    FROM cells c
)
SELECT x.provider, x.init_time, x.step_minutes, x.channel, x.latitude, x.longitude,
       CASE WHEN x.value IS NOT NULL THEN x.value
            WHEN x.s1 IS NOT NULL AND x.s2 IS NOT NULL THEN
                 a.value + (b.value - a.value) * (x.step_minutes - x.s1) / (x.s2 - x.s1)
       END AS value
FROM ctx x
LEFT JOIN cells a ON a.provider = x.provider AND a.channel = x.channel AND a.init_time = x.init_time
     AND a.latitude = x.latitude AND a.longitude = x.longitude AND a.step_minutes = x.s1
LEFT JOIN cells b ON b.provider = x.provider AND b.channel = x.channel AND b.init_time = x.init_time
     AND b.latitude = x.latitude AND b.longitude = x.longitude AND b.step_minutes = x.s2
