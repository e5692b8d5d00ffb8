-- Mean January dswrf over the global grid per run and lead time, by valid time.
WITH files AS (
    SELECT DISTINCT file_id, provider, init_time, step_minutes, channel FROM grid_fields
), ranked AS (
    SELECT f.file_id,
           row_number() OVER (PARTITION BY f.provider, f.init_time, f.step_minutes, f.channel,
                                           regexp_extract(l.path, '/tile-([0-9]+)/', 1)
                              ORDER BY l.landed_at NULLS LAST, f.file_id) AS rn
    FROM files f LEFT JOIN landed_files l USING (file_id)
), cells AS (
    SELECT DISTINCT ON (file_id, latitude, longitude)
           provider, init_time, step_minutes, channel, latitude, longitude,
           CASE WHEN isnan(value) THEN NULL ELSE CAST(value AS DOUBLE) END AS value
    FROM grid_fields
    WHERE file_id IN (SELECT file_id FROM ranked WHERE rn = 1)
)
SELECT init_time, step_minutes,
       init_time + to_minutes(CAST(step_minutes AS BIGINT)) AS valid_time,
       avg(value) AS mean_dswrf
FROM cells
WHERE provider = 'gfs' AND channel = 'dswrf' AND month(init_time) = 1
GROUP BY init_time, step_minutes
ORDER BY valid_time, init_time
