-- Grid mean per channel, run and step.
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
SELECT provider, channel, init_time, step_minutes,
       avg(value) AS mean_value, count(value) AS n_values, count(*) AS n_cells
FROM cells GROUP BY provider, channel, init_time, step_minutes
