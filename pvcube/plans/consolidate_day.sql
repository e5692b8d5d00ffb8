-- Report of the first global day compacted into the daily tier.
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
SELECT 'gfs' AS provider, CAST(init_time AS DATE) AS day, count(DISTINCT init_time) AS n_runs, count(*) AS n_cells,
       count(*) FILTER (WHERE raw_value IS NOT NULL AND NOT isnan(raw_value)) AS n_values,
       min(init_time) AS first_init, max(init_time) AS last_init
FROM raw_cells WHERE provider = 'gfs' AND CAST(init_time AS DATE) = (SELECT CAST(min(init_time) AS DATE) FROM grid_fields WHERE provider = 'gfs')
GROUP BY CAST(init_time AS DATE)
