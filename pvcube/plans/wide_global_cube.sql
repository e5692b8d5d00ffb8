-- Global-model cells with a column per channel.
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
SELECT init_time, step_minutes, latitude, longitude,
       max(value) FILTER (WHERE channel = 'dlwrf') AS dlwrf,
       max(value) FILTER (WHERE channel = 'dswrf') AS dswrf,
       max(value) FILTER (WHERE channel = 'hcc') AS hcc,
       max(value) FILTER (WHERE channel = 'lcc') AS lcc,
       max(value) FILTER (WHERE channel = 'mcc') AS mcc,
       max(value) FILTER (WHERE channel = 'prate') AS prate,
       max(value) FILTER (WHERE channel = 'r') AS r,
       max(value) FILTER (WHERE channel = 't') AS t,
       max(value) FILTER (WHERE channel = 'tcc') AS tcc,
       max(value) FILTER (WHERE channel = 'u10') AS u10,
       max(value) FILTER (WHERE channel = 'u100') AS u100,
       max(value) FILTER (WHERE channel = 'v10') AS v10,
       max(value) FILTER (WHERE channel = 'v100') AS v100,
       max(value) FILTER (WHERE channel = 'vis') AS vis
FROM cells WHERE provider = 'gfs'
GROUP BY init_time, step_minutes, latitude, longitude
