-- Field tiles delivered more than once and their disagreeing cells.
WITH r AS (
    SELECT g.file_id, provider, init_time, step_minutes, channel,
           TRY_CAST(nullif(regexp_extract(l.path, '/tile-([0-9]+)/', 1), '') AS INTEGER) AS tile, latitude, longitude,
           CASE WHEN isnan(value) THEN NULL ELSE CAST(value AS DOUBLE) END AS v
    FROM grid_fields g LEFT JOIN landed_files l USING (file_id)
), per_cell AS (
    SELECT provider, init_time, step_minutes, channel, tile, latitude, longitude, min(v) AS lo, max(v) AS hi FROM r GROUP BY ALL
), cells AS (
    SELECT provider, init_time, step_minutes, channel, tile, count(*) AS n_cells, count(*) FILTER (WHERE lo <> hi) AS n_cells_differ
    FROM per_cell GROUP BY ALL
), deliveries AS (
    SELECT provider, init_time, step_minutes, channel, tile, count(DISTINCT file_id) AS n_deliveries
    FROM r GROUP BY ALL HAVING count(DISTINCT file_id) >= 2
)
SELECT d.provider, d.init_time, d.step_minutes, d.channel, d.tile, d.n_deliveries, c.n_cells, c.n_cells_differ
FROM deliveries d JOIN cells c ON (d.provider, d.init_time, d.step_minutes, d.channel) = (c.provider, c.init_time, c.step_minutes, c.channel)
    AND d.tile IS NOT DISTINCT FROM c.tile
