-- Cells of all finished files, each landed path from its first finished delivery with decoded rows.
WITH finished AS (
    SELECT DISTINCT file_id FROM grid_fields WHERE file_id IN (SELECT file_id FROM ingest_log WHERE status = 'ok')
), counted AS (
    SELECT DISTINCT ON (path) file_id FROM finished JOIN landed_files USING (file_id) ORDER BY path, landed_at, file_id
), cells AS (
    SELECT DISTINCT ON (file_id, latitude, longitude) * FROM grid_fields WHERE file_id IN (SELECT file_id FROM counted)
)
SELECT provider, init_time, step_minutes, init_time + to_minutes(CAST(step_minutes AS BIGINT)) AS valid_time, channel, latitude, longitude,
       CASE WHEN isnan(value) THEN NULL ELSE CAST(value AS DOUBLE) END AS value
FROM cells
