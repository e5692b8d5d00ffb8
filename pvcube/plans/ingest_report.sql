-- Converted and failed files and MiB written per provider.
WITH log AS (
    SELECT regexp_extract(output_path, 'provider=([^/]*)', 1) AS provider, * FROM ingest_log
), per_file AS (
    SELECT provider, file_id, bool_or(status = 'ok') AS any_ok, bool_or(status = 'failed') AS any_failed
    FROM log GROUP BY ALL
)
SELECT f.provider,
       count(*) FILTER (WHERE any_ok) AS files_converted,
       (SELECT coalesce(sum(bytes_written), 0) FROM log l WHERE l.provider = f.provider AND l.status = 'ok') / 1048576.0 AS mib_written,
       count(*) FILTER (WHERE any_failed AND NOT any_ok) AS files_failed,
       (SELECT count(*) FROM log l WHERE l.provider = f.provider) AS attempts
FROM per_file f GROUP BY f.provider
