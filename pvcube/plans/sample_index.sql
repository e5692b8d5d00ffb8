-- Global runs numbered from 0 in time order.
SELECT CAST(row_number() OVER (ORDER BY t0) - 1 AS BIGINT) AS sample_idx, t0
FROM (SELECT DISTINCT init_time AS t0 FROM grid_fields WHERE provider = 'gfs')
