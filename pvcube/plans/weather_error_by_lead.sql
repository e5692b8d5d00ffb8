-- Older runs against the newest run with a value for the same channel, cell and valid time.
WITH cells AS (
    SELECT DISTINCT ON (init_time, step_minutes, latitude, longitude) * FROM uk_cube
), long AS (
    UNPIVOT cells ON dlwrf, dswrf, hcc, lcc, mcc, prate, r, t, tcc, u10, u100, v10, v100, vis INTO NAME channel VALUE value
), ranked AS (
    SELECT channel, step_minutes, CAST(value AS DOUBLE) AS value,
           first_value(CAST(value AS DOUBLE)) OVER w AS truth, row_number() OVER w AS place
    FROM long WHERE NOT isnan(value)
    WINDOW w AS (PARTITION BY channel, latitude, longitude, init_time + to_minutes(CAST(step_minutes AS BIGINT)) ORDER BY init_time DESC)
)
SELECT channel, step_minutes, count(*) AS n, avg(value - truth) AS bias, avg(abs(value - truth)) AS mae, sqrt(avg((value - truth) ** 2)) AS rmse
FROM ranked WHERE place > 1 GROUP BY channel, step_minutes
