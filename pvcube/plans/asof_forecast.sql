-- Newest serving global run and its steps for each generation period end.
WITH runs AS (
    SELECT DISTINCT init_time FROM grid_fields WHERE provider = 'gfs'
), t AS (
    SELECT DISTINCT datetime_gmt AS t0 FROM pv_readings
), chosen AS (
    SELECT t.t0, max(r.init_time) AS init_time
    FROM t JOIN runs r ON r.init_time + INTERVAL 180 MINUTE <= t.t0 AND t.t0 <= r.init_time + INTERVAL 540 MINUTE
    GROUP BY t.t0
), centred AS (
    SELECT t0, init_time,
           CAST(CAST(t0 AS DATE) AS TIMESTAMP) + to_microseconds(CAST(ceil(
               (epoch_us(t0) - epoch_us(CAST(CAST(t0 AS DATE) AS TIMESTAMP))) / 10800000000.0) AS BIGINT) * 10800000000) AS c
    FROM chosen
), offsets AS (
    SELECT unnest(generate_series(-180, 540, 180)) AS o
)
SELECT t0, c + to_minutes(o) AS target_time, init_time,
       CAST(datediff('minute', init_time, c + to_minutes(o)) AS INTEGER) AS step_minutes
FROM centred, offsets
