-- Merged periods of t0 the global runs can serve.
WITH runs AS (
    SELECT DISTINCT init_time FROM grid_fields WHERE provider = 'gfs'
), iv AS (
    SELECT init_time + INTERVAL 180 MINUTE AS s, init_time + INTERVAL 540 MINUTE AS e FROM runs
), flagged AS (
    SELECT s, e, CASE WHEN max(e) OVER (ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= s
                      THEN 0 ELSE 1 END AS new_period
    FROM iv
), islands AS (
    SELECT s, e, sum(new_period) OVER (ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island FROM flagged
), fc AS (
    SELECT min(s) AS start_dt, max(e) AS end_dt FROM islands GROUP BY island
)
SELECT start_dt, end_dt FROM fc
