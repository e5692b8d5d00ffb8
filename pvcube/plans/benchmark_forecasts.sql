-- Errors of the median forecast and of yesterday's generation as known at t0, per horizon.
WITH readings AS (
    SELECT gsp_id, datetime_gmt, generation_mw AS g,
           CAST(TRY_CAST(updated_gmt AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated
    FROM pv_readings
), truth AS (
    SELECT DISTINCT ON (gsp_id, datetime_gmt) gsp_id, datetime_gmt, g FROM readings
    ORDER BY gsp_id, datetime_gmt, updated DESC NULLS LAST, g DESC NULLS LAST
), forecasts AS (
    SELECT DISTINCT gsp_id, t0, horizon_minutes, quantile_mw FROM pv_forecasts
), numbered AS (
    SELECT row_number() OVER () AS i, *, t0 + to_minutes(CAST(horizon_minutes AS BIGINT)) AS valid FROM forecasts
), baseline AS (
    SELECT DISTINCT ON (i) i, g FROM numbered n JOIN readings r
        ON r.gsp_id = n.gsp_id AND r.datetime_gmt = n.valid - INTERVAL 1 DAY AND r.updated <= n.t0
    ORDER BY i, updated DESC, g DESC NULLS LAST
), scored AS (
    SELECT horizon_minutes, abs(CAST(quantile_mw[4] AS DOUBLE) - t.g) AS f, abs(b.g - t.g) AS b
    FROM numbered n JOIN truth t ON t.gsp_id = n.gsp_id AND t.datetime_gmt = n.valid JOIN baseline b USING (i)
)
SELECT horizon_minutes, count(*) AS n, avg(f) AS mae_forecast, avg(b) AS mae_baseline, 1 - avg(f) / nullif(avg(b), 0) AS skill
FROM scored WHERE f IS NOT NULL AND b IS NOT NULL GROUP BY horizon_minutes
