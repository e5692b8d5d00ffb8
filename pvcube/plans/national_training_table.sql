-- National generation with the newest run that has a step ending exactly at its time, averaged over the grid.
WITH latest AS (
    SELECT DISTINCT ON (datetime_gmt) datetime_gmt AS time, generation_mw, capacity_mwp FROM pv_readings WHERE gsp_id = 0
    ORDER BY datetime_gmt, TRY_CAST(updated_gmt AS TIMESTAMPTZ) DESC NULLS LAST, generation_mw DESC NULLS LAST, capacity_mwp DESC
), cells AS (
    SELECT DISTINCT ON (init_time, step_minutes, latitude, longitude) * FROM uk_cube
), means AS (
    SELECT init_time, step_minutes, init_time + to_minutes(CAST(step_minutes AS BIGINT)) AS time,
           avg(CAST(dlwrf AS DOUBLE)) FILTER (WHERE NOT isnan(dlwrf)) AS dlwrf,
           avg(CAST(dswrf AS DOUBLE)) FILTER (WHERE NOT isnan(dswrf)) AS dswrf,
           avg(CAST(hcc AS DOUBLE)) FILTER (WHERE NOT isnan(hcc)) AS hcc,
           avg(CAST(lcc AS DOUBLE)) FILTER (WHERE NOT isnan(lcc)) AS lcc,
           avg(CAST(mcc AS DOUBLE)) FILTER (WHERE NOT isnan(mcc)) AS mcc,
           avg(CAST(prate AS DOUBLE)) FILTER (WHERE NOT isnan(prate)) AS prate,
           avg(CAST(r AS DOUBLE)) FILTER (WHERE NOT isnan(r)) AS r,
           avg(CAST(t AS DOUBLE)) FILTER (WHERE NOT isnan(t)) AS t,
           avg(CAST(tcc AS DOUBLE)) FILTER (WHERE NOT isnan(tcc)) AS tcc,
           avg(CAST(u10 AS DOUBLE)) FILTER (WHERE NOT isnan(u10)) AS u10,
           avg(CAST(u100 AS DOUBLE)) FILTER (WHERE NOT isnan(u100)) AS u100,
           avg(CAST(v10 AS DOUBLE)) FILTER (WHERE NOT isnan(v10)) AS v10,
           avg(CAST(v100 AS DOUBLE)) FILTER (WHERE NOT isnan(v100)) AS v100,
           avg(CAST(vis AS DOUBLE)) FILTER (WHERE NOT isnan(vis)) AS vis
    FROM cells GROUP BY ALL
)
SELECT DISTINCT ON (time) time, init_time, step_minutes, generation_mw, capacity_mwp, dlwrf, dswrf, hcc, lcc, mcc, prate, r, t, tcc, u10, u100, v10, v100, vis
FROM latest JOIN means USING (time) WHERE generation_mw IS NOT NULL ORDER BY time, init_time DESC
