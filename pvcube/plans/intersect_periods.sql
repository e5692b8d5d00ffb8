-- Per supply point, t0 periods where forecasts and generation both serve.
WITH parsed AS (
    SELECT gsp_id, datetime_gmt, generation_mw, capacity_mwp, installedcapacity_mwp,
           CASE WHEN regexp_matches(updated_gmt, '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$')
          THEN make_timestamp(CAST(substr(updated_gmt, 1, 4) AS BIGINT), CAST(substr(updated_gmt, 6, 2) AS BIGINT),
                              CAST(substr(updated_gmt, 9, 2) AS BIGINT), CAST(substr(updated_gmt, 12, 2) AS BIGINT),
                              CAST(substr(updated_gmt, 15, 2) AS BIGINT),
                              CAST(regexp_extract(updated_gmt, ':(\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$', 1) AS DOUBLE))
               - to_minutes(CASE WHEN regexp_extract(updated_gmt, '([+-])(\d{2}):(\d{2})$', 0) = '' THEN 0
                                 ELSE (CASE WHEN regexp_extract(updated_gmt, '([+-])(\d{2}):(\d{2})$', 1) = '-' THEN -1 ELSE 1 END)
                                      * (CAST(regexp_extract(updated_gmt, '([+-])(\d{2}):(\d{2})$', 2) AS BIGINT) * 60
                                         + CAST(regexp_extract(updated_gmt, '([+-])(\d{2}):(\d{2})$', 3) AS BIGINT)) END)
     END AS upd
    FROM pv_readings
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY gsp_id, datetime_gmt
                                 ORDER BY upd DESC NULLS LAST, generation_mw DESC NULLS LAST,
                                          capacity_mwp DESC, installedcapacity_mwp DESC) AS rn
    FROM parsed
), clean AS (
    SELECT gsp_id, datetime_gmt, generation_mw, capacity_mwp, installedcapacity_mwp, upd AS updated_gmt
    FROM ranked WHERE rn = 1
),
present AS (
    SELECT gsp_id, datetime_gmt FROM clean WHERE generation_mw IS NOT NULL
), numbered AS (
    SELECT gsp_id, datetime_gmt,
           datetime_gmt - to_minutes(30 * row_number() OVER (PARTITION BY gsp_id ORDER BY datetime_gmt)) AS grp
    FROM present
), stretches AS (
    SELECT gsp_id, min(datetime_gmt) AS s, max(datetime_gmt) AS e FROM numbered GROUP BY gsp_id, grp
), pvp AS (
    SELECT gsp_id, s + INTERVAL 60 MINUTE AS start_dt, e - INTERVAL 480 MINUTE AS end_dt
    FROM stretches WHERE s + INTERVAL 60 MINUTE <= e - INTERVAL 480 MINUTE
),
runs AS (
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
SELECT p.gsp_id, greatest(p.start_dt, f.start_dt) AS start_dt, least(p.end_dt, f.end_dt) AS end_dt
FROM pvp p JOIN fc f ON p.start_dt <= f.end_dt AND f.start_dt <= p.end_dt
