-- Scores of published forecasts per horizon.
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
fc AS (
    SELECT DISTINCT gsp_id, t0, horizon_minutes, quantile_mw FROM pv_forecasts
), pairs AS (
    SELECT f.horizon_minutes, f.quantile_mw, CAST(f.quantile_mw[4] AS DOUBLE) AS med, c.generation_mw AS y
    FROM fc f JOIN clean c ON c.gsp_id = f.gsp_id AND c.datetime_gmt = f.t0 + to_minutes(f.horizon_minutes)
    WHERE c.generation_mw IS NOT NULL AND f.quantile_mw[4] IS NOT NULL
), losses AS (
    SELECT p.horizon_minutes, CAST(u.qv AS DOUBLE) AS fv, [0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98][u.i] AS lvl, p.y,
           row_number() OVER () AS pair_id
    FROM pairs p, LATERAL (SELECT unnest(p.quantile_mw) AS qv, unnest(generate_series(1, len(p.quantile_mw))) AS i) u
), pin AS (
    SELECT horizon_minutes, avg(greatest(lvl * (y - fv), (lvl - 1) * (y - fv))) AS pinball
    FROM losses WHERE fv IS NOT NULL AND lvl IS NOT NULL GROUP BY horizon_minutes
), m AS (
    SELECT horizon_minutes, count(*) AS n, avg(abs(med - y)) AS mae, sqrt(avg((med - y) * (med - y))) AS rmse,
           avg(med - y) AS bias, sum((med - y) * (med - y)) AS sse,
           sum((y - (SELECT avg(y) FROM pairs p2 WHERE p2.horizon_minutes = pairs.horizon_minutes))
             * (y - (SELECT avg(y) FROM pairs p2 WHERE p2.horizon_minutes = pairs.horizon_minutes))) AS sst
    FROM pairs GROUP BY horizon_minutes
)
SELECT m.horizon_minutes, m.n, m.mae, m.rmse, m.bias, CASE WHEN m.sst = 0 THEN NULL ELSE 1 - m.sse / m.sst END AS r2,
       p.pinball
FROM m LEFT JOIN pin p USING (horizon_minutes)
