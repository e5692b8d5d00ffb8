-- Dense ids by half-hour times.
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
)
, ids AS (
    SELECT DISTINCT gsp_id FROM gsp_locations WHERE gsp_id IN (SELECT gsp_id FROM pv_readings)
), times AS (
    SELECT DISTINCT datetime_gmt FROM pv_readings WHERE gsp_id IN (SELECT gsp_id FROM ids)
)
SELECT i.gsp_id, t.datetime_gmt, c.generation_mw, c.capacity_mwp, c.installedcapacity_mwp
FROM ids i CROSS JOIN times t LEFT JOIN clean c ON c.gsp_id = i.gsp_id AND c.datetime_gmt = t.datetime_gmt
