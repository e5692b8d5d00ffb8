-- Repeated or malformed published forecasts.
WITH rows AS (
    SELECT gsp_id, t0, horizon_minutes, quantile_mw,
           list_bool_or(list_transform(quantile_mw, lambda x: x IS NULL)) AS has_null,
           len(quantile_mw) <> 7 AS wrong_length,
           list_filter(quantile_mw, lambda x: x IS NOT NULL) <> list_sort(list_filter(quantile_mw, lambda x: x IS NOT NULL)) AS crossing,
           coalesce(list_bool_or(list_transform(quantile_mw, lambda x: x < 0)), FALSE) AS negative
    FROM pv_forecasts
), per_key AS (
    SELECT gsp_id, t0, horizon_minutes, count(*) AS n_rows, count(DISTINCT quantile_mw) AS n_distinct,
           bool_or(has_null) AS has_null, bool_or(wrong_length) AS wrong_length,
           bool_or(crossing) AS crossing, bool_or(negative) AS negative
    FROM rows GROUP BY ALL
)
SELECT * FROM per_key WHERE n_rows > 1 OR has_null OR wrong_length OR crossing OR negative
