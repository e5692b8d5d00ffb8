-- Runs loaded per provider and day against the calendar.
WITH runs AS (
    SELECT DISTINCT provider, init_time FROM grid_fields
), bounds AS (
    SELECT CAST(min(init_time) AS DATE) AS d0, CAST(max(init_time) AS DATE) AS d1 FROM runs
), days AS (
    SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
), cal AS (
    SELECT p.provider, d.day FROM (SELECT DISTINCT provider FROM runs) p, days d
), per_day AS (
    SELECT provider, CAST(init_time AS DATE) AS day, count(*) AS n FROM runs GROUP BY ALL
), rep AS (
    SELECT c.provider, c.day, 4 AS runs_expected, coalesce(p.n, 0) AS runs_loaded, coalesce(p.n, 0) = 4 AS complete
    FROM cal c LEFT JOIN per_day p USING (provider, day)
)
SELECT provider, day, runs_expected, runs_loaded, complete,
       count(*) FILTER (WHERE complete) OVER (PARTITION BY provider, date_trunc('month', day)) AS days_complete_in_month
FROM rep
