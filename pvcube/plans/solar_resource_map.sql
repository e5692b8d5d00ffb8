-- Daily irradiation of every cell by month, with its place by the inverse equal-area projection (Snyder 1987, pp. 187-190).
WITH values AS (
    SELECT DISTINCT ON (y, x, time) y, x, f.init_time + to_minutes(CAST(f.step_minutes AS BIGINT)) AS time, CAST(c.value AS DOUBLE) AS v
    FROM projected_fields f JOIN projected_cells c USING (field_id)
    WHERE f.channel = 'radiation_flux_in_shortwave_total_downward_at_surface' AND c.value IS NOT NULL AND NOT isnan(c.value)
    ORDER BY y, x, time, f.init_time DESC, field_id DESC
), hours AS (
    SELECT CAST(date_trunc('month', time) AS DATE) AS month, y, x, hour(time) AS h, count(*) AS n, avg(v) AS mean FROM values GROUP BY ALL
), days AS (
    SELECT month, y, x, CAST(sum(n) AS BIGINT) AS n_values, CASE WHEN count(*) = 24 THEN sum(mean) / 1000 END AS daily_irradiation
    FROM hours GROUP BY month, y, x
), fields AS (
    SELECT *, (init_time, step_minutes, field_id) AS nth FROM projected_fields WHERE channel = 'radiation_flux_in_shortwave_total_downward_at_surface'
), attributes AS (
    SELECT radians(coalesce(arg_min(latitude_of_projection_origin, nth) FILTER (WHERE latitude_of_projection_origin IS NOT NULL), 52.0)) AS lat0,
           coalesce(arg_min(longitude_of_projection_origin, nth) FILTER (WHERE longitude_of_projection_origin IS NOT NULL), -2.0) AS lon0,
           coalesce(arg_min(semi_major_axis, nth) FILTER (WHERE semi_major_axis IS NOT NULL), 6378137.0) AS a,
           coalesce(arg_min(semi_minor_axis, nth) FILTER (WHERE semi_minor_axis IS NOT NULL), 6356752.314245) AS b
    FROM fields
), shape AS (
    SELECT *, 1 - (b / a) ** 2 AS e2, sqrt(1 - (b / a) ** 2) AS e FROM attributes
), authalic AS (
    SELECT *, (1 - e2) * (1 / (1 - e2) - ln((1 - e) / (1 + e)) / (2 * e)) AS qp,
           (1 - e2) * (sin(lat0) / (1 - e2 * sin(lat0) ** 2) - ln((1 - e * sin(lat0)) / (1 + e * sin(lat0))) / (2 * e)) AS q1
    FROM shape
), centre AS (
    SELECT *, a * sqrt(qp / 2) AS rq, asin(q1 / qp) AS b1 FROM authalic
), projection AS (
    SELECT *, a * cos(lat0) / sqrt(1 - e2 * sin(lat0) ** 2) / (rq * cos(b1)) AS d FROM centre
), polar AS (
    SELECT *, sqrt((x / d) ** 2 + (d * y) ** 2) AS rho, 2 * asin(sqrt((x / d) ** 2 + (d * y) ** 2) / (2 * rq)) AS ce FROM days, projection
), placed AS (
    SELECT *, CASE WHEN rho < 1e-9 THEN b1 ELSE asin(cos(ce) * sin(b1) + d * y * sin(ce) * cos(b1) / rho) END AS beta,
           CASE WHEN rho < 1e-9 THEN 0 ELSE atan2(x * sin(ce), d * rho * cos(b1) * cos(ce) - d * d * y * sin(b1) * sin(ce)) END AS east
    FROM polar
)
SELECT month, y, x,
       degrees(beta + (e2 / 3 + 31 * e2 ** 2 / 180 + 517 * e2 ** 3 / 5040) * sin(2 * beta) + (23 * e2 ** 2 / 360 + 251 * e2 ** 3 / 3780) * sin(4 * beta)
               + 761 * e2 ** 3 / 45360 * sin(6 * beta)) AS latitude,
       lon0 + degrees(east) AS longitude, n_values, daily_irradiation
FROM placed
