WITH cur AS (SELECT * FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
n AS (
  SELECT c.facility_id, date_trunc('month', d.dt)::DATE AS month, count(*) AS n
  FROM cur c JOIN facility f ON f.facility_id = c.facility_id JOIN d ON d.date_id = c.scheduled_date_id WHERE d.dt IS NOT NULL GROUP BY 1, 2
),
m AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM n),
s AS (
  SELECT f.facility_id, m.month, coalesce(n.n, 0) AS n FROM (SELECT DISTINCT facility_id FROM n) f CROSS JOIN m
  LEFT JOIN n ON n.facility_id = f.facility_id AND n.month = m.month
),
t AS (SELECT *, median(n) OVER (PARTITION BY facility_id ORDER BY month ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) AS trend FROM s),
e AS (SELECT *, greatest(trend + median(n - trend) OVER (PARTITION BY facility_id, month(month)), 0) AS expected FROM t),
p AS (SELECT *, 1.4826 * median(abs(n - expected)) OVER (PARTITION BY facility_id) AS spread FROM e)
SELECT facility_id, month, n::BIGINT AS appointments, expected::DOUBLE AS expected, spread::DOUBLE AS spread,
  abs(n - expected) > 3 * greatest(spread, sqrt(expected), 1) AS unusual
FROM p
