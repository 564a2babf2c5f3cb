WITH c AS (
  SELECT f.month, f.year, count(*) AS n
  FROM appointment t JOIN calendar_day f ON f.date_id = t.scheduled_date_id
  WHERE t.status = 'Cancelado'
  GROUP BY f.month, f.year
), t AS (SELECT *, sum(n) OVER () AS tot, sum(n) OVER (PARTITION BY year) AS yt FROM c)
SELECT month::INTEGER AS month, year::INTEGER AS year, n::BIGINT AS cancellations,
  CASE WHEN tot <> 0 THEN (sign(n) * sign(tot) * ((2 * abs(n::HUGEINT) * 10000 + abs(tot::HUGEINT)) // (2 * abs(tot::HUGEINT))))::DOUBLE / 100 END AS pct_of_all,
  yt::BIGINT AS year_total
FROM t ORDER BY year NULLS LAST, month NULLS LAST
