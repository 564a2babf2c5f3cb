WITH p AS (SELECT DISTINCT * FROM payment), d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
x AS (
  SELECT p.amount, pd.dt - rd.dt AS delay
  FROM p LEFT JOIN d pd ON pd.date_id = p.paid_date_id
  LEFT JOIN prescription r ON r.prescription_id = p.prescription_id
  LEFT JOIN d rd ON rd.date_id = r.prescribed_date_id
)
SELECT CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'negative' WHEN delay <= 30 THEN '0-30'
  WHEN delay <= 60 THEN '31-60' WHEN delay <= 90 THEN '61-90' ELSE 'over 90' END AS band,
  count(*)::BIGINT AS payments, sum(amount)::BIGINT AS amount
FROM x GROUP BY 1
