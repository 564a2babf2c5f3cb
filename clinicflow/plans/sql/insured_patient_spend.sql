WITH r AS (
  SELECT a.prescription_id, a.patient_id
  FROM appointment a JOIN patient p ON a.patient_id = p.patient_id
  WHERE p.insured = true AND a.prescription_id IS NOT NULL
), g AS (
  SELECT r.patient_id, f.year, f.month, sum(i.price) AS spend
  FROM r
  JOIN prescription x ON r.prescription_id = x.prescription_id
  JOIN prescription_line i ON i.prescription_id = x.prescription_id
  JOIN calendar_day f ON f.date_id = x.prescribed_date_id
  GROUP BY r.patient_id, f.year, f.month
)
SELECT patient_id, year::INTEGER AS year, month::INTEGER AS month, spend::BIGINT AS spend,
  (sum(spend) OVER w)::BIGINT AS ytd_spend,
  (sum(spend::DOUBLE) OVER w) / nullif(count(spend) OVER w, 0) AS ytd_avg_spend
FROM g
WINDOW w AS (PARTITION BY patient_id, year ORDER BY month ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY patient_id, year NULLS LAST, month NULLS LAST
