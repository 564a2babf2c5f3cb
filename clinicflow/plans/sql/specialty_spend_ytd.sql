WITH g AS (
  SELECT s.specialty, f.year, f.month, sum(i.price) AS spend
  FROM prescription_line i
  JOIN appointment t ON t.prescription_id = i.prescription_id
  JOIN prescription r ON r.prescription_id = t.prescription_id
  JOIN calendar_day f ON f.date_id = r.prescribed_date_id
  JOIN doctor_specialty ds ON ds.doctor_specialty_id = t.doctor_specialty_id
  JOIN specialty s ON s.specialty_id = ds.specialty_id
  GROUP BY s.specialty, f.year, f.month
)
SELECT specialty, year::INTEGER AS year, month::INTEGER AS month, spend::BIGINT AS spend,
  (sum(spend) OVER (PARTITION BY specialty, year ORDER BY month ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS ytd_spend
FROM g ORDER BY specialty NULLS LAST, year NULLS LAST, month NULLS LAST
