WITH l AS (SELECT DISTINCT * FROM prescription_line), cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
k AS (SELECT DISTINCT patient_id, prescription_id FROM cur WHERE prescription_id IS NOT NULL AND patient_id IS NOT NULL AND patient_id <> 99999999),
lc AS (SELECT prescription_id, sum(price) AS cost FROM l GROUP BY 1),
s AS (SELECT f.year, k.patient_id, sum(lc.cost) AS spend
      FROM k JOIN prescription r ON r.prescription_id = k.prescription_id JOIN calendar_day f ON f.date_id = r.prescribed_date_id
      LEFT JOIN lc ON lc.prescription_id = k.prescription_id WHERE f.year IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY spend DESC NULLS LAST, patient_id) AS rank FROM s)
SELECT year::INTEGER AS year, rank::INTEGER AS rank, patient_id, spend::BIGINT AS spend FROM rk WHERE rank <= 10
