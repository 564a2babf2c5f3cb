WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1), d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
l AS (SELECT DISTINCT facility_id, prescription_id FROM cur WHERE w = 'atendido' AND prescription_id IS NOT NULL AND facility_id IS NOT NULL),
r AS (SELECT r.prescription_id, d.dt AS rx_on FROM prescription r LEFT JOIN d ON d.date_id = r.prescribed_date_id),
p AS (SELECT p.prescription_id, min(d.dt) AS paid_on FROM payment p JOIN d ON d.date_id = p.paid_date_id WHERE d.dt IS NOT NULL GROUP BY 1),
x AS (SELECT l.facility_id, p.paid_on - r.rx_on AS lag FROM l LEFT JOIN r ON r.prescription_id = l.prescription_id LEFT JOIN p ON p.prescription_id = l.prescription_id)
SELECT facility_id, count(*)::BIGINT AS prescriptions, count(lag)::BIGINT AS reimbursed,
  median(lag)::DOUBLE AS median_lag_days, max(lag)::INTEGER AS max_lag_days
FROM x GROUP BY 1
