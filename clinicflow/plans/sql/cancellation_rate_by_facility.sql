WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1)
SELECT c.facility_id, count(*)::BIGINT AS appointments, count(*) FILTER (WHERE w = 'cancelado')::BIGINT AS cancelled,
  count(*) FILTER (WHERE w = 'cancelado' AND r.reason_id IS NOT NULL)::BIGINT AS with_reason,
  (count(*) FILTER (WHERE w = 'cancelado'))::DOUBLE / count(*) AS cancellation_rate
FROM cur c LEFT JOIN cancellation_reason r ON r.reason_id = c.reason_id
GROUP BY c.facility_id
