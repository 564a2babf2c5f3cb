WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
h AS (
  SELECT patient_id, CASE WHEN min(locality_id) = max(locality_id) AND count(locality_id) = count(*) THEN min(locality_id) END AS home
  FROM patient GROUP BY patient_id
)
SELECT c.facility_id, count(*)::BIGINT AS visits,
  count(*) FILTER (WHERE h.home = f.locality_id)::BIGINT AS same_locality,
  count(*) FILTER (WHERE h.home <> f.locality_id)::BIGINT AS other_locality,
  count(*) FILTER (WHERE h.home IS NULL)::BIGINT AS unknown_locality
FROM cur c JOIN facility f ON f.facility_id = c.facility_id LEFT JOIN h ON h.patient_id = c.patient_id
WHERE c.w = 'atendido' AND f.locality_id IS NOT NULL
GROUP BY c.facility_id
