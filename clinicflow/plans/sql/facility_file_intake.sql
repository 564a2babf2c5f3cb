WITH rows AS (
  SELECT a.facility_id, a.recorded_at::TIMESTAMP::DATE AS day,
    coalesce(NOT t1.ok, false) OR coalesce(NOT t2.ok, false) AS bad_type,
    count(*) OVER (PARTITION BY appointment_id, recorded_at) > 1 AS repeated,
    (a.patient_id IS NOT NULL AND a.patient_id NOT IN (SELECT patient_id FROM patient))
      OR (a.doctor_specialty_id IS NOT NULL AND a.doctor_specialty_id NOT IN (SELECT doctor_specialty_id FROM doctor_specialty))
      OR (a.facility_id IS NOT NULL AND a.facility_id NOT IN (SELECT facility_id FROM facility))
      OR (a.reason_id IS NOT NULL AND a.reason_id NOT IN (SELECT reason_id FROM cancellation_reason))
      OR (a.prescription_id IS NOT NULL AND a.prescription_id NOT IN (SELECT prescription_id FROM prescription))
      OR (a.requested_date_id IS NOT NULL AND a.requested_date_id NOT IN (SELECT date_id FROM calendar_day)) AS orphan
  FROM appointment a,
    LATERAL (SELECT regexp_matches(a.scheduled_time, '^\s*([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?[+-]\d{2}(:\d{2})?\s*$') AS ok) t1,
    LATERAL (SELECT regexp_matches(a.attended_time, '^\s*([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?[+-]\d{2}(:\d{2})?\s*$') AS ok) t2
),
files AS (
  SELECT facility_id, day, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE bad_type))::BIGINT AS bad_types,
    (count(*) FILTER (WHERE repeated))::BIGINT AS repeated_keys, (count(*) FILTER (WHERE orphan))::BIGINT AS orphans
  FROM rows GROUP BY 1, 2
)
SELECT *, bad_types = 0 AND repeated_keys = 0 AND orphans = 0 AS accepted FROM files
