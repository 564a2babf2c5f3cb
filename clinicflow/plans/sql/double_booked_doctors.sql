WITH d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day), cur AS (SELECT * FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
timed AS (
  SELECT s.doctor_id, c.appointment_id, c.facility_id, d.dt, regexp_extract(regexp_replace(c.scheduled_time, '^\s+|\s+$', '', 'g'),
    '^(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?([+-])(\d{2})(?::(\d{2}))?$', ['h', 'm', 's', 'f', 'sign', 'oh', 'om']) AS t
  FROM cur c JOIN doctor_specialty s ON s.doctor_specialty_id = c.doctor_specialty_id JOIN d ON d.date_id = c.scheduled_date_id
  WHERE s.doctor_id IS NOT NULL AND d.dt IS NOT NULL AND coalesce(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')), '') NOT IN ('cancelado', 'reprogramado')
),
starts AS (
  SELECT doctor_id, appointment_id, facility_id,
    dt::TIMESTAMP + to_microseconds(((t.h::BIGINT * 60 + t.m::BIGINT) * 60 + t.s::BIGINT) * 1000000 + rpad(t.f, 6, '0')::BIGINT
      - (t.sign || '1')::BIGINT * (t.oh::BIGINT * 60 + coalesce(nullif(t.om, ''), '0')::BIGINT) * 60000000) AS starts_at
  FROM timed WHERE t.h <> '' AND t.h::INT <= 23 AND t.m::INT <= 59 AND t.s::INT <= 59
)
SELECT doctor_id, starts_at, list(appointment_id ORDER BY appointment_id) AS appointment_ids, count(DISTINCT facility_id)::BIGINT AS facilities
FROM starts GROUP BY 1, 2 HAVING count(*) > 1
