WITH cur AS (SELECT * FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
x AS (
  SELECT c.*, coalesce(lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) = 'atendido', false) AS att,
    coalesce(lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) = 'cancelado', false) AS can,
    r.dt AS req_on, s.dt AS sch_on
  FROM cur c LEFT JOIN d r ON r.date_id = c.requested_date_id LEFT JOIN d s ON s.date_id = c.scheduled_date_id
)
SELECT appointment_id, 'attended_without_date' AS rule FROM x WHERE att AND attended_date_id IS NULL
UNION ALL SELECT appointment_id, 'date_without_attendance' FROM x WHERE attended_date_id IS NOT NULL AND NOT att
UNION ALL SELECT appointment_id, 'request_after_schedule' FROM x WHERE req_on > sch_on
UNION ALL SELECT appointment_id, 'cancelled_without_reason' FROM x WHERE can AND reason_id IS NULL
UNION ALL SELECT appointment_id, 'reason_without_cancellation' FROM x WHERE reason_id IS NOT NULL AND NOT can
UNION ALL SELECT appointment_id, 'prescription_without_attendance' FROM x WHERE prescription_id IS NOT NULL AND NOT att
