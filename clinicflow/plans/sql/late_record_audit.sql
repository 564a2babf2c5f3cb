WITH a AS (
  SELECT t.appointment_id, t.recorded_at, try(make_date(f.year, f.month, f.day)) AS scheduled_on, t.status
  FROM appointment t JOIN calendar_day f ON f.date_id = t.scheduled_date_id
)
SELECT appointment_id, recorded_at, scheduled_on,
  (DATE '1970-01-01' + (epoch_us(recorded_at) // 86400000000)::INTEGER - scheduled_on)::INTEGER AS lateness_days, status
FROM a
WHERE scheduled_on IS NOT NULL AND (DATE '1970-01-01' + (epoch_us(recorded_at) // 86400000000)::INTEGER - scheduled_on) > 30
