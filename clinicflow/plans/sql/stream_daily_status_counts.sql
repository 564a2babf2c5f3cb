WITH cur AS (SELECT * FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
x AS (
  SELECT try(make_date(f.year, f.month, f.day)) AS scheduled_on,
    CASE WHEN c.status IS NULL THEN 'unknown'
      WHEN lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) = 'atendido' THEN 'attended'
      WHEN lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) = 'ausente' THEN 'no_show'
      WHEN lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) = 'cancelado' THEN 'cancelled'
      WHEN lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) = 'pendiente' THEN 'pending'
      WHEN lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) = 'reprogramado' THEN 'rescheduled'
      ELSE 'other' END AS status_class
  FROM cur c LEFT JOIN calendar_day f ON f.date_id = c.scheduled_date_id
)
SELECT scheduled_on, status_class, count(*)::BIGINT AS appointments FROM x GROUP BY ALL
