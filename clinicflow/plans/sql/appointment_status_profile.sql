WITH m AS (SELECT appointment_id, max(recorded_at) AS mx FROM appointment GROUP BY appointment_id),
cur AS (
  SELECT a.status, count(*) AS n FROM appointment a
  JOIN m ON m.appointment_id = a.appointment_id AND m.mx = a.recorded_at GROUP BY a.status
), al AS (SELECT status, count(*) AS n FROM appointment GROUP BY status)
SELECT al.status, al.n::BIGINT AS rows, coalesce(cur.n, 0)::BIGINT AS current_rows,
  CASE WHEN al.status IS NULL THEN 'unknown'
       WHEN lower(regexp_replace(al.status, '^\s+|\s+$', '', 'g')) = 'atendido' THEN 'attended'
       WHEN lower(regexp_replace(al.status, '^\s+|\s+$', '', 'g')) = 'ausente' THEN 'no_show'
       WHEN lower(regexp_replace(al.status, '^\s+|\s+$', '', 'g')) = 'cancelado' THEN 'cancelled'
       WHEN lower(regexp_replace(al.status, '^\s+|\s+$', '', 'g')) = 'pendiente' THEN 'pending'
       WHEN lower(regexp_replace(al.status, '^\s+|\s+$', '', 'g')) = 'reprogramado' THEN 'rescheduled'
       ELSE 'other' END AS status_class
FROM al LEFT JOIN cur ON cur.status IS NOT DISTINCT FROM al.status
