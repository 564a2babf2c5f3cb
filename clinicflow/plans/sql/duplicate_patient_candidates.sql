WITH p AS (
  SELECT p.patient_id,
    trim(regexp_replace(lower(strip_accents(p.first_name)), '\s+', ' ', 'g')) || '|' ||
    trim(regexp_replace(lower(strip_accents(p.last_name)), '\s+', ' ', 'g')) || '|' ||
    strftime(try(make_date(f.year, f.month, f.day)), '%Y-%m-%d') AS match_key
  FROM patient p JOIN calendar_day f ON f.date_id = p.birth_date_id
  WHERE p.first_name IS NOT NULL AND p.last_name IS NOT NULL AND p.patient_id <> 99999999
    AND try(make_date(f.year, f.month, f.day)) IS NOT NULL
)
SELECT match_key, list_sort(list(DISTINCT patient_id)) AS patient_ids, count(DISTINCT patient_id)::BIGINT AS patients
FROM p GROUP BY match_key HAVING count(DISTINCT patient_id) >= 2
