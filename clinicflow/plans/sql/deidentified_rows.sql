-- The rows of the extract with the patient's document in the place of its pseudonym.
WITH cur AS (SELECT * FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
b AS (SELECT * FROM cur WHERE patient_id <> 99999999),
reg AS (
  SELECT patient_id, CASE WHEN count(locality_id) = count(*) AND min(locality_id) = max(locality_id) THEN min(locality_id) END AS loc,
    CASE WHEN count(birth_date_id) = count(*) AND min(birth_date_id) = max(birth_date_id) THEN min(birth_date_id) END AS born
  FROM patient GROUP BY 1
),
people AS (
  SELECT p.patient_id, (year(d.dt) // 10 * 10)::INTEGER AS decade, reg.loc
  FROM (SELECT DISTINCT patient_id FROM b) p LEFT JOIN reg ON reg.patient_id = p.patient_id LEFT JOIN d ON d.date_id = reg.born
),
coarser AS (SELECT patient_id, decade, CASE WHEN count(*) OVER (PARTITION BY decade, loc) >= 5 THEN loc END AS loc FROM people),
kept AS (SELECT * FROM coarser QUALIFY count(*) OVER (PARTITION BY decade, loc) >= 5)
SELECT b.patient_id, k.decade, k.loc, s.specialty_id, date_trunc('month', d.dt)::DATE AS scheduled_month,
  CASE lower(regexp_replace(b.status, '^\s+|\s+$', '', 'g')) WHEN 'atendido' THEN 'attended' WHEN 'ausente' THEN 'no_show'
    WHEN 'cancelado' THEN 'cancelled' ELSE 'other' END AS status_class
FROM b JOIN kept k ON k.patient_id = b.patient_id LEFT JOIN doctor_specialty s ON s.doctor_specialty_id = b.doctor_specialty_id
LEFT JOIN d ON d.date_id = b.scheduled_date_id
