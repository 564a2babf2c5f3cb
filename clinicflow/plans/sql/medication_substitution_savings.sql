WITH named AS (
  SELECT medication_id, current_price, trim(regexp_replace(lower(strip_accents(medication)), '\s+', ' ', 'g')) AS name
  FROM medication WHERE current_price IS NOT NULL
),
parts AS (
  SELECT medication_id, current_price, regexp_extract(name, '^(.*?)(\d+(?:[.,]\d+)?) ?(mg|mcg|g|ml|%)(?:[^\pL]|$)', ['stem', 'number', 'unit']) AS p FROM named
),
kinds AS (
  SELECT medication_id, current_price, trim(p.stem) AS stem, replace(p.number, ',', '.') || p.unit AS strength FROM parts
  WHERE p.unit <> '' AND trim(p.stem) <> ''
),
best AS (
  SELECT *, first_value(medication_id) OVER w AS substitute_id, first_value(current_price) OVER w AS lowest
  FROM kinds WINDOW w AS (PARTITION BY stem, strength ORDER BY current_price, medication_id)
)
SELECT b.medication_id, b.substitute_id, count(*)::BIGINT AS lines, (count(*) * b.current_price)::BIGINT AS spend,
  (count(*) * (b.current_price - b.lowest))::BIGINT AS saving
FROM best b JOIN (SELECT DISTINCT * FROM prescription_line) l ON l.medication_id = b.medication_id
WHERE b.lowest < b.current_price GROUP BY b.medication_id, b.substitute_id, b.current_price, b.lowest
