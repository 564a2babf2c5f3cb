WITH v AS (SELECT *, count(*) AS n FROM patient GROUP BY ALL),
g AS (
  SELECT patient_id, sum(n) AS registrations, count(*) AS versions,
    count(DISTINCT locality_id) + max((locality_id IS NULL)::INT) AS n1,
    count(DISTINCT first_name) + max((first_name IS NULL)::INT) AS n2,
    count(DISTINCT last_name) + max((last_name IS NULL)::INT) AS n3,
    count(DISTINCT birth_date_id) + max((birth_date_id IS NULL)::INT) AS n4,
    count(DISTINCT insured) + max((insured IS NULL)::INT) AS n5
  FROM v GROUP BY patient_id
)
SELECT patient_id, registrations::BIGINT AS registrations, versions::BIGINT AS versions,
  list_filter([CASE WHEN n1 > 1 THEN 'locality_id' END, CASE WHEN n2 > 1 THEN 'first_name' END,
    CASE WHEN n3 > 1 THEN 'last_name' END, CASE WHEN n4 > 1 THEN 'birth_date_id' END,
    CASE WHEN n5 > 1 THEN 'insured' END], lambda x: x IS NOT NULL) AS differing
FROM g WHERE versions > 1
