SELECT 'specialty' AS dimension, trim(regexp_replace(lower(strip_accents(specialty)), '\s+', ' ', 'g')) AS normalized_name, list_sort(list(DISTINCT specialty_id)) AS ids,
  list_sort(list(DISTINCT specialty)) AS names
FROM specialty WHERE specialty IS NOT NULL GROUP BY 2 HAVING count(DISTINCT specialty_id) >= 2
UNION ALL
SELECT 'facility' AS dimension, trim(regexp_replace(lower(strip_accents(facility)), '\s+', ' ', 'g')) AS normalized_name, list_sort(list(DISTINCT facility_id)) AS ids,
  list_sort(list(DISTINCT facility)) AS names
FROM facility WHERE facility IS NOT NULL GROUP BY 2 HAVING count(DISTINCT facility_id) >= 2
UNION ALL
SELECT 'locality' AS dimension, trim(regexp_replace(lower(strip_accents(locality)), '\s+', ' ', 'g')) AS normalized_name, list_sort(list(DISTINCT locality_id)) AS ids,
  list_sort(list(DISTINCT locality)) AS names
FROM locality WHERE locality IS NOT NULL GROUP BY 2 HAVING count(DISTINCT locality_id) >= 2
UNION ALL
SELECT 'medication' AS dimension, trim(regexp_replace(lower(strip_accents(medication)), '\s+', ' ', 'g')) AS normalized_name, list_sort(list(DISTINCT medication_id)) AS ids,
  list_sort(list(DISTINCT medication)) AS names
FROM medication WHERE medication IS NOT NULL GROUP BY 2 HAVING count(DISTINCT medication_id) >= 2
UNION ALL
SELECT 'cancellation_reason' AS dimension, trim(regexp_replace(lower(strip_accents(reason)), '\s+', ' ', 'g')) AS normalized_name, list_sort(list(DISTINCT reason_id)) AS ids,
  list_sort(list(DISTINCT reason)) AS names
FROM cancellation_reason WHERE reason IS NOT NULL GROUP BY 2 HAVING count(DISTINCT reason_id) >= 2
