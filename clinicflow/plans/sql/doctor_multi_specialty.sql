SELECT doctor_id, count(DISTINCT specialty_id)::BIGINT AS specialties,
  list_sort(list(DISTINCT specialty_id) FILTER (WHERE specialty_id IS NOT NULL)) AS specialty_ids,
  count(*)::BIGINT AS enrolments
FROM doctor_specialty WHERE doctor_id IS NOT NULL
GROUP BY doctor_id HAVING count(DISTINCT specialty_id) >= 2
