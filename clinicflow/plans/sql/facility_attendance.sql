SELECT d.facility, count(t.appointment_id)::BIGINT AS attended
FROM appointment t JOIN facility d ON d.facility_id = t.facility_id
WHERE t.status = 'Atendido'
GROUP BY d.facility
ORDER BY attended DESC, facility
