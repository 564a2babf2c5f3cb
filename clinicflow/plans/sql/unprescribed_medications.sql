SELECT * FROM medication m
WHERE NOT EXISTS (SELECT 1 FROM prescription_line i WHERE i.medication_id = m.medication_id)
