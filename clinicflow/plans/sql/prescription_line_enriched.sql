SELECT l.line_id, l.prescription_id, l.medication_id, l.price, try(make_date(f.year, f.month, f.day)) AS prescribed_on,
  f.year::INTEGER AS prescribed_year, f.month::INTEGER AS prescribed_month, m.medication, m.current_price,
  m.current_price - l.price AS price_gap
FROM (SELECT DISTINCT * FROM prescription_line) l
LEFT JOIN prescription r ON r.prescription_id = l.prescription_id
LEFT JOIN calendar_day f ON f.date_id = r.prescribed_date_id
LEFT JOIN medication m ON m.medication_id = l.medication_id
