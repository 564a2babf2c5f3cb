WITH l AS (SELECT DISTINCT * FROM prescription_line),
k AS (SELECT * FROM l WHERE medication_id IS NOT NULL AND price IS NOT NULL),
m AS (SELECT medication_id, median(price)::DOUBLE AS med FROM k GROUP BY 1)
SELECT k.line_id, k.prescription_id, k.medication_id, k.price, m.med AS median_price
FROM k JOIN m ON m.medication_id = k.medication_id WHERE k.price > m.med * 3 OR k.price < m.med / 3
