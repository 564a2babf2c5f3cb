WITH d AS (SELECT date_id, try(make_date(year, month, day)) AS dt FROM calendar_day),
p AS (SELECT DISTINCT * FROM payment),
x AS (
  SELECT p.*, pd.dt AS paid_on, rd.dt AS rx_on, r.prescription_id AS known
  FROM p LEFT JOIN d pd ON pd.date_id = p.paid_date_id
  LEFT JOIN prescription r ON r.prescription_id = p.prescription_id
  LEFT JOIN d rd ON rd.date_id = r.prescribed_date_id
)
SELECT payment_id, 'null_amount' AS rule FROM x WHERE amount IS NULL
UNION ALL SELECT payment_id, 'negative_amount' FROM x WHERE amount < 0
UNION ALL SELECT payment_id, 'zero_amount' FROM x WHERE amount = 0
UNION ALL SELECT payment_id, 'no_date' FROM x WHERE paid_on IS NULL
UNION ALL SELECT payment_id, 'unknown_prescription' FROM x WHERE known IS NULL
UNION ALL SELECT payment_id, 'before_prescription' FROM x WHERE paid_on < rx_on
