SELECT DISTINCT * FROM payment WHERE payment_id IS NOT NULL
