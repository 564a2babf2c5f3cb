WITH l AS (SELECT DISTINCT * FROM prescription_line),
m AS (SELECT medication_id, count(*) AS lines, coalesce(sum(price), 0) AS spend FROM l WHERE medication_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY spend DESC, medication_id) AS rk FROM m)
SELECT rk::INTEGER AS rank, r.medication_id, md.medication, lines::BIGINT AS lines, spend::BIGINT AS spend
FROM r LEFT JOIN medication md ON md.medication_id = r.medication_id WHERE rk <= 20
