-- Distinct listing ids numbered 1..n in ascending order.
SELECT id, row_number() OVER (ORDER BY id) AS dense_id
FROM (SELECT DISTINCT id FROM vehicle_listings)
