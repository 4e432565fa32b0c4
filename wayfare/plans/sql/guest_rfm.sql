-- Recency (days since midnight of the last booking date), frequency and spend at 2023-01-01 UTC.
WITH bookings AS (SELECT DISTINCT * FROM hotel_reservations)
SELECT guest_id,
  (epoch_ms(TIMESTAMP '2023-01-01 00:00:00') - epoch_ms(CAST(max(date) AS TIMESTAMP)))
    / 86400000.0 AS recency,
  count(*) AS frequency,
  sum(prices) AS monetary
FROM bookings
GROUP BY guest_id
ORDER BY guest_id
