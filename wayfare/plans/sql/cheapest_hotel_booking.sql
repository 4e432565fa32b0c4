-- Cheapest booking on the busiest booking day of the feed's most frequent city.
WITH bookings AS (SELECT DISTINCT * FROM hotel_reservations),
hotels AS (SELECT DISTINCT id, name, city FROM hotel_review_feed),
p_city AS (
  SELECT city FROM hotel_review_feed WHERE city IS NOT NULL
  GROUP BY city ORDER BY count(*) DESC, city LIMIT 1
),
candidates AS (
  SELECT b.id, h.name, h.city, b.date, b.nights, b.prices, r.room_type
  FROM bookings b
  JOIN rooms r ON b.room_id = r.room_id
  JOIN hotels h ON r.hotel_id = h.id
  WHERE h.city = (SELECT city FROM p_city)
),
p_date AS (
  SELECT date FROM candidates WHERE date IS NOT NULL
  GROUP BY date ORDER BY count(DISTINCT id) DESC, date LIMIT 1
)
SELECT id AS reservation_id, name AS hotel_name, city, date AS reservation_date, nights,
  prices, room_type
FROM candidates
WHERE date = (SELECT date FROM p_date)
ORDER BY prices ASC NULLS LAST, id, name
LIMIT 1
