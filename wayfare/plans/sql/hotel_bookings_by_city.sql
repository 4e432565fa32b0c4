-- Every booking in the feed's most frequent city, with hotel name and room type.
WITH bookings AS (SELECT DISTINCT * FROM hotel_reservations),
hotels AS (SELECT DISTINCT id, name, city FROM hotel_review_feed),
target AS (
  SELECT city FROM hotel_review_feed WHERE city IS NOT NULL
  GROUP BY city ORDER BY count(*) DESC, city LIMIT 1
)
SELECT h.name AS hotel_name, b.date, b.nights, b.prices AS price, r.room_type
FROM bookings b
JOIN rooms r ON b.room_id = r.room_id
JOIN hotels h ON r.hotel_id = h.id
WHERE h.city = (SELECT city FROM target)
