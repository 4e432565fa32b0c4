-- The cheapest booking of every (city, date) that has one.
WITH bookings AS (SELECT DISTINCT * FROM hotel_reservations),
hotels AS (SELECT DISTINCT id, name, city FROM hotel_review_feed),
candidates AS (
  SELECT h.city, b.date AS reservation_date, b.id AS reservation_id, h.name AS hotel_name,
    b.nights, b.prices, r.room_type
  FROM bookings b
  JOIN rooms r ON b.room_id = r.room_id
  JOIN hotels h ON r.hotel_id = h.id
  WHERE h.city IS NOT NULL AND b.date IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, reservation_date
                               ORDER BY prices ASC NULLS LAST, reservation_id, hotel_name) AS rn
  FROM candidates
)
SELECT city, reservation_date, reservation_id, hotel_name, nights, prices, room_type
FROM ranked WHERE rn = 1
