-- Mean review rating and booking revenue of every reviewed hotel.
WITH reviews AS (
  SELECT DISTINCT id, reviews_date, reviews_text, reviews_rating FROM hotel_review_feed
),
ratings AS (SELECT id, avg(reviews_rating) AS avg_rating FROM reviews GROUP BY id),
hotels AS (SELECT DISTINCT id, name FROM hotel_review_feed),
bookings AS (SELECT DISTINCT * FROM hotel_reservations),
revenue AS (
  SELECT r.hotel_id, sum(b.prices) AS revenue
  FROM bookings b JOIN rooms r ON b.room_id = r.room_id
  GROUP BY r.hotel_id
)
SELECT h.id AS hotel_id, h.name, ra.avg_rating, coalesce(rv.revenue, 0) AS total_revenue
FROM hotels h
JOIN ratings ra ON h.id = ra.id
LEFT JOIN revenue rv ON rv.hotel_id = h.id
ORDER BY total_revenue DESC
