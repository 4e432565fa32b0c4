-- Booked room-nights per hotel and arrival month against rooms x days in the month.
WITH bookings AS (SELECT DISTINCT * FROM hotel_reservations WHERE date IS NOT NULL),
capacity AS (SELECT hotel_id, count(*) AS rooms FROM rooms WHERE hotel_id IS NOT NULL GROUP BY hotel_id),
per_hotel AS (
  SELECT r.hotel_id, CAST(date_trunc('month', b.date) AS DATE) AS month,
    count(*) AS bookings, coalesce(sum(b.nights), 0) AS booked_nights
  FROM bookings b JOIN rooms r ON b.room_id = r.room_id
  WHERE r.hotel_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT p.hotel_id, p.month, p.bookings, p.booked_nights, c.rooms,
  p.booked_nights::DOUBLE / (c.rooms * day(last_day(p.month))) * 100 AS occupancy_rate
FROM per_hotel p JOIN capacity c ON p.hotel_id = c.hotel_id
