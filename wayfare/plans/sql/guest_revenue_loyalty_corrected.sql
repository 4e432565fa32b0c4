-- Per guest hotel + ticket (through the flight's passenger) + rental revenue; points once.
WITH bookings AS (SELECT DISTINCT * FROM hotel_reservations),
tickets AS (SELECT DISTINCT * FROM ticket_prices),
h AS (SELECT guest_id, sum(prices) AS s FROM bookings GROUP BY guest_id),
t AS (
  SELECT f.passenger_id AS guest_id, sum(tk.prices) AS s
  FROM tickets tk JOIN flights f ON tk.flight_id = f.flight_id
  GROUP BY f.passenger_id
),
r AS (SELECT guest_id, sum(prices) AS s FROM rent_reservations GROUP BY guest_id)
SELECT g.guest_id,
  g.first_name || ' ' || g.last_name AS guest_name,
  coalesce(h.s, 0) + coalesce(t.s, 0) + coalesce(r.s, 0) AS total_revenue,
  ul.activity AS total_loyalty_points
FROM guests g
LEFT JOIN h ON h.guest_id = g.guest_id
LEFT JOIN t ON t.guest_id = g.guest_id
LEFT JOIN r ON r.guest_id = g.guest_id
LEFT JOIN user_loyalty ul ON ul.guest_id = g.guest_id
ORDER BY total_revenue DESC
