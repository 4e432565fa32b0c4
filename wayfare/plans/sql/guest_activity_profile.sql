-- One profile row per guest: service counts, combination, tier and corrected revenue.
WITH bookings AS (SELECT DISTINCT * FROM hotel_reservations),
tickets AS (SELECT DISTINCT * FROM ticket_prices),
hb AS (SELECT guest_id, count(*) AS n, sum(prices) AS s FROM bookings GROUP BY guest_id),
rn AS (SELECT guest_id, count(*) AS n, sum(prices) AS s FROM rent_reservations GROUP BY guest_id),
fl AS (SELECT passenger_id AS guest_id, count(*) AS n FROM flights GROUP BY passenger_id),
tk AS (
  SELECT f.passenger_id AS guest_id, sum(t.prices) AS s
  FROM tickets t JOIN flights f ON t.flight_id = f.flight_id
  GROUP BY f.passenger_id
),
p AS (
  SELECT g.guest_id, coalesce(hb.n, 0) AS hotel_bookings, coalesce(rn.n, 0) AS rentals,
    coalesce(fl.n, 0) AS flights, ul.loyalty_group,
    coalesce(hb.s, 0) + coalesce(tk.s, 0) + coalesce(rn.s, 0) AS total_revenue
  FROM guests g
  LEFT JOIN hb ON hb.guest_id = g.guest_id
  LEFT JOIN rn ON rn.guest_id = g.guest_id
  LEFT JOIN fl ON fl.guest_id = g.guest_id
  LEFT JOIN tk ON tk.guest_id = g.guest_id
  LEFT JOIN user_loyalty ul ON ul.guest_id = g.guest_id
)
SELECT guest_id, hotel_bookings, rentals, flights,
  CASE
    WHEN hotel_bookings > 0 AND rentals = 0 AND flights = 0 THEN 'Hotel Only'
    WHEN hotel_bookings = 0 AND rentals > 0 AND flights = 0 THEN 'Rent Only'
    WHEN hotel_bookings = 0 AND rentals = 0 AND flights > 0 THEN 'Flight Only'
    WHEN hotel_bookings > 0 AND rentals > 0 AND flights = 0 THEN 'Hotel & Rent'
    WHEN hotel_bookings > 0 AND rentals = 0 AND flights > 0 THEN 'Hotel & Flight'
    WHEN hotel_bookings = 0 AND rentals > 0 AND flights > 0 THEN 'Rent & Flight'
    WHEN hotel_bookings > 0 AND rentals > 0 AND flights > 0 THEN 'All Activities'
  END AS activity_type,
  loyalty_group, total_revenue
FROM p
