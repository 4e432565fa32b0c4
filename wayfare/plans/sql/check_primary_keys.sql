-- Null and repeated primary-key values of each table.
SELECT 'guests' AS table_name, CAST(NULL AS VARCHAR) AS key_value, 'null' AS reason, count(*) AS rows
FROM guests WHERE guest_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'guests', CAST(guest_id AS VARCHAR), 'duplicate', count(*)
FROM guests WHERE guest_id IS NOT NULL GROUP BY guest_id HAVING count(*) > 1
UNION ALL
SELECT 'user_loyalty' AS table_name, CAST(NULL AS VARCHAR) AS key_value, 'null' AS reason, count(*) AS rows
FROM user_loyalty WHERE guest_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'user_loyalty', CAST(guest_id AS VARCHAR), 'duplicate', count(*)
FROM user_loyalty WHERE guest_id IS NOT NULL GROUP BY guest_id HAVING count(*) > 1
UNION ALL
SELECT 'rooms' AS table_name, CAST(NULL AS VARCHAR) AS key_value, 'null' AS reason, count(*) AS rows
FROM rooms WHERE room_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'rooms', CAST(room_id AS VARCHAR), 'duplicate', count(*)
FROM rooms WHERE room_id IS NOT NULL GROUP BY room_id HAVING count(*) > 1
UNION ALL
SELECT 'hotel_reservations' AS table_name, CAST(NULL AS VARCHAR) AS key_value, 'null' AS reason, count(*) AS rows
FROM hotel_reservations WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'hotel_reservations', CAST(id AS VARCHAR), 'duplicate', count(*)
FROM hotel_reservations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'rent_reservations' AS table_name, CAST(NULL AS VARCHAR) AS key_value, 'null' AS reason, count(*) AS rows
FROM rent_reservations WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'rent_reservations', CAST(id AS VARCHAR), 'duplicate', count(*)
FROM rent_reservations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'flights' AS table_name, CAST(NULL AS VARCHAR) AS key_value, 'null' AS reason, count(*) AS rows
FROM flights WHERE flight_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'flights', CAST(flight_id AS VARCHAR), 'duplicate', count(*)
FROM flights WHERE flight_id IS NOT NULL GROUP BY flight_id HAVING count(*) > 1
UNION ALL
SELECT 'ticket_prices' AS table_name, CAST(NULL AS VARCHAR) AS key_value, 'null' AS reason, count(*) AS rows
FROM ticket_prices WHERE ticket_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'ticket_prices', CAST(ticket_id AS VARCHAR), 'duplicate', count(*)
FROM ticket_prices WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1
UNION ALL
SELECT 'rental_reviews' AS table_name, CAST(NULL AS VARCHAR) AS key_value, 'null' AS reason, count(*) AS rows
FROM rental_reviews WHERE guest_id IS NULL OR car_id IS NULL OR date IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'rental_reviews', CAST(guest_id AS VARCHAR) || '|' || CAST(car_id AS VARCHAR) || '|' || strftime(date, '%Y-%m-%d'), 'duplicate', count(*)
FROM rental_reviews WHERE guest_id IS NOT NULL AND car_id IS NOT NULL AND date IS NOT NULL GROUP BY guest_id, car_id, date HAVING count(*) > 1
UNION ALL
SELECT 'vehicle_listings' AS table_name, CAST(NULL AS VARCHAR) AS key_value, 'null' AS reason, count(*) AS rows
FROM vehicle_listings WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'vehicle_listings', CAST(id AS VARCHAR), 'duplicate', count(*)
FROM vehicle_listings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
