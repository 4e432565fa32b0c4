-- Child key values without a parent row, per declared reference.
WITH clean_cars AS (
SELECT DISTINCT id, upper(state) AS state, year, manufacturer, model, condition, cylinders,
  fuel, odometer, paint_color, type
FROM vehicle_listings
WHERE id IS NOT NULL AND year IS NOT NULL AND odometer IS NOT NULL
  AND state IS NOT NULL AND state <> 'NA'
  AND manufacturer IS NOT NULL AND manufacturer <> 'NA'
  AND model IS NOT NULL AND model <> 'NA'
  AND condition IS NOT NULL AND condition <> 'NA'
  AND cylinders IS NOT NULL AND cylinders <> 'NA'
  AND fuel IS NOT NULL AND fuel <> 'NA'
  AND paint_color IS NOT NULL AND paint_color <> 'NA'
  AND type IS NOT NULL AND type <> 'NA'
)
SELECT 'rooms.hotel_id->hotel_review_feed.id' AS reference, hotel_id AS child_value, count(*) AS rows
FROM rooms WHERE hotel_id IS NOT NULL AND hotel_id NOT IN (SELECT id FROM hotel_review_feed WHERE id IS NOT NULL)
GROUP BY hotel_id
UNION ALL
SELECT 'hotel_reservations.guest_id->guests.guest_id' AS reference, guest_id AS child_value, count(*) AS rows
FROM hotel_reservations WHERE guest_id IS NOT NULL AND guest_id NOT IN (SELECT guest_id FROM guests WHERE guest_id IS NOT NULL)
GROUP BY guest_id
UNION ALL
SELECT 'rent_reservations.guest_id->guests.guest_id' AS reference, guest_id AS child_value, count(*) AS rows
FROM rent_reservations WHERE guest_id IS NOT NULL AND guest_id NOT IN (SELECT guest_id FROM guests WHERE guest_id IS NOT NULL)
GROUP BY guest_id
UNION ALL
SELECT 'rental_reviews.guest_id->guests.guest_id' AS reference, guest_id AS child_value, count(*) AS rows
FROM rental_reviews WHERE guest_id IS NOT NULL AND guest_id NOT IN (SELECT guest_id FROM guests WHERE guest_id IS NOT NULL)
GROUP BY guest_id
UNION ALL
SELECT 'flights.passenger_id->guests.guest_id' AS reference, passenger_id AS child_value, count(*) AS rows
FROM flights WHERE passenger_id IS NOT NULL AND passenger_id NOT IN (SELECT guest_id FROM guests WHERE guest_id IS NOT NULL)
GROUP BY passenger_id
UNION ALL
SELECT 'user_loyalty.guest_id->guests.guest_id' AS reference, guest_id AS child_value, count(*) AS rows
FROM user_loyalty WHERE guest_id IS NOT NULL AND guest_id NOT IN (SELECT guest_id FROM guests WHERE guest_id IS NOT NULL)
GROUP BY guest_id
UNION ALL
SELECT 'hotel_reservations.room_id->rooms.room_id' AS reference, room_id AS child_value, count(*) AS rows
FROM hotel_reservations WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT room_id FROM rooms WHERE room_id IS NOT NULL)
GROUP BY room_id
UNION ALL
SELECT 'rent_reservations.car_id->cars.car_id' AS reference, car_id AS child_value, count(*) AS rows
FROM rent_reservations WHERE car_id IS NOT NULL AND car_id NOT IN (SELECT car_id FROM (SELECT id AS car_id FROM clean_cars) WHERE car_id IS NOT NULL)
GROUP BY car_id
UNION ALL
SELECT 'ticket_prices.flight_id->flights.flight_id' AS reference, flight_id AS child_value, count(*) AS rows
FROM ticket_prices WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM flights WHERE flight_id IS NOT NULL)
GROUP BY flight_id
