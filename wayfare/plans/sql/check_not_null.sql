-- Null counts of each NOT NULL column.
SELECT 'guests' AS table_name, 'phone' AS column_name, count(*) FILTER (WHERE phone IS NULL) AS null_rows FROM guests
UNION ALL
SELECT 'hotel_reservations' AS table_name, 'reservation_id' AS column_name, count(*) FILTER (WHERE reservation_id IS NULL) AS null_rows FROM hotel_reservations
UNION ALL
SELECT 'rent_reservations' AS table_name, 'reservation_id' AS column_name, count(*) FILTER (WHERE reservation_id IS NULL) AS null_rows FROM rent_reservations
UNION ALL
SELECT 'ticket_prices' AS table_name, 'reservation_id' AS column_name, count(*) FILTER (WHERE reservation_id IS NULL) AS null_rows FROM ticket_prices
