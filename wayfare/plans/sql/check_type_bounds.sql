-- Values over their declared text length or decimal range, per column.
SELECT 'guests' AS table_name, 'username' AS column_name, 'varchar(50)' AS declared_type, count(*) FILTER (WHERE length(username) > 50) AS violations FROM guests
UNION ALL
SELECT 'guests' AS table_name, 'first_name' AS column_name, 'varchar(50)' AS declared_type, count(*) FILTER (WHERE length(first_name) > 50) AS violations FROM guests
UNION ALL
SELECT 'guests' AS table_name, 'last_name' AS column_name, 'varchar(50)' AS declared_type, count(*) FILTER (WHERE length(last_name) > 50) AS violations FROM guests
UNION ALL
SELECT 'guests' AS table_name, 'nationality' AS column_name, 'varchar(50)' AS declared_type, count(*) FILTER (WHERE length(nationality) > 50) AS violations FROM guests
UNION ALL
SELECT 'guests' AS table_name, 'gender' AS column_name, 'varchar(10)' AS declared_type, count(*) FILTER (WHERE length(gender) > 10) AS violations FROM guests
UNION ALL
SELECT 'guests' AS table_name, 'email' AS column_name, 'varchar(100)' AS declared_type, count(*) FILTER (WHERE length(email) > 100) AS violations FROM guests
UNION ALL
SELECT 'guests' AS table_name, 'phone' AS column_name, 'varchar(20)' AS declared_type, count(*) FILTER (WHERE length(phone) > 20) AS violations FROM guests
UNION ALL
SELECT 'rooms' AS table_name, 'room_type' AS column_name, 'varchar(50)' AS declared_type, count(*) FILTER (WHERE length(room_type) > 50) AS violations FROM rooms
UNION ALL
SELECT 'user_loyalty' AS table_name, 'loyalty_group' AS column_name, 'varchar(50)' AS declared_type, count(*) FILTER (WHERE length(loyalty_group) > 50) AS violations FROM user_loyalty
UNION ALL
SELECT 'ticket_prices' AS table_name, 'classes' AS column_name, 'varchar(50)' AS declared_type, count(*) FILTER (WHERE length(classes) > 50) AS violations FROM ticket_prices
UNION ALL
SELECT 'flights' AS table_name, 'flight_no' AS column_name, 'varchar(20)' AS declared_type, count(*) FILTER (WHERE length(flight_no) > 20) AS violations FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'departure' AS column_name, 'varchar(100)' AS declared_type, count(*) FILTER (WHERE length(departure) > 100) AS violations FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'destination' AS column_name, 'varchar(100)' AS declared_type, count(*) FILTER (WHERE length(destination) > 100) AS violations FROM flights
UNION ALL
SELECT 'hotel_review_feed' AS table_name, 'name' AS column_name, 'varchar(100)' AS declared_type, count(*) FILTER (WHERE length(name) > 100) AS violations FROM hotel_review_feed
UNION ALL
SELECT 'hotel_review_feed' AS table_name, 'address' AS column_name, 'varchar(100)' AS declared_type, count(*) FILTER (WHERE length(address) > 100) AS violations FROM hotel_review_feed
UNION ALL
SELECT 'hotel_review_feed' AS table_name, 'city' AS column_name, 'varchar(50)' AS declared_type, count(*) FILTER (WHERE length(city) > 50) AS violations FROM hotel_review_feed
UNION ALL
SELECT 'hotel_review_feed' AS table_name, 'province' AS column_name, 'varchar(50)' AS declared_type, count(*) FILTER (WHERE length(province) > 50) AS violations FROM hotel_review_feed
UNION ALL
SELECT 'hotel_review_feed' AS table_name, 'country' AS column_name, 'varchar(50)' AS declared_type, count(*) FILTER (WHERE length(country) > 50) AS violations FROM hotel_review_feed
UNION ALL
SELECT 'hotel_review_feed' AS table_name, 'postal_code' AS column_name, 'varchar(10)' AS declared_type, count(*) FILTER (WHERE length(postal_code) > 10) AS violations FROM hotel_review_feed
UNION ALL
SELECT 'vehicle_listings' AS table_name, 'manufacturer' AS column_name, 'varchar(255)' AS declared_type, count(*) FILTER (WHERE length(manufacturer) > 255) AS violations FROM vehicle_listings
UNION ALL
SELECT 'vehicle_listings' AS table_name, 'model' AS column_name, 'varchar(255)' AS declared_type, count(*) FILTER (WHERE length(model) > 255) AS violations FROM vehicle_listings
UNION ALL
SELECT 'vehicle_listings' AS table_name, 'condition' AS column_name, 'varchar(255)' AS declared_type, count(*) FILTER (WHERE length(condition) > 255) AS violations FROM vehicle_listings
UNION ALL
SELECT 'vehicle_listings' AS table_name, 'cylinders' AS column_name, 'varchar(255)' AS declared_type, count(*) FILTER (WHERE length(cylinders) > 255) AS violations FROM vehicle_listings
UNION ALL
SELECT 'vehicle_listings' AS table_name, 'fuel' AS column_name, 'varchar(255)' AS declared_type, count(*) FILTER (WHERE length(fuel) > 255) AS violations FROM vehicle_listings
UNION ALL
SELECT 'vehicle_listings' AS table_name, 'paint_color' AS column_name, 'varchar(255)' AS declared_type, count(*) FILTER (WHERE length(paint_color) > 255) AS violations FROM vehicle_listings
UNION ALL
SELECT 'vehicle_listings' AS table_name, 'type' AS column_name, 'varchar(255)' AS declared_type, count(*) FILTER (WHERE length(type) > 255) AS violations FROM vehicle_listings
UNION ALL
SELECT 'hotel_review_feed', 'reviews_rating', 'decimal(2,1)', count(*) FILTER (WHERE abs(round(reviews_rating, 1)) >= 10) FROM hotel_review_feed
