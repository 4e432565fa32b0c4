-- Raw text values that will not convert to their date, timestamp or time type.
SELECT 'hotel_review_feed' AS table_name, 'reviews_date' AS column_name, reviews_date AS raw_value,
  count(*) AS rows
FROM hotel_review_feed
WHERE reviews_date IS NOT NULL AND NOT coalesce(
  regexp_full_match(reviews_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
  AND try_strptime(reviews_date, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL, false)
GROUP BY reviews_date
UNION ALL
SELECT 'vehicle_listings', 'posting_date', posting_date, count(*)
FROM vehicle_listings
WHERE posting_date IS NOT NULL AND NOT coalesce(
  regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}')
  AND try_strptime(posting_date, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL, false)
GROUP BY posting_date
UNION ALL
SELECT 'flights', 'take_off', take_off, count(*)
FROM flights
WHERE take_off IS NOT NULL AND NOT regexp_full_match(take_off, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY take_off
UNION ALL
SELECT 'flights', 'landing', landing, count(*)
FROM flights
WHERE landing IS NOT NULL AND NOT regexp_full_match(landing, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY landing
