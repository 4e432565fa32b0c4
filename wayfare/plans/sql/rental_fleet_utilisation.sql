-- Rentals, rented days, distinct cars and revenue per rental company (state) and month.
WITH clean AS (
  SELECT DISTINCT id, upper(state) AS state FROM vehicle_listings
  WHERE id IS NOT NULL AND year IS NOT NULL AND odometer IS NOT NULL
    AND state IS NOT NULL AND state <> 'NA'
    AND manufacturer IS NOT NULL AND manufacturer <> 'NA'
    AND model IS NOT NULL AND model <> 'NA'
    AND condition IS NOT NULL AND condition <> 'NA'
    AND cylinders IS NOT NULL AND cylinders <> 'NA'
    AND fuel IS NOT NULL AND fuel <> 'NA'
    AND paint_color IS NOT NULL AND paint_color <> 'NA'
    AND type IS NOT NULL AND type <> 'NA'
),
companies AS (SELECT state, row_number() OVER (ORDER BY state) AS car_company_id
              FROM (SELECT DISTINCT state FROM clean))
SELECT co.car_company_id, co.state, CAST(date_trunc('month', r.date) AS DATE) AS month,
  count(*) AS rentals, coalesce(sum(r.duration), 0) AS rented_days,
  count(DISTINCT r.car_id) AS cars_rented, sum(r.prices) AS revenue
FROM rent_reservations r
JOIN clean c ON r.car_id = c.id
JOIN companies co ON co.state = c.state
WHERE r.date IS NOT NULL
GROUP BY 1, 2, 3
