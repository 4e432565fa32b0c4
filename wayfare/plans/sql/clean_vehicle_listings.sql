-- Complete listing rows reduced to the eleven car columns, state upper-cased, repeats once.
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
