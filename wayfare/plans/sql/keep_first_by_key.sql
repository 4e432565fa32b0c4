-- The fare row with the smallest row_index of each airline.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY airline ORDER BY row_index) AS rn FROM fare_feed
) WHERE rn = 1
