-- Each rental review phrase with its flight-review score and its row count.
SELECT reviews,
  CASE reviews WHEN 'Great experience!' THEN 5 WHEN 'Good service' THEN 4
    WHEN 'Average' THEN 3 WHEN 'Poor experience' THEN 1 END AS score,
  count(*) AS rows
FROM rental_reviews GROUP BY reviews
