-- Distinct review-feed rows with the number of copies of each.
SELECT *, count(*) AS copies FROM hotel_review_feed GROUP BY ALL
