-- Reviews, mean rating and reviews first seen over 30 days late, per hotel and review month.
WITH parsed AS (
  SELECT id, reviews_date, reviews_text, reviews_rating,
    CASE WHEN regexp_full_match(reviews_date,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}Z')
         THEN try_strptime(reviews_date, '%Y-%m-%dT%H:%M:%S.%gZ') END AS review_time,
    list_min(list_transform(string_split(reviews_date_seen, ','),
      lambda s: CASE WHEN regexp_full_match(s,
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}Z')
                THEN try_strptime(s, '%Y-%m-%dT%H:%M:%S.%gZ') END)) AS seen
  FROM hotel_review_feed
),
reviews AS (
  SELECT id, reviews_date, reviews_text, reviews_rating, any_value(review_time) AS review_time,
    min(seen) AS first_seen
  FROM parsed GROUP BY id, reviews_date, reviews_text, reviews_rating
)
SELECT id AS hotel_id, CAST(date_trunc('month', review_time) AS DATE) AS review_month,
  count(*) AS reviews, avg(reviews_rating) AS avg_rating,
  count(*) FILTER (WHERE first_seen > review_time + INTERVAL 30 DAY) AS late_reviews
FROM reviews
WHERE review_time IS NOT NULL
GROUP BY 1, 2
