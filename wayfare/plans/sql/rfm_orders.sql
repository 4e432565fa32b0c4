-- Recency, frequency and monetary value of each customer's orders at 2002-01-01 12:00 UTC.
SELECT o_custkey AS customer_key,
  (epoch_ms(TIMESTAMP '2002-01-01 12:00:00')
    - epoch_ms(CAST(max(CAST(o_orderdate AS DATE)) AS TIMESTAMP))) / 86400000.0 AS recency,
  count(*) AS frequency,
  sum(o_totalprice) AS monetary
FROM orders
GROUP BY o_custkey
