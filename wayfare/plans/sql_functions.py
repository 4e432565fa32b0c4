"""SQL table functions over the travel tables.

Registers ``hotel_bookings_by_city(p_city)``, ``cheapest_hotel_booking(p_date,
p_city)`` and ``guest_revenue_loyalty()`` as temporary SQL table functions,
so SQL users can call them like the stored functions of a database.
Parameters carry a ``p_`` prefix so that no column of the same name can
shadow them inside the body. The cheapest booking is picked with
``row_number()`` over (city, date) rather than ``ORDER BY ... LIMIT 1``, which
stays correct when the function is called once per row of another table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.plans.jobs import top_city
from wayfare.plans.travel import TravelTables

VIEWS = ["hotel_reservations", "rooms", "hotel_review_feed", "guests", "ticket_prices",
         "rent_reservations", "user_loyalty"]

HOTEL_BOOKINGS_BY_CITY = """
CREATE OR REPLACE TEMPORARY FUNCTION hotel_bookings_by_city(p_city STRING)
RETURNS TABLE (hotel_name STRING, date DATE, nights INT, price DECIMAL(10,2), room_type STRING)
RETURN
SELECT name, date, nights, prices, room_type
FROM (
  SELECT DISTINCT b.id, b.room_id, h.id AS hotel_id, h.name, b.date, b.nights, b.prices, r.room_type
  FROM hotel_reservations b
  JOIN rooms r ON b.room_id = r.room_id
  JOIN (SELECT DISTINCT id, name, city FROM hotel_review_feed) h ON r.hotel_id = h.id
  WHERE h.city = p_city
)
"""

CHEAPEST_HOTEL_BOOKING = """
CREATE OR REPLACE TEMPORARY FUNCTION cheapest_hotel_booking(p_date DATE, p_city STRING)
RETURNS TABLE (reservation_id BIGINT, hotel_name STRING, city STRING, reservation_date DATE,
               nights INT, prices DECIMAL(10,2), room_type STRING)
RETURN
SELECT reservation_id, hotel_name, city, reservation_date, nights, prices, room_type
FROM (
  SELECT b.id AS reservation_id, h.name AS hotel_name, h.city, b.date AS reservation_date,
         b.nights, b.prices, r.room_type,
         row_number() OVER (PARTITION BY h.city, b.date
                            ORDER BY b.prices ASC NULLS LAST, b.id, h.name) AS pick
  FROM hotel_reservations b
  JOIN rooms r ON b.room_id = r.room_id
  JOIN (SELECT DISTINCT id, name, city FROM hotel_review_feed) h ON r.hotel_id = h.id
  WHERE b.date = p_date AND h.city = p_city
)
WHERE pick = 1
"""

GUEST_REVENUE_LOYALTY = """
CREATE OR REPLACE TEMPORARY FUNCTION guest_revenue_loyalty()
RETURNS TABLE (guest_id BIGINT, guest_name STRING, total_revenue DECIMAL(38,2),
               total_loyalty_points DECIMAL(38,2))
RETURN
SELECT g.guest_id,
       concat(g.first_name, ' ', g.last_name),
       CAST(hs * tn * rn + ts * hn * rn + rs * hn * tn AS DECIMAL(38,2)),
       CAST(ul.activity * hn * tn * rn AS DECIMAL(38,2))
FROM (
  SELECT g.guest_id, g.first_name, g.last_name, h.s AS hs, t.s AS ts, r.s AS rs,
         CAST(greatest(coalesce(h.n, 0), 1) AS DECIMAL(20,0)) AS hn,
         CAST(greatest(coalesce(t.n, 0), 1) AS DECIMAL(20,0)) AS tn,
         CAST(greatest(coalesce(r.n, 0), 1) AS DECIMAL(20,0)) AS rn
  FROM guests g
  LEFT JOIN (SELECT guest_id, count(*) AS n, sum(prices) AS s
             FROM (SELECT DISTINCT id, guest_id, prices FROM hotel_reservations)
             GROUP BY guest_id) h ON h.guest_id = g.guest_id
  LEFT JOIN (SELECT reservation_id, count(*) AS n, sum(prices) AS s
             FROM (SELECT DISTINCT ticket_id, reservation_id, prices FROM ticket_prices)
             GROUP BY reservation_id) t ON t.reservation_id = g.guest_id
  LEFT JOIN (SELECT guest_id, count(*) AS n, sum(prices) AS s
             FROM rent_reservations GROUP BY guest_id) r ON r.guest_id = g.guest_id
) g
LEFT JOIN user_loyalty ul ON ul.guest_id = g.guest_id
"""


def register_travel_functions(spark: SparkSession, folder: str) -> None:
    """Expose the tables of ``folder`` as views and register the three functions."""
    t = TravelTables(spark, folder)
    for name in VIEWS:
        t(name).createOrReplaceTempView(name)
    for ddl in (HOTEL_BOOKINGS_BY_CITY, CHEAPEST_HOTEL_BOOKING, GUEST_REVENUE_LOYALTY):
        spark.sql(ddl)


def register_sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Register the functions and list the bookings of the most frequent city."""
    register_travel_functions(spark, folder)
    return spark.sql("SELECT * FROM hotel_bookings_by_city(:city)",
                     args={"city": top_city(spark, folder)})
