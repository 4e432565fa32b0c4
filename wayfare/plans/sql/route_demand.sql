-- Tickets, revenue and mean price per (departure, destination, class).
WITH tickets AS (SELECT DISTINCT * FROM ticket_prices)
SELECT f.departure, f.destination, t.classes, count(*) AS tickets, sum(t.prices) AS revenue,
  avg(t.prices)::DOUBLE AS avg_price
FROM tickets t JOIN flights f ON t.flight_id = f.flight_id
GROUP BY f.departure, f.destination, t.classes
ORDER BY revenue DESC NULLS FIRST
