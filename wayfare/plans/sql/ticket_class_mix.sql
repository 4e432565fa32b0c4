-- Tickets per loyalty group and class, and their percentage of the group.
WITH tickets AS (SELECT DISTINCT * FROM ticket_prices)
SELECT ul.loyalty_group, t.classes, count(*) AS total_tickets,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY ul.loyalty_group) * 100 AS percentage
FROM tickets t
JOIN flights f ON t.flight_id = f.flight_id
JOIN guests g ON f.passenger_id = g.guest_id
JOIN user_loyalty ul ON g.guest_id = ul.guest_id
GROUP BY ul.loyalty_group, t.classes
ORDER BY 1, 2
