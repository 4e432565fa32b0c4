-- Bookings that break the hotel_reservations constraints, with sorted reason codes.
WITH d AS (SELECT DISTINCT * FROM hotel_reservations),
ids AS (SELECT id, count(*) AS n FROM d GROUP BY id),
flagged AS (
  SELECT d.id,
    list_filter([
      CASE WHEN d.reservation_id IS NULL THEN 'null_reservation_id' END,
      CASE WHEN d.guest_id IS NOT NULL AND g.guest_id IS NULL THEN 'unknown_guest' END,
      CASE WHEN d.room_id IS NOT NULL AND r.room_id IS NULL THEN 'unknown_room' END,
      CASE WHEN ids.n > 1 THEN 'duplicate_id' END], lambda x: x IS NOT NULL) AS reasons
  FROM d
  JOIN ids ON ids.id = d.id
  LEFT JOIN (SELECT DISTINCT guest_id FROM guests) g ON d.guest_id = g.guest_id
  LEFT JOIN (SELECT DISTINCT room_id FROM rooms) r ON d.room_id = r.room_id
)
SELECT id, list_sort(list_distinct(flatten(list(reasons)))) AS reasons
FROM flagged
GROUP BY id
HAVING len(list_sort(list_distinct(flatten(list(reasons))))) > 0
