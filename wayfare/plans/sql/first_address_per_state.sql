-- The address with the smallest address_id of each state.
SELECT address_id, address, city, state, zip FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY address_id) AS rn
  FROM street_addresses
) WHERE rn = 1
