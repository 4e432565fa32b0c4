-- Lines per return flag and line status, and each one's share of its return flag.
SELECT l_returnflag, l_linestatus, count(*) AS lines,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY l_returnflag) * 100 AS share
FROM lineitem
GROUP BY l_returnflag, l_linestatus
