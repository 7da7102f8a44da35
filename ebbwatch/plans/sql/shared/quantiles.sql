-- The exact, floored quantiles of ts over events, in steps of ten percent.
WITH ranked AS (SELECT ts, row_number() OVER (ORDER BY ts) - 1 AS i FROM events),
places AS (
    SELECT pct::INT AS pct, (SELECT count(*) - 1 FROM events) * pct AS hundredths
    FROM range(50, 100, 10) AS steps(pct))
SELECT pct, low.ts + (high.ts - low.ts) * (hundredths % 100) // 100 AS snapshot_ts
FROM places
JOIN ranked AS low ON low.i = hundredths // 100
JOIN ranked AS high ON high.i = (hundredths + 99) // 100
