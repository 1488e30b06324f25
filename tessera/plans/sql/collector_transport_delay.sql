WITH e AS (
  SELECT split_part(src_file, '/', 1) AS collector, day, ts, received_at AS arrived FROM ({parsed_events}) AS p
),
checks AS (
  SELECT collector, read_at, arg_max(ahead_ms, reading_id) AS ahead_ms
  FROM clock_readings WHERE ahead_ms IS NOT NULL GROUP BY collector, read_at
),
d AS (
  SELECT e.collector, e.day, e.arrived, c.ahead_ms,
         (epoch_us(e.arrived) - 1000 * c.ahead_ms - epoch_us(e.ts)) / 1e6 AS delay
  FROM e ASOF LEFT JOIN checks AS c ON e.collector = c.collector AND e.arrived >= c.read_at
)
SELECT collector, day, count(*) AS n_events, count(*) FILTER (WHERE arrived IS NULL) AS n_unknown,
       count(*) FILTER (WHERE arrived IS NOT NULL AND ahead_ms IS NULL) AS n_uncorrected,
       avg(delay) AS mean_delay_s, min(delay) AS min_delay_s, max(delay) AS max_delay_s
FROM d GROUP BY collector, day
