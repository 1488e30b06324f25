WITH s AS (
  SELECT epoch(start_iso::TIMESTAMP)::BIGINT AS a, epoch(end_iso::TIMESTAMP)::BIGINT AS z FROM ({viewing_sessions}) AS v
),
busy AS (
  SELECT second, count(*) AS viewers FROM (SELECT unnest(generate_series(a, z)) AS second FROM s) AS t GROUP BY second
)
SELECT make_timestamp(second * 1000000)::DATE AS day, max(viewers) AS peak,
       strftime(make_timestamp(arg_min(second, (-viewers, second)) * 1000000), '%Y-%m-%dT%H:%M:%S') AS peak_iso,
       sum(viewers)::BIGINT AS watched_s
FROM busy GROUP BY day
