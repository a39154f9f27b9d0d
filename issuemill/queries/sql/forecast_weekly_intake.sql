WITH raised AS (
  SELECT project, seq, date_diff(
    'day', DATE '2024-01-29', date_trunc('week', make_timestamp(created_ms * 1000))) // 7 AS week
  FROM latest JOIN dates USING (seq) WHERE created_ms < epoch_ms(TIMESTAMP '2024-01-29')
), series AS (
  SELECT project, week, count(seq) AS n
  FROM (SELECT project, unnest(range(min(week), 0)) AS week FROM raised GROUP BY project)
  LEFT JOIN raised USING (project, week)
  GROUP BY ALL
), lines AS (
  SELECT project, count(*) AS n_weeks, if(count(*) = 1, 0, regr_slope(n, week)) AS rise,
    if(count(*) = 1, max(n), regr_intercept(n, week)) AS level
  FROM series GROUP BY project
)
SELECT project, DATE '2024-01-29' + 7 * ahead AS week_start, n_weeks,
  if(abs(rise) <= 1e-9, 0, rise) AS slope,
  if(level + rise * ahead <= 1e-9, 0, level + rise * ahead) AS forecast
FROM lines, (VALUES (0), (1), (2), (3)) weeks(ahead)
