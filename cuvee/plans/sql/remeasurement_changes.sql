-- Samples measured at more than one time, with their first and latest grade.
WITH per_time AS (
  SELECT sample_id, measured_at, any_value(quality) AS quality
  FROM wine_samples GROUP BY sample_id, measured_at
),
ranked AS (
  SELECT *,
    count(*) OVER (PARTITION BY sample_id) AS n_measurements,
    row_number() OVER (PARTITION BY sample_id ORDER BY measured_at) AS first_rank,
    row_number() OVER (PARTITION BY sample_id ORDER BY measured_at DESC) AS last_rank
  FROM per_time
)
SELECT f.sample_id, f.n_measurements, f.quality AS first_quality, l.quality AS latest_quality,
  f.quality IS DISTINCT FROM l.quality AS grade_changed
FROM ranked f JOIN ranked l ON f.sample_id = l.sample_id AND l.last_rank = 1
WHERE f.first_rank = 1 AND f.n_measurements > 1
