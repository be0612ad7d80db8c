-- Per month and measurement: mean of scored requests against the training mean and spread.
WITH firsts AS (
  SELECT request_id, submitted_at, features FROM score_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrived_at) = 1
),
valid AS (
  SELECT * FROM firsts
  WHERE features IS NOT NULL AND len(features) = 11 AND list_count(features) = 11
    AND len(list_filter(features, lambda x: isnan(x))) = 0
),
names AS (SELECT * FROM (VALUES (1, 'fixed_acidity'), (2, 'volatile_acidity'), (3, 'citric_acid'), (4, 'residual_sugar'), (5, 'chlorides'), (6, 'free_sulfur_dioxide'), (7, 'total_sulfur_dioxide'), (8, 'density'), (9, 'ph'), (10, 'sulphates'), (11, 'alcohol')) t(pos, feature)),
req_values AS (
  SELECT CAST(date_trunc('month', v.submitted_at) AS DATE) AS month, n.feature,
    v.features[n.pos] AS value
  FROM valid v, names n
),
req AS (
  SELECT month, feature, count(*) AS n_requests, avg(value) AS request_mean
  FROM req_values WHERE isfinite(value) GROUP BY month, feature
),
usable_training AS (
  SELECT * FROM wine_samples
  WHERE data_role = 'training'
  AND fixed_acidity IS NOT NULL AND volatile_acidity IS NOT NULL AND citric_acid IS NOT NULL
      AND residual_sugar IS NOT NULL AND chlorides IS NOT NULL AND free_sulfur_dioxide IS NOT NULL
      AND total_sulfur_dioxide IS NOT NULL AND density IS NOT NULL AND ph IS NOT NULL
      AND sulphates IS NOT NULL AND alcohol IS NOT NULL
      AND NOT isnan(fixed_acidity) AND NOT isnan(volatile_acidity) AND NOT isnan(citric_acid)
      AND NOT isnan(residual_sugar) AND NOT isnan(chlorides)
      AND NOT isnan(CAST(free_sulfur_dioxide AS DOUBLE)) AND NOT isnan(CAST(total_sulfur_dioxide AS DOUBLE))
      AND NOT isnan(density) AND NOT isnan(ph) AND NOT isnan(sulphates) AND NOT isnan(alcohol)
      AND quality BETWEEN 0 AND 99
),
train_values AS (
  SELECT 'fixed_acidity' AS feature, CAST(fixed_acidity AS DOUBLE) AS value FROM usable_training
  UNION ALL
  SELECT 'volatile_acidity' AS feature, CAST(volatile_acidity AS DOUBLE) AS value FROM usable_training
  UNION ALL
  SELECT 'citric_acid' AS feature, CAST(citric_acid AS DOUBLE) AS value FROM usable_training
  UNION ALL
  SELECT 'residual_sugar' AS feature, CAST(residual_sugar AS DOUBLE) AS value FROM usable_training
  UNION ALL
  SELECT 'chlorides' AS feature, CAST(chlorides AS DOUBLE) AS value FROM usable_training
  UNION ALL
  SELECT 'free_sulfur_dioxide' AS feature, CAST(free_sulfur_dioxide AS DOUBLE) AS value FROM usable_training
  UNION ALL
  SELECT 'total_sulfur_dioxide' AS feature, CAST(total_sulfur_dioxide AS DOUBLE) AS value FROM usable_training
  UNION ALL
  SELECT 'density' AS feature, CAST(density AS DOUBLE) AS value FROM usable_training
  UNION ALL
  SELECT 'ph' AS feature, CAST(ph AS DOUBLE) AS value FROM usable_training
  UNION ALL
  SELECT 'sulphates' AS feature, CAST(sulphates AS DOUBLE) AS value FROM usable_training
  UNION ALL
  SELECT 'alcohol' AS feature, CAST(alcohol AS DOUBLE) AS value FROM usable_training
),
base AS (
  SELECT feature, avg(value) AS training_mean, stddev_samp(value) AS training_stddev
  FROM train_values WHERE isfinite(value) GROUP BY feature
)
SELECT r.month, r.feature, r.n_requests, r.request_mean, b.training_mean, b.training_stddev,
  CASE WHEN b.training_stddev > 0
       THEN (r.request_mean - b.training_mean) / b.training_stddev END AS shift
FROM req r LEFT JOIN base b ON r.feature = b.feature
