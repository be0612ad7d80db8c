-- Per measurement: missing, NaN and infinite counts and statistics of the finite values.
SELECT 'fixed_acidity' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE fixed_acidity IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CAST(fixed_acidity AS DOUBLE))) AS n_nan,
  count(*) FILTER (WHERE isinf(CAST(fixed_acidity AS DOUBLE))) AS n_infinite,
  min(CASE WHEN isfinite(CAST(fixed_acidity AS DOUBLE)) THEN CAST(fixed_acidity AS DOUBLE) END) AS min_value, max(CASE WHEN isfinite(CAST(fixed_acidity AS DOUBLE)) THEN CAST(fixed_acidity AS DOUBLE) END) AS max_value,
  avg(CASE WHEN isfinite(CAST(fixed_acidity AS DOUBLE)) THEN CAST(fixed_acidity AS DOUBLE) END) AS mean_value, stddev_samp(CASE WHEN isfinite(CAST(fixed_acidity AS DOUBLE)) THEN CAST(fixed_acidity AS DOUBLE) END) AS stddev_value
FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE volatile_acidity IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CAST(volatile_acidity AS DOUBLE))) AS n_nan,
  count(*) FILTER (WHERE isinf(CAST(volatile_acidity AS DOUBLE))) AS n_infinite,
  min(CASE WHEN isfinite(CAST(volatile_acidity AS DOUBLE)) THEN CAST(volatile_acidity AS DOUBLE) END) AS min_value, max(CASE WHEN isfinite(CAST(volatile_acidity AS DOUBLE)) THEN CAST(volatile_acidity AS DOUBLE) END) AS max_value,
  avg(CASE WHEN isfinite(CAST(volatile_acidity AS DOUBLE)) THEN CAST(volatile_acidity AS DOUBLE) END) AS mean_value, stddev_samp(CASE WHEN isfinite(CAST(volatile_acidity AS DOUBLE)) THEN CAST(volatile_acidity AS DOUBLE) END) AS stddev_value
FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE citric_acid IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CAST(citric_acid AS DOUBLE))) AS n_nan,
  count(*) FILTER (WHERE isinf(CAST(citric_acid AS DOUBLE))) AS n_infinite,
  min(CASE WHEN isfinite(CAST(citric_acid AS DOUBLE)) THEN CAST(citric_acid AS DOUBLE) END) AS min_value, max(CASE WHEN isfinite(CAST(citric_acid AS DOUBLE)) THEN CAST(citric_acid AS DOUBLE) END) AS max_value,
  avg(CASE WHEN isfinite(CAST(citric_acid AS DOUBLE)) THEN CAST(citric_acid AS DOUBLE) END) AS mean_value, stddev_samp(CASE WHEN isfinite(CAST(citric_acid AS DOUBLE)) THEN CAST(citric_acid AS DOUBLE) END) AS stddev_value
FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE residual_sugar IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CAST(residual_sugar AS DOUBLE))) AS n_nan,
  count(*) FILTER (WHERE isinf(CAST(residual_sugar AS DOUBLE))) AS n_infinite,
  min(CASE WHEN isfinite(CAST(residual_sugar AS DOUBLE)) THEN CAST(residual_sugar AS DOUBLE) END) AS min_value, max(CASE WHEN isfinite(CAST(residual_sugar AS DOUBLE)) THEN CAST(residual_sugar AS DOUBLE) END) AS max_value,
  avg(CASE WHEN isfinite(CAST(residual_sugar AS DOUBLE)) THEN CAST(residual_sugar AS DOUBLE) END) AS mean_value, stddev_samp(CASE WHEN isfinite(CAST(residual_sugar AS DOUBLE)) THEN CAST(residual_sugar AS DOUBLE) END) AS stddev_value
FROM wine_samples
UNION ALL
SELECT 'chlorides' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE chlorides IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CAST(chlorides AS DOUBLE))) AS n_nan,
  count(*) FILTER (WHERE isinf(CAST(chlorides AS DOUBLE))) AS n_infinite,
  min(CASE WHEN isfinite(CAST(chlorides AS DOUBLE)) THEN CAST(chlorides AS DOUBLE) END) AS min_value, max(CASE WHEN isfinite(CAST(chlorides AS DOUBLE)) THEN CAST(chlorides AS DOUBLE) END) AS max_value,
  avg(CASE WHEN isfinite(CAST(chlorides AS DOUBLE)) THEN CAST(chlorides AS DOUBLE) END) AS mean_value, stddev_samp(CASE WHEN isfinite(CAST(chlorides AS DOUBLE)) THEN CAST(chlorides AS DOUBLE) END) AS stddev_value
FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE free_sulfur_dioxide IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CAST(free_sulfur_dioxide AS DOUBLE))) AS n_nan,
  count(*) FILTER (WHERE isinf(CAST(free_sulfur_dioxide AS DOUBLE))) AS n_infinite,
  min(CASE WHEN isfinite(CAST(free_sulfur_dioxide AS DOUBLE)) THEN CAST(free_sulfur_dioxide AS DOUBLE) END) AS min_value, max(CASE WHEN isfinite(CAST(free_sulfur_dioxide AS DOUBLE)) THEN CAST(free_sulfur_dioxide AS DOUBLE) END) AS max_value,
  avg(CASE WHEN isfinite(CAST(free_sulfur_dioxide AS DOUBLE)) THEN CAST(free_sulfur_dioxide AS DOUBLE) END) AS mean_value, stddev_samp(CASE WHEN isfinite(CAST(free_sulfur_dioxide AS DOUBLE)) THEN CAST(free_sulfur_dioxide AS DOUBLE) END) AS stddev_value
FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE total_sulfur_dioxide IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CAST(total_sulfur_dioxide AS DOUBLE))) AS n_nan,
  count(*) FILTER (WHERE isinf(CAST(total_sulfur_dioxide AS DOUBLE))) AS n_infinite,
  min(CASE WHEN isfinite(CAST(total_sulfur_dioxide AS DOUBLE)) THEN CAST(total_sulfur_dioxide AS DOUBLE) END) AS min_value, max(CASE WHEN isfinite(CAST(total_sulfur_dioxide AS DOUBLE)) THEN CAST(total_sulfur_dioxide AS DOUBLE) END) AS max_value,
  avg(CASE WHEN isfinite(CAST(total_sulfur_dioxide AS DOUBLE)) THEN CAST(total_sulfur_dioxide AS DOUBLE) END) AS mean_value, stddev_samp(CASE WHEN isfinite(CAST(total_sulfur_dioxide AS DOUBLE)) THEN CAST(total_sulfur_dioxide AS DOUBLE) END) AS stddev_value
FROM wine_samples
UNION ALL
SELECT 'density' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE density IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CAST(density AS DOUBLE))) AS n_nan,
  count(*) FILTER (WHERE isinf(CAST(density AS DOUBLE))) AS n_infinite,
  min(CASE WHEN isfinite(CAST(density AS DOUBLE)) THEN CAST(density AS DOUBLE) END) AS min_value, max(CASE WHEN isfinite(CAST(density AS DOUBLE)) THEN CAST(density AS DOUBLE) END) AS max_value,
  avg(CASE WHEN isfinite(CAST(density AS DOUBLE)) THEN CAST(density AS DOUBLE) END) AS mean_value, stddev_samp(CASE WHEN isfinite(CAST(density AS DOUBLE)) THEN CAST(density AS DOUBLE) END) AS stddev_value
FROM wine_samples
UNION ALL
SELECT 'ph' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE ph IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CAST(ph AS DOUBLE))) AS n_nan,
  count(*) FILTER (WHERE isinf(CAST(ph AS DOUBLE))) AS n_infinite,
  min(CASE WHEN isfinite(CAST(ph AS DOUBLE)) THEN CAST(ph AS DOUBLE) END) AS min_value, max(CASE WHEN isfinite(CAST(ph AS DOUBLE)) THEN CAST(ph AS DOUBLE) END) AS max_value,
  avg(CASE WHEN isfinite(CAST(ph AS DOUBLE)) THEN CAST(ph AS DOUBLE) END) AS mean_value, stddev_samp(CASE WHEN isfinite(CAST(ph AS DOUBLE)) THEN CAST(ph AS DOUBLE) END) AS stddev_value
FROM wine_samples
UNION ALL
SELECT 'sulphates' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE sulphates IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CAST(sulphates AS DOUBLE))) AS n_nan,
  count(*) FILTER (WHERE isinf(CAST(sulphates AS DOUBLE))) AS n_infinite,
  min(CASE WHEN isfinite(CAST(sulphates AS DOUBLE)) THEN CAST(sulphates AS DOUBLE) END) AS min_value, max(CASE WHEN isfinite(CAST(sulphates AS DOUBLE)) THEN CAST(sulphates AS DOUBLE) END) AS max_value,
  avg(CASE WHEN isfinite(CAST(sulphates AS DOUBLE)) THEN CAST(sulphates AS DOUBLE) END) AS mean_value, stddev_samp(CASE WHEN isfinite(CAST(sulphates AS DOUBLE)) THEN CAST(sulphates AS DOUBLE) END) AS stddev_value
FROM wine_samples
UNION ALL
SELECT 'alcohol' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE alcohol IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CAST(alcohol AS DOUBLE))) AS n_nan,
  count(*) FILTER (WHERE isinf(CAST(alcohol AS DOUBLE))) AS n_infinite,
  min(CASE WHEN isfinite(CAST(alcohol AS DOUBLE)) THEN CAST(alcohol AS DOUBLE) END) AS min_value, max(CASE WHEN isfinite(CAST(alcohol AS DOUBLE)) THEN CAST(alcohol AS DOUBLE) END) AS max_value,
  avg(CASE WHEN isfinite(CAST(alcohol AS DOUBLE)) THEN CAST(alcohol AS DOUBLE) END) AS mean_value, stddev_samp(CASE WHEN isfinite(CAST(alcohol AS DOUBLE)) THEN CAST(alcohol AS DOUBLE) END) AS stddev_value
FROM wine_samples
