-- Accuracy of always predicting the commonest usable training grade on usable validation rows.
WITH usable AS (
  SELECT data_role, quality FROM wine_samples
  WHERE fixed_acidity IS NOT NULL AND volatile_acidity IS NOT NULL AND citric_acid IS NOT NULL
      AND residual_sugar IS NOT NULL AND chlorides IS NOT NULL AND free_sulfur_dioxide IS NOT NULL
      AND total_sulfur_dioxide IS NOT NULL AND density IS NOT NULL AND ph IS NOT NULL
      AND sulphates IS NOT NULL AND alcohol IS NOT NULL
      AND NOT isnan(fixed_acidity) AND NOT isnan(volatile_acidity) AND NOT isnan(citric_acid)
      AND NOT isnan(residual_sugar) AND NOT isnan(chlorides)
      AND NOT isnan(CAST(free_sulfur_dioxide AS DOUBLE)) AND NOT isnan(CAST(total_sulfur_dioxide AS DOUBLE))
      AND NOT isnan(density) AND NOT isnan(ph) AND NOT isnan(sulphates) AND NOT isnan(alcohol)
      AND quality BETWEEN 0 AND 99
),
train AS (SELECT quality, count(*) AS n FROM usable WHERE data_role = 'training' GROUP BY quality),
major AS (
  SELECT (SELECT quality FROM train ORDER BY n DESC, quality ASC LIMIT 1) AS majority_class,
         (SELECT sum(n) FROM train) AS n_training
),
val AS (SELECT quality FROM usable WHERE data_role = 'validation')
SELECT CAST(m.majority_class AS INTEGER) AS majority_class, CAST(m.n_training AS BIGINT) AS n_training,
  (SELECT count(*) FROM val) AS n_rows,
  (SELECT count(*) FROM val WHERE quality = m.majority_class) AS n_correct,
  CASE WHEN (SELECT count(*) FROM val) > 0
       THEN CAST((SELECT count(*) FROM val WHERE quality = m.majority_class) AS DOUBLE)
            / (SELECT count(*) FROM val) END AS accuracy
FROM major m
