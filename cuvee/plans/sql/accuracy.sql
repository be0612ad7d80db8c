-- Accuracy of the stand-in rule (5, 6 or 7 by alcohol) on usable rows of every role.
WITH scored AS (
  SELECT quality,
    CASE WHEN alcohol < CAST(10.5 AS DOUBLE) THEN 5
         WHEN alcohol < CAST(12.5 AS DOUBLE) THEN 6 ELSE 7 END AS prediction
  FROM wine_samples
  WHERE fixed_acidity IS NOT NULL AND volatile_acidity IS NOT NULL AND citric_acid IS NOT NULL
      AND residual_sugar IS NOT NULL AND chlorides IS NOT NULL AND free_sulfur_dioxide IS NOT NULL
      AND total_sulfur_dioxide IS NOT NULL AND density IS NOT NULL AND ph IS NOT NULL
      AND sulphates IS NOT NULL AND alcohol IS NOT NULL
      AND NOT isnan(fixed_acidity) AND NOT isnan(volatile_acidity) AND NOT isnan(citric_acid)
      AND NOT isnan(residual_sugar) AND NOT isnan(chlorides)
      AND NOT isnan(CAST(free_sulfur_dioxide AS DOUBLE)) AND NOT isnan(CAST(total_sulfur_dioxide AS DOUBLE))
      AND NOT isnan(density) AND NOT isnan(ph) AND NOT isnan(sulphates) AND NOT isnan(alcohol)
      AND quality BETWEEN 0 AND 99
)
SELECT count(*) AS n_rows,
  count(*) FILTER (WHERE quality = prediction) AS n_correct,
  CASE WHEN count(*) > 0
       THEN CAST(count(*) FILTER (WHERE quality = prediction) AS DOUBLE) / count(*) END AS accuracy
FROM scored
