-- (label, features) of usable training rows, repeats included.
SELECT CAST(quality AS DOUBLE) AS label,
  [CAST(fixed_acidity AS DOUBLE), CAST(volatile_acidity AS DOUBLE), CAST(citric_acid AS DOUBLE),
   CAST(residual_sugar AS DOUBLE), CAST(chlorides AS DOUBLE),
   CAST(free_sulfur_dioxide AS DOUBLE), CAST(total_sulfur_dioxide AS DOUBLE),
   CAST(density AS DOUBLE), CAST(ph AS DOUBLE), CAST(sulphates AS DOUBLE),
   CAST(alcohol AS DOUBLE)] AS features
FROM wine_samples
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
