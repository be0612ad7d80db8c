-- Each row's 11 measurements as one array of doubles; null when one is null or NaN.
SELECT sample_id, measured_at,
  CASE
    WHEN fixed_acidity IS NULL OR volatile_acidity IS NULL OR citric_acid IS NULL
      OR residual_sugar IS NULL OR chlorides IS NULL OR free_sulfur_dioxide IS NULL
      OR total_sulfur_dioxide IS NULL OR density IS NULL OR ph IS NULL OR sulphates IS NULL
      OR alcohol IS NULL
      OR isnan(fixed_acidity) OR isnan(volatile_acidity) OR isnan(citric_acid)
      OR isnan(residual_sugar) OR isnan(chlorides) OR isnan(CAST(free_sulfur_dioxide AS DOUBLE))
      OR isnan(CAST(total_sulfur_dioxide AS DOUBLE)) OR isnan(density) OR isnan(ph)
      OR isnan(sulphates) OR isnan(alcohol) THEN NULL
    ELSE [CAST(fixed_acidity AS DOUBLE), CAST(volatile_acidity AS DOUBLE), CAST(citric_acid AS DOUBLE),
          CAST(residual_sugar AS DOUBLE), CAST(chlorides AS DOUBLE),
          CAST(free_sulfur_dioxide AS DOUBLE), CAST(total_sulfur_dioxide AS DOUBLE),
          CAST(density AS DOUBLE), CAST(ph AS DOUBLE), CAST(sulphates AS DOUBLE),
          CAST(alcohol AS DOUBLE)]
  END AS features
FROM wine_samples
