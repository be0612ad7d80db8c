-- Unusable wine_samples rows with the first failing check.
SELECT sample_id, measured_at, data_role, reason
FROM (
  SELECT sample_id, measured_at, data_role,
    CASE
      WHEN fixed_acidity IS NULL OR volatile_acidity IS NULL OR citric_acid IS NULL
        OR residual_sugar IS NULL OR chlorides IS NULL OR free_sulfur_dioxide IS NULL
        OR total_sulfur_dioxide IS NULL OR density IS NULL OR ph IS NULL OR sulphates IS NULL
        OR alcohol IS NULL THEN 'missing_feature'
      WHEN isnan(fixed_acidity) OR isnan(volatile_acidity) OR isnan(citric_acid)
        OR isnan(residual_sugar) OR isnan(chlorides) OR isnan(CAST(free_sulfur_dioxide AS DOUBLE))
        OR isnan(CAST(total_sulfur_dioxide AS DOUBLE)) OR isnan(density) OR isnan(ph)
        OR isnan(sulphates) OR isnan(alcohol) THEN 'nan_feature'
      WHEN quality IS NULL OR quality NOT BETWEEN 0 AND 99 THEN 'bad_label'
    END AS reason
  FROM wine_samples
) t
WHERE reason IS NOT NULL
