-- Per-class precision, recall and F1 of the stand-in rule.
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
),
per_true AS (
  SELECT quality, count(*) AS support, count(*) FILTER (WHERE quality = prediction) AS hits
  FROM scored GROUP BY quality
),
per_pred AS (SELECT prediction, count(*) AS predicted FROM scored GROUP BY prediction),
classes AS (
  SELECT CAST(t.quality AS INTEGER) AS quality, t.support,
    CAST(coalesce(p.predicted, 0) AS BIGINT) AS predicted, t.hits,
    CASE WHEN coalesce(p.predicted, 0) > 0 THEN CAST(t.hits AS DOUBLE) / p.predicted ELSE 0.0 END
      AS class_precision,
    CAST(t.hits AS DOUBLE) / t.support AS class_recall,
    CAST(2 * t.hits AS DOUBLE) / (t.support + coalesce(p.predicted, 0)) AS f1
  FROM per_true t LEFT JOIN per_pred p ON t.quality = p.prediction
)
SELECT quality, support, predicted, hits, class_precision, class_recall, f1 FROM classes
