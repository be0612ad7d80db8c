-- Each request with the latest measured sample of its producer that was loaded by then.
WITH requests AS (
  SELECT DISTINCT ON (request_id) request_id, producer_id, submitted_at
  FROM score_requests ORDER BY request_id, arrived_at
),
known AS (
  SELECT r.request_id, s.*,
    row_number() OVER (PARTITION BY r.request_id ORDER BY s.measured_at DESC, s.sample_id DESC) AS place
  FROM requests r JOIN wine_samples s ON s.producer_id = r.producer_id AND s.loaded_at <= r.submitted_at
)
SELECT r.request_id, r.producer_id, r.submitted_at, k.sample_id, k.measured_at,
  CASE WHEN k.request_id IS NOT NULL THEN [k.fixed_acidity, k.volatile_acidity, k.citric_acid, k.residual_sugar, k.chlorides,
    k.free_sulfur_dioxide::DOUBLE, k.total_sulfur_dioxide::DOUBLE, k.density, k.ph, k.sulphates, k.alcohol] END AS measurements,
  k.quality
FROM requests r LEFT JOIN known k ON k.request_id = r.request_id AND k.place = 1
