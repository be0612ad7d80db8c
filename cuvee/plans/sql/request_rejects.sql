-- Requests whose first arrival carries a feature list that cannot be scored.
WITH firsts AS (
  SELECT request_id, arrived_at, features
  FROM score_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrived_at) = 1
)
SELECT request_id, arrived_at, reason
FROM (
  SELECT request_id, arrived_at,
    CASE
      WHEN features IS NULL THEN 'null_features'
      WHEN len(features) <> 11 THEN 'wrong_length'
      WHEN list_count(features) < len(features) THEN 'null_element'
      WHEN len(list_filter(features, lambda x: isnan(x))) > 0 THEN 'nan_element'
    END AS reason
  FROM firsts
) t
WHERE reason IS NOT NULL
