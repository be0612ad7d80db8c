-- Per producer: rows and rows loaded 30 days or more after measurement.
SELECT w.producer_id, p.producer_name, w.n_rows, w.n_late,
  CAST(w.n_late AS DOUBLE) / w.n_rows AS late_share
FROM (
  SELECT producer_id, count(*) AS n_rows,
    count(*) FILTER (WHERE loaded_at >= measured_at + INTERVAL 30 DAY) AS n_late
  FROM wine_samples GROUP BY producer_id
) w
LEFT JOIN producers p ON w.producer_id = p.producer_id
