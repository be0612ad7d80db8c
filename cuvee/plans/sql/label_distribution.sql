-- Rows per (data_role, stored grade), with the share within the role.
SELECT data_role, CAST(quality AS INTEGER) AS quality, count(*) AS n_rows,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY data_role) AS share
FROM wine_samples
GROUP BY data_role, quality
