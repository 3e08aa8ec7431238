-- Furniture and decoration revenue per client for one calendar year.
-- Parameters: :year, :meuble and :deco (exact product type texts).
-- Sale days are month-first M/d/yy text, read as year 20yy; impossible days are null.
WITH parsed AS (
  SELECT
    t.*,
    CAST(regexp_extract(t.date, '^(\\d{1,2})/(\\d{1,2})/(\\d{2})$', 1) AS INT) AS m,
    CAST(regexp_extract(t.date, '^(\\d{1,2})/(\\d{1,2})/(\\d{2})$', 2) AS INT) AS d,
    2000 + CAST(regexp_extract(t.date, '^(\\d{1,2})/(\\d{1,2})/(\\d{2})$', 3) AS INT) AS y
  FROM shop_transactions t
  -- A day of year 20yy is written with a final /yy: a cheap test before parsing.
  WHERE endswith(t.date, concat('/', lpad(CAST(:year % 100 AS STRING), 2, '0')))
    AND t.date RLIKE '^(\\d{1,2})/(\\d{1,2})/(\\d{2})$'
),
in_year AS (
  SELECT client_id, prod_id, prod_price * prod_qty AS amount
  FROM parsed
  WHERE y = :year
    AND m BETWEEN 1 AND 12
    AND d >= 1
    AND d <= CASE WHEN m BETWEEN 1 AND 12 THEN day(last_day(make_date(y, m, 1))) END
)
SELECT
  s.client_id,
  CAST(SUM(s.amount) FILTER (WHERE p.product_type = :meuble) AS DOUBLE) AS ventes_meuble,
  CAST(SUM(s.amount) FILTER (WHERE p.product_type = :deco) AS DOUBLE) AS ventes_deco
FROM in_year s
JOIN product_nomenclature p ON p.product_id = s.prod_id
GROUP BY s.client_id
ORDER BY s.client_id
