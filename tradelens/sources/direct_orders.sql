-- Direct-order feed lines checked and typed; _ok marks good lines.
WITH split AS (
  SELECT feed_date, line_no, line, string_split(line, ',') AS f FROM direct_feed_lines
), typed AS (
  SELECT *, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS prod_id,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+(\.[0-9]{1,4})?') THEN TRY_CAST(f[2] AS DECIMAL(15,4)) END AS prod_quote_price,
    CASE WHEN regexp_full_match(f[3], '-?[0-9]+(\.[0-9]{1,4})?') THEN TRY_CAST(f[3] AS DECIMAL(15,4)) END AS quote_value,
    CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS order_id,
    CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS customer_id,
    CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS company_id,
    CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS supplier_id,
    CASE WHEN regexp_full_match(f[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
         THEN timezone('UTC', try_strptime(f[8], '%Y-%m-%dT%H:%M:%SZ')) END AS created_date
  FROM split
)
SELECT feed_date, line_no, line, order_id, prod_id, customer_id, prod_quote_price,
       false AS is_lead_sale, CAST(-1 AS BIGINT) AS crm_lead_id, company_id, created_date,
       n = 8
       AND (f[1] = '' OR prod_id IS NOT NULL) AND (f[2] = '' OR prod_quote_price IS NOT NULL)
       AND (f[3] = '' OR quote_value IS NOT NULL) AND (f[4] = '' OR order_id IS NOT NULL)
       AND (f[5] = '' OR customer_id IS NOT NULL) AND (f[6] = '' OR company_id IS NOT NULL)
       AND (f[7] = '' OR supplier_id IS NOT NULL) AND (f[8] = '' OR created_date IS NOT NULL) AS _ok
FROM typed
