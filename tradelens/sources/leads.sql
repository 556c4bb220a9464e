-- CRM lead extract lines checked and typed; _ok marks good lines.
WITH split AS (
  SELECT feed_date, line_no, line, string_split(line, ',') AS f FROM lead_feed_lines
), typed AS (
  SELECT *, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS crm_lead_id,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS prod_id,
    CASE WHEN regexp_full_match(f[3], '-?[0-9]+(\.[0-9]{1,4})?') THEN TRY_CAST(f[3] AS DECIMAL(15,4)) END AS prod_quote_price,
    CASE WHEN regexp_full_match(f[4], '-?[0-9]+(\.[0-9]{1,4})?') THEN TRY_CAST(f[4] AS DECIMAL(15,4)) END AS quote_value,
    CASE lower(f[5]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_lead_sale,
    CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS order_id,
    CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS customer_id,
    CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS company_id,
    CASE WHEN regexp_full_match(f[9], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
         THEN timezone('UTC', try_strptime(f[9], '%Y-%m-%dT%H:%M:%SZ')) END AS created_date
  FROM split
)
SELECT feed_date, line_no, line, crm_lead_id, prod_id, prod_quote_price, quote_value, is_lead_sale,
       order_id, customer_id, company_id, created_date,
       n = 9
       AND (f[1] = '' OR crm_lead_id IS NOT NULL) AND (f[2] = '' OR prod_id IS NOT NULL)
       AND (f[3] = '' OR prod_quote_price IS NOT NULL) AND (f[4] = '' OR quote_value IS NOT NULL)
       AND (f[5] = '' OR is_lead_sale IS NOT NULL) AND (f[6] = '' OR order_id IS NOT NULL)
       AND (f[7] = '' OR customer_id IS NOT NULL) AND (f[8] = '' OR company_id IS NOT NULL)
       AND (f[9] = '' OR created_date IS NOT NULL) AS _ok
FROM typed
