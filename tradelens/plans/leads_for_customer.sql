WITH per_lead AS (
  SELECT crm_lead_id, bool_or(coalesce(is_lead_sale AND order_id IS NOT NULL, false)) AS converted
  FROM leads WHERE _ok AND customer_id = 42 AND crm_lead_id IS NOT NULL GROUP BY crm_lead_id
)
SELECT CAST(42 AS BIGINT) AS customer_id, count(*) AS leads_given,
       count(*) FILTER (WHERE converted) AS leads_converted
FROM per_lead
