WITH per_lead AS (
  SELECT customer_id, crm_lead_id, bool_or(coalesce(is_lead_sale AND order_id IS NOT NULL, false)) AS converted
  FROM leads WHERE _ok AND crm_lead_id IS NOT NULL GROUP BY customer_id, crm_lead_id
)
SELECT customer_id, count(*) AS leads_given, count(*) FILTER (WHERE converted) AS leads_converted,
       CAST(count(*) FILTER (WHERE converted) AS DOUBLE) / count(*) AS conversion_rate
FROM per_lead GROUP BY customer_id
