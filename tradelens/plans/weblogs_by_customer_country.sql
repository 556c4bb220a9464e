SELECT upper(c.most_freq_cntry) AS customer_country, w.country AS visit_country, count(*) AS visits,
  count(DISTINCT c.customer_id) AS customers, any_value(k.alpha_3) = upper(c.most_freq_cntry) AS same_country
FROM weblogs w JOIN customers c USING (user_name) LEFT JOIN country_codes k ON k.alpha_2 = w.country
GROUP BY upper(c.most_freq_cntry), w.country
