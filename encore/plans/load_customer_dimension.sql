-- The customer dimension.
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id,
       first_name AS customer_first_name, last_name AS customer_last_name,
       coalesce(company, 'N/A') AS customer_company, coalesce(address, 'N/A') AS customer_address,
       coalesce(city, 'N/A') AS customer_city, coalesce(state, 'N/A') AS customer_state,
       coalesce(country, 'N/A') AS customer_country, coalesce(postal_code, 'N/A') AS customer_postal_code,
       coalesce(phone, 'N/A') AS customer_phone, coalesce(fax, 'N/A') AS customer_fax,
       coalesce(email, 'N/A') AS customer_email, support_rep_id AS customer_support_rep_id
FROM shopper
