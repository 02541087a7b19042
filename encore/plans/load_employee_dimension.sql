-- The employee dimension.
SELECT row_number() OVER (ORDER BY employee_id) AS employee_key, employee_id,
       last_name AS employee_last_name, first_name AS employee_first_name, title AS employee_title,
       coalesce(CAST(reports_to AS VARCHAR), '0') AS employee_reports_to,
       coalesce(address, 'N/A') AS employee_address, coalesce(city, 'N/A') AS employee_city,
       coalesce(state, 'N/A') AS employee_state, coalesce(country, 'N/A') AS employee_country,
       coalesce(postal_code, 'N/A') AS employee_postal_code, coalesce(phone, 'N/A') AS employee_phone,
       coalesce(fax, 'N/A') AS employee_fax, coalesce(email, 'N/A') AS employee_email,
       birth_date AS employee_birth_date, hire_date AS employee_hire_date
FROM employee
