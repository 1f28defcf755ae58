WITH versions AS (
  SELECT * FROM b2b_customer_change
  QUALIFY row_number() OVER (
    PARTITION BY document_number, updated_at
    ORDER BY address DESC NULLS LAST, country DESC NULLS LAST, full_name DESC NULLS LAST,
             date_of_birth DESC NULLS LAST) = 1
), states AS (
  SELECT * FROM versions
  WINDOW w AS (PARTITION BY document_number ORDER BY updated_at)
  QUALIFY row_number() OVER w = 1
       OR lag(full_name) OVER w IS DISTINCT FROM full_name
       OR lag(date_of_birth) OVER w IS DISTINCT FROM date_of_birth
       OR lag(address) OVER w IS DISTINCT FROM address
       OR lag(country) OVER w IS DISTINCT FROM country
)
SELECT document_number, full_name, date_of_birth, address, country, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY document_number ORDER BY updated_at) AS valid_to
FROM states
