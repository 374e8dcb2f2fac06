"""Plain SQL (DuckDB dialect) stating what each query returns, for the customer-table queries, over a view ``registry_rows``."""

REGISTRY_CPF_FORMAT_CHECK = """
SELECT id, nome, cpf,
       CASE WHEN cpf IS NULL THEN 'missing'
            WHEN regexp_full_match(cpf, '[0-9]{11}') THEN 'well_formed'
            ELSE 'malformed' END AS cpf_status
FROM registry_rows
"""

REGISTRY_DUPLICATE_CPFS = """
SELECT cpf, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT nome) AS BIGINT) AS names,
       CAST(count(*) FILTER (WHERE nome IS NULL) AS BIGINT) AS null_names
FROM registry_rows WHERE cpf IS NOT NULL GROUP BY cpf HAVING count(*) >= 2
"""

REGISTRY_DISTINCT_ROWS = """
SELECT id, nome, cpf, CAST(count(*) AS BIGINT) AS copies FROM registry_rows GROUP BY id, nome, cpf
"""

READ_JDBC_QUERY = "SELECT nome, cpf FROM registry_rows"

READ_JDBC_PARTITIONED = "SELECT id, nome, cpf FROM registry_rows"
