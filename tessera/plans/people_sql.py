"""Plain SQL (DuckDB dialect) stating what each query returns, for the person-line queries, over a view ``people_lines``."""

_ASCII_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

# Every line split at commas, with the strict age check of a typed record.
PARSED = f"""
SELECT line_id, path, line_no, t, f, len(f) AS n_fields,
       CASE WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(trim(f[2], {_ASCII_WS}), '[+-]?[0-9]+')
                 OR TRY_CAST(trim(f[2], {_ASCII_WS}) AS BIGINT) IS NULL THEN 'bad_age' END AS error,
       TRY_CAST(trim(f[2], {_ASCII_WS}) AS BIGINT) AS age
FROM (SELECT line_id, path, line_no, t, string_split(t, ',') AS f
      FROM (SELECT line_id, path, line_no,
                   CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS t FROM people_lines))
"""

SPLIT_DELIMITED = f"SELECT line_id, f AS fields, CAST(n_fields AS INTEGER) AS n_fields FROM ({PARSED})"

KEY_BY_POSITION = f"""
SELECT line_id, f[3] AS city, CAST(n_fields AS INTEGER) AS n_fields FROM ({PARSED}) WHERE n_fields >= 3
"""

PARSE_PEOPLE_RECORDS = f"""
SELECT line_id,
       CASE WHEN error IS NULL THEN f[1] END AS nome,
       CASE WHEN error IS NULL THEN age END AS idade,
       CASE WHEN error IS NULL THEN f[3] END AS cidade,
       error
FROM ({PARSED})
"""

RECORDS = f"SELECT line_id, path, f[1] AS nome, age AS idade, f[3] AS cidade FROM ({PARSED}) WHERE error IS NULL"

DISTINCT_CITIES_BY_POSITION = f"SELECT CAST(count(DISTINCT f[3]) AS BIGINT) AS n FROM ({PARSED}) WHERE n_fields >= 3"

DISTINCT_CITIES_TYPED = f"SELECT CAST(count(DISTINCT cidade) AS BIGINT) AS n FROM ({RECORDS})"

PEOPLE_CITY_JOB = f"""
SELECT CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT CASE WHEN n_fields >= 3 THEN f[3] END) AS BIGINT) AS cities_by_position,
       CAST(count(DISTINCT CASE WHEN error IS NULL THEN f[3] END) AS BIGINT) AS cities_by_field,
       CAST(count(*) FILTER (WHERE error IS NULL) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE error IS NOT NULL) AS BIGINT) AS rejected
FROM ({PARSED})
"""

CITY_RECORD_COUNTS = f"SELECT cidade, CAST(count(*) AS BIGINT) AS n FROM ({RECORDS}) GROUP BY cidade"

PEOPLE_AGE_STATS_BY_CITY = f"""
SELECT cidade, CAST(count(*) AS BIGINT) AS records, min(idade) AS min_age, max(idade) AS max_age,
       CAST(sum(CAST(idade AS HUGEINT)) AS DOUBLE) / count(*) AS mean_age
FROM ({RECORDS}) GROUP BY cidade
"""

PEOPLE_PARSE_ERRORS = f"""
SELECT path, error AS reason, CAST(count(*) AS BIGINT) AS n, min(line_no) AS first_line_no
FROM ({PARSED}) WHERE error IS NOT NULL GROUP BY path, error
"""

PEOPLE_DUPLICATE_LINES = f"""
SELECT t AS line, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT path) AS BIGINT) AS files,
       min(line_id) AS first_line_id
FROM ({PARSED}) GROUP BY t HAVING count(*) >= 2
"""

GROUP_BY_KEY_CITY = f"""
SELECT f[3] AS city, list_sort(list(CAST(n_fields AS INTEGER))) AS field_counts, CAST(count(*) AS BIGINT) AS n_lines
FROM ({PARSED}) WHERE n_fields >= 3 GROUP BY f[3]
"""

GROUP_BY_FIELD_CITY = f"""
SELECT cidade, list({{'line_id': line_id, 'nome': nome, 'idade': idade}} ORDER BY line_id) AS records,
       CAST(count(*) AS BIGINT) AS n_records
FROM ({RECORDS}) GROUP BY cidade
"""
