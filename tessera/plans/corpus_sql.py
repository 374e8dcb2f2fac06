"""Plain SQL (DuckDB dialect) stating what each query returns, for the corpus queries, over a view named ``corpus_lines``.

Each constant states what its query returns in plain SQL; tests run it and compare results.
"""

from tessera.functions.tokenize import WHITESPACE

_WS = WHITESPACE.replace("'", "''")

_SPACE_PIECES = f"""
SELECT line_id, path, unnest(generate_series(1, len(parts))) AS pos, unnest(parts) AS piece
FROM (SELECT line_id, path, string_split(line, ' ') AS parts FROM corpus_lines)
"""


def _regex_tokens(pattern: str) -> str:
    return f"""
SELECT line_id, path, unnest(generate_series(1, len(toks))) AS pos, unnest(toks) AS token
FROM (SELECT line_id, path, regexp_extract_all(line, '{pattern}', 0) AS toks FROM corpus_lines)
"""


APOSTROPHE_TOKENS = _regex_tokens("[A-Za-z'']+")
CONTRACTION_TOKENS = _regex_tokens("[a-zA-Z]+(''[a-z])?")
LETTER_TOKENS = _regex_tokens("\\p{L}+")
SPACE_TOKENS = f"SELECT line_id, path, pos, trim(piece, '{_WS}') AS token FROM ({_SPACE_PIECES})"

TOKENIZE_SPACE = f"SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM ({SPACE_TOKENS})"
TOKENIZE_APOSTROPHE = f"SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM ({APOSTROPHE_TOKENS})"
TOKENIZE_CONTRACTION = f"SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM ({CONTRACTION_TOKENS})"
TOKENIZE_LETTERS = f"SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM ({LETTER_TOKENS})"

TOKENIZER_DISAGREEMENT = f"""
SELECT line_id,
       CAST(len(sp) AS INTEGER) AS n_space, CAST(len(ap) AS INTEGER) AS n_apostrophe,
       CAST(len(co) AS INTEGER) AS n_contraction, CAST(len(le) AS INTEGER) AS n_letters,
       (sp = ap AND ap = co AND co = le) AS all_agree
FROM (
  SELECT line_id,
         list_transform(string_split(line, ' '), lambda x: trim(x, '{_WS}')) AS sp,
         regexp_extract_all(line, '[A-Za-z'']+', 0) AS ap,
         regexp_extract_all(line, '[a-zA-Z]+(''[a-z])?', 0) AS co,
         regexp_extract_all(line, '\\p{{L}}+', 0) AS le
  FROM corpus_lines)
"""


def _counts(tokens_sql: str, keys: str = "") -> str:
    sel = f"{keys}, " if keys else ""
    return f"SELECT {sel}token AS word, CAST(count(*) AS BIGINT) AS n FROM ({tokens_sql}) GROUP BY ALL"


WORD_COUNT_PER_FILE = _counts(SPACE_TOKENS, "path")

WORD_COUNT_ALL_TOKENIZERS = " UNION ALL ".join(
    f"SELECT '{label}' AS tokenizer, word, n FROM ({_counts(sql)})"
    for label, sql in (
        ("space", SPACE_TOKENS),
        ("apostrophe", APOSTROPHE_TOKENS),
        ("contraction", CONTRACTION_TOKENS),
        ("letters", LETTER_TOKENS),
    )
)

VOCABULARY_SIZE_BY_TOKENIZER = f"""
SELECT tokenizer, CAST(sum(n) AS BIGINT) AS tokens, CAST(count(*) AS BIGINT) AS distinct_words
FROM ({WORD_COUNT_ALL_TOKENIZERS}) GROUP BY tokenizer
"""

WORD_DOCUMENT_FREQUENCY = f"""
SELECT token AS word, CAST(count(DISTINCT path) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS n
FROM ({LETTER_TOKENS}) GROUP BY token
"""

WORD_BIGRAM_COUNT = """
SELECT first, second, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT unnest(list_slice(w, 1, len(w) - 1)) AS first, unnest(list_slice(w, 2, len(w))) AS second
  FROM (SELECT regexp_extract_all(line, '\\p{L}+', 0) AS w FROM corpus_lines) WHERE len(w) >= 2)
GROUP BY ALL
"""


def _top(tokens_sql: str, k: int = 5) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n,
       word || ': ' || CAST(n AS VARCHAR) AS line
FROM ({_counts(tokens_sql)}) ORDER BY n DESC, word LIMIT {k}
"""


TOP_WORDS_APOSTROPHE = _top(APOSTROPHE_TOKENS)
TOP_WORDS_CONTRACTION = _top(CONTRACTION_TOKENS)
TOP_WORDS_LETTERS_LINES = _top(LETTER_TOKENS)
TOP_WORDS_LETTERS = f"""
SELECT string_agg(line || chr(10), '' ORDER BY rank) AS block FROM ({_top(LETTER_TOKENS)}) HAVING count(*) > 0
"""

TOP_WORDS_PER_FILE = f"""
SELECT path, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT path, word, n, row_number() OVER (PARTITION BY path ORDER BY n DESC, word) AS rank
  FROM ({_counts(LETTER_TOKENS, "path")})) WHERE rank <= 5
"""

_NO_CR = "CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END"

FILE_LINE_STATS = f"""
SELECT path, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE trim(t, '{_WS}') = '') AS BIGINT) AS blank_lines,
       CAST(sum(len(string_split(t, ' '))) AS BIGINT) AS tokens,
       CAST(sum(len(list_filter(string_split(t, ' '), lambda x: trim(x, '{_WS}') = ''))) AS BIGINT) AS empty_tokens,
       CAST(sum(length(t)) AS BIGINT) AS chars,
       CAST(count(*) FILTER (WHERE crlf) AS BIGINT) AS crlf_lines
FROM (SELECT path, {_NO_CR} AS t, suffix(line, chr(13)) AS crlf FROM corpus_lines)
GROUP BY path
"""

REPEATED_LINES = f"""
SELECT t AS line, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT path) AS BIGINT) AS files,
       min(line_id) AS first_line_id
FROM (SELECT line_id, path, {_NO_CR} AS t FROM corpus_lines)
WHERE trim(t, '{_WS}') <> ''
GROUP BY t HAVING count(*) >= 2
"""

COUNT_LINES = "SELECT CAST(count(*) AS BIGINT) AS n FROM corpus_lines"

DEBUG_TAP = "SELECT line_id, path, line_no, line FROM corpus_lines"

FILE_KEYWORDS = f"""
WITH c AS ({_counts(LETTER_TOKENS, "path")}),
     s AS (SELECT path, word, n, CAST(count(*) OVER (PARTITION BY word) AS BIGINT) AS files,
                  round(n * ln((SELECT count(DISTINCT path) FROM corpus_lines) / count(*) OVER (PARTITION BY word)), 6) AS score FROM c)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, files, score
FROM s QUALIFY rank <= 10
"""

SPEAKER_SPEECH_STATS = r"""
WITH l AS (SELECT path, line_no, arg_min(line, line_id) AS line FROM corpus_lines GROUP BY ALL),
     o AS (SELECT *, regexp_extract(line, '^ *(\p{Lu}{2,}(?: \p{Lu}{2,})*)[.\t]', 1) AS name,
                  regexp_replace(line, '^ *(\p{Lu}{2,}(?: \p{Lu}{2,})*)[.\t]', '') AS said FROM l),
     s AS (SELECT path, name, len(regexp_extract_all(said, '\p{L}+')) AS words,
                  count(*) FILTER (WHERE name <> '') OVER (PARTITION BY path ORDER BY line_no) AS speech FROM o),
     t AS (SELECT path, speech, max(name) AS speaker, sum(words) AS words FROM s WHERE speech > 0 GROUP BY ALL)
SELECT path, speaker, CAST(count(*) AS BIGINT) AS speeches, CAST(sum(words) AS BIGINT) AS words, CAST(max(words) AS BIGINT) AS longest_speech
FROM t GROUP BY ALL
"""

DISTINCT_WORDS_BY_FILE_SET = r"""
WITH paths AS (SELECT DISTINCT path, string_split(path, '/') AS parts FROM corpus_lines),
folders AS (
  SELECT path, array_to_string(parts[1:n], '/') || '/' AS folder
  FROM (SELECT path, parts, unnest(generate_series(1, len(parts) - 1)) AS n FROM paths)
),
words AS (SELECT DISTINCT path, unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM corpus_lines)
SELECT folder, count(DISTINCT path) AS files, count(DISTINCT word) AS distinct_words FROM folders LEFT JOIN words USING (path) GROUP BY folder
"""

STANZAS = f"""
WITH once AS (SELECT path, line_no, arg_min(line, line_id) AS line FROM corpus_lines GROUP BY path, line_no),
marked AS (
  SELECT *, trim(line, '{_WS}') = '' AS blank, row_number() OVER (PARTITION BY path ORDER BY line_no) AS place FROM once
),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY path ORDER BY line_no) AS run FROM marked WHERE NOT blank)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY min(line_no)) AS stanza, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no, count(*) AS lines, sum(len(regexp_extract_all(line, '\\p{{L}}+')))::bigint AS words
FROM runs GROUP BY path, run
"""

LONGEST_WORDS = r"""
SELECT path, row_number() OVER (PARTITION BY path ORDER BY length(word) DESC, word)::int AS rank, word, length(word)::int AS chars
FROM (SELECT DISTINCT path, unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM corpus_lines) QUALIFY rank <= 5
"""
