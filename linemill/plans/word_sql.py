"""SQL stating the expected results of the text jobs, written for DuckDB over the input tables."""

# Tokens of a line, in SQL: split on the space character, keeping leading and
# inner empty tokens and dropping trailing ones.
TOKENS_CTE = """
tok AS (
  SELECT path, "offset",
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM corpus_lines
),
words AS (
  SELECT path, "offset", unnest(generate_series(0, len(f) - 1)) AS token_no, unnest(f) AS word FROM tok
)"""

KEY_VALUE_CTE = """
kv AS (
  SELECT path, "offset",
         CASE WHEN strpos(line, ' ') = 0 THEN line ELSE substr(line, 1, strpos(line, ' ') - 1) END AS key,
         CASE WHEN strpos(line, ' ') = 0 THEN '' ELSE substr(line, strpos(line, ' ') + 1) END AS value
  FROM corpus_lines
)"""

WORD_COUNTS_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, count(*) AS count FROM words GROUP BY word
"""

KEY_COUNTS_SQL = f"""
WITH {KEY_VALUE_CTE}
SELECT key, count(*) AS count FROM kv GROUP BY key
"""

KEY_VALUE_SPLIT_SQL = f"""
WITH {KEY_VALUE_CTE}
SELECT path, "offset", key, value FROM kv
"""

LINE_BATCHES_SQL = """
SELECT path, "offset", line_no, line_no // 3 AS batch_id FROM (
  SELECT path, "offset", row_number() OVER (PARTITION BY path ORDER BY "offset") - 1 AS line_no FROM corpus_lines
)
"""

TOKENS_SQL = f"""
WITH {TOKENS_CTE}
SELECT path, "offset", CAST(token_no AS INTEGER) AS token_no, word FROM words
"""

TOP_WORDS_SQL = f"""
SELECT position, word, count FROM (
  SELECT row_number() OVER (ORDER BY count DESC, word) AS position, word, count FROM ({WORD_COUNTS_SQL})
) WHERE position <= 100
"""

INVERTED_INDEX_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, path, count(*) AS count FROM words GROUP BY word, path
"""

DOCUMENT_FREQUENCY_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, count(DISTINCT path) AS files, count(*) AS count FROM words GROUP BY word
"""

FIRST_LINE_PER_KEY_SQL = f"""
WITH {KEY_VALUE_CTE}
SELECT key, path, "offset", value FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY path, "offset") AS rn FROM kv
) WHERE rn = 1
"""

FILE_LINE_COUNTS_SQL = """
SELECT path, count(*) AS lines, CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes FROM corpus_lines GROUP BY path
"""

TEXT_LINES_SQL = """
SELECT path, "offset", line FROM corpus_lines
"""

DUPLICATE_TEXT_FILES_SQL = """
WITH files AS (
  SELECT path, count(*) AS lines, CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes,
         list(struct_pack(o := "offset", l := line) ORDER BY "offset") AS content
  FROM corpus_lines GROUP BY path
),
grouped AS (
  SELECT *, min(path) OVER (PARTITION BY content) AS original FROM files
)
SELECT path, original, lines, bytes FROM grouped WHERE path <> original
"""

TEN_KEYWORDS_PER_FILE_SQL = """
WITH pieces AS (SELECT path, unnest(string_split(line, ' ')) AS word FROM (SELECT DISTINCT * FROM corpus_lines)),
counts AS (SELECT path, word, count(*) AS n FROM pieces WHERE word <> '' GROUP BY 1, 2),
files AS (SELECT word, count(*) AS f FROM counts GROUP BY word),
total AS (SELECT count(DISTINCT path) AS total FROM corpus_lines),
scored AS (
  SELECT path, word, round(n * ln(total / f), 6) AS score FROM counts JOIN files USING (word), total WHERE f < total
)
SELECT path, CAST(rank AS INTEGER) AS rank, word, score FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS rank FROM scored
) WHERE rank <= 10
"""

PAIRS_TEN_TIMES_ABOVE_CHANCE_SQL = """
WITH lines AS (
  SELECT list_filter(string_split(line, ' '), lambda w: w <> '') AS w FROM (SELECT DISTINCT path, "offset", line FROM corpus_lines)
),
pairs AS (SELECT w[i] AS first_word, w[i + 1] AS second_word FROM (SELECT w, unnest(range(1, len(w))) AS i FROM lines)),
counted AS (SELECT first_word, second_word, count(*) AS count FROM pairs GROUP BY 1, 2),
compared AS (
  SELECT *, count * CAST(sum(count) OVER () AS DOUBLE)
         / (sum(count) OVER (PARTITION BY first_word) * CAST(sum(count) OVER (PARTITION BY second_word) AS DOUBLE)) AS ratio
  FROM counted
)
SELECT first_word, second_word, count, ratio FROM compared WHERE count >= 5 AND ratio >= 10
"""
