"""SQL stating the expected results of the small-file jobs, written for DuckDB over the input tables."""

PACKED_FILES_IN_PATH_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY path) AS position, path, octet_length(content) AS length, sha256(content) AS sha256
FROM (SELECT path, arg_min(content, sha256(content)) AS content FROM small_files GROUP BY path)
"""

FILE_DIGESTS_SQL = """
SELECT path, octet_length(content) AS length, sha256(content) AS sha256 FROM small_files
"""

DUPLICATE_FILE_GROUPS_SQL = """
SELECT sha256(content) AS sha256, octet_length(content) AS length, count(*) AS files,
       (count(*) - 1) * octet_length(content) AS saved_bytes, min(path) AS first_path
FROM small_files GROUP BY 1, 2 HAVING count(*) > 1
"""

EARLY_FILES_THEN_ALL_WITH_A_LINE_END_SQL = r"""
SELECT row_number() OVER (ORDER BY path) AS position, path, octet_length(content) AS length, sha256(content) AS sha256
FROM (
  SELECT path, CASE WHEN modified_at < TIMESTAMPTZ '2026-11-02 00:00:00+00' THEN content ELSE content || '\x0A'::BLOB END AS content
  FROM small_files
)
"""
