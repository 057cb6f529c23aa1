"""SQL stating the expected results of the friendship graph jobs, written for DuckDB.

The graph walks use plain recursive reachability, which is quadratic in the
size of a connected group; they are meant for small test tables only.
"""

CLEAN_EDGES_CTE = """
e AS (SELECT DISTINCT person, friend FROM friend_edges WHERE friend IS NOT NULL)"""

LINKS_CTE = """
links AS (
  SELECT person AS src, friend AS dst FROM friend_edges WHERE friend IS NOT NULL AND person <> friend
  UNION
  SELECT friend AS src, person AS dst FROM friend_edges WHERE friend IS NOT NULL AND person <> friend
),
ids AS (
  SELECT person AS id FROM friend_edges UNION SELECT friend AS id FROM friend_edges WHERE friend IS NOT NULL
)"""

COMMON_FRIENDS_SQL = f"""
WITH {CLEAN_EDGES_CTE}
SELECT a.person AS person_a, b.person AS person_b, string_agg(a.friend, ' ' ORDER BY a.friend) AS friends
FROM e a JOIN e b ON a.friend = b.friend AND a.person < b.person
GROUP BY a.person, b.person
"""

FRIEND_LISTS_SQL = """
SELECT person,
       coalesce(array_to_string(list_sort(list_distinct(list(friend) FILTER (WHERE friend IS NOT NULL))), ' '), '') AS friends,
       count(DISTINCT friend) AS n_friends
FROM friend_edges GROUP BY person
"""

RECOMMENDATIONS_SQL = f"""
WITH {CLEAN_EDGES_CTE},
shared AS (
  SELECT a.person AS person, b.person AS candidate, count(*) AS shared
  FROM e a JOIN e b ON a.friend = b.friend AND a.person <> b.person
  GROUP BY a.person, b.person
),
fresh AS (
  SELECT s.* FROM shared s
  WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.person = s.person AND e.friend = s.candidate)
)
SELECT person, CAST(rank AS INTEGER) AS rank, candidate, shared FROM (
  SELECT *, row_number() OVER (PARTITION BY person ORDER BY shared DESC, candidate) AS rank FROM fresh
) WHERE rank <= 5
"""

COMPONENTS_SQL = f"""
WITH RECURSIVE {LINKS_CTE},
reach(id, r) AS (
  SELECT id, id FROM ids
  UNION
  SELECT reach.id, links.dst FROM reach JOIN links ON links.src = reach.r
)
SELECT id AS person, min(r) AS component FROM reach GROUP BY id
"""

DISTANCES_SQL = f"""
WITH RECURSIVE {LINKS_CTE},
walk(id, hops) AS (
  SELECT min(id), 0 FROM ids
  UNION
  SELECT links.dst, walk.hops + 1 FROM walk JOIN links ON links.src = walk.id
  WHERE walk.hops < (SELECT count(*) FROM ids)
)
SELECT id AS person, CAST(min(hops) AS BIGINT) AS hops FROM walk GROUP BY id
"""

DEGREES_SQL = f"""
WITH {CLEAN_EDGES_CTE},
ids AS (SELECT person AS id FROM friend_edges UNION SELECT friend FROM e)
SELECT ids.id AS person,
       (SELECT count(*) FROM e WHERE e.person = ids.id) AS out_degree,
       (SELECT count(*) FROM e WHERE e.friend = ids.id) AS in_degree
FROM ids
"""

MUTUAL_PAIRS_SQL = f"""
WITH {CLEAN_EDGES_CTE}
SELECT a.person AS person_a, a.friend AS person_b
FROM e a JOIN e b ON a.person = b.friend AND a.friend = b.person
WHERE a.person < a.friend
"""
