"""Reference SQL (DuckDB dialect) for the member and manifest jobs of ``plans.members``.

Each constant states, over views named like the input tables, what one job returns for
batches 0-10 of the 2023-12-18 snapshot.  Tests run them in DuckDB and compare.
"""

_BATCHES = """
batches AS (
  SELECT 'PMC' || lpad(n::VARCHAR, 3, '0') || 'xxxxxx' AS batch,
         'oa_comm_xml.PMC' || lpad(n::VARCHAR, 3, '0') || 'xxxxxx.baseline.2023-12-18.tar.gz' AS archive,
         'oa_comm_xml.PMC' || lpad(n::VARCHAR, 3, '0') || 'xxxxxx.baseline.2023-12-18.filelist.csv' AS list_file
  FROM range(0, 11) t(n)
)"""

# Cells a default CSV reader treats as missing.
_MISSING = ("'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', "
            "'<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'")

_MANIFEST = f"""
manifest AS (
  SELECT b.batch, f.line_no AS seq, f.article_file AS member
  FROM oa_file_lists f JOIN batches b USING (list_file)
  WHERE f.article_file IS NOT NULL AND f.article_file NOT IN ({_MISSING})
)"""

_BASE = """
entries AS (SELECT DISTINCT ON (archive, position) * FROM oa_members),
base AS (
  SELECT b.batch, e.archive, e.position, e.member, e.content, e.member_bytes
  FROM entries e JOIN batches b USING (archive)
),
winners AS (
  SELECT DISTINCT ON (batch, member) batch, member, position, content
  FROM base ORDER BY batch, member, position DESC
)"""

_STATUS = f"""
status AS (
  SELECT m.batch, m.seq, m.member,
         CASE WHEN w.position IS NULL THEN 'missing_file'
              WHEN octet_length(w.content) = 0 THEN 'empty_file'
              WHEN try(decode(w.content)) IS NULL THEN 'error'
              ELSE 'readable' END AS status,
         w.position
  FROM manifest m LEFT JOIN winners w USING (batch, member)
)"""

SELECT_ARCHIVES_SQL = f"""
WITH {_BATCHES}
SELECT DISTINCT m.archive, b.batch FROM oa_members m JOIN batches b USING (archive)
"""

EXPAND_ARCHIVES_SQL = f"""
WITH {_BATCHES}, {_BASE.strip()}
SELECT batch, position, member, content FROM base
"""

DECODE_MEMBERS_SQL = """
WITH entries AS (SELECT DISTINCT ON (archive, position) * FROM oa_members)
SELECT archive, position, member,
       CASE WHEN octet_length(content) = 0 THEN 'empty_file'
            WHEN try(decode(content)) IS NULL THEN 'error' ELSE 'ok' END AS status,
       CASE WHEN octet_length(content) > 0
            THEN regexp_replace(try(decode(content)), '\\r\\n?', chr(10), 'g') END AS xml
FROM entries
"""

READ_MANIFESTS_SQL = f"""
WITH {_BATCHES}, {_MANIFEST.strip()}
SELECT batch, seq, member FROM manifest
"""

LICENSE_FILTER_SQL = """
SELECT list_file, line_no, article_file, accession_id, license
FROM oa_file_lists WHERE license IN ('CC BY', 'CC0')
"""

LICENSE_SUMMARY_SQL = f"""
SELECT list_file, license, count(*) AS lines, count(DISTINCT accession_id) AS articles,
       count(*) FILTER (WHERE article_file IS NOT NULL AND article_file NOT IN ({_MISSING})) AS listed,
       coalesce(license IN ('CC BY', 'CC0'), false) AS allowed
FROM oa_file_lists GROUP BY list_file, license
"""

MANIFEST_JOIN_SQL = f"""
WITH {_BATCHES}, {_MANIFEST.strip()}, {_BASE.strip()}
SELECT m.batch, m.seq, m.member, w.position, w.content
FROM manifest m JOIN winners w USING (batch, member)
"""

LISTED_MEMBER_STATUS_SQL = f"""
WITH {_BATCHES}, {_MANIFEST.strip()}, {_BASE.strip()}, {_STATUS.strip()}
SELECT batch, seq, member, status, position FROM status
"""

UNLISTED_MEMBERS_SQL = f"""
WITH {_BATCHES}, {_MANIFEST.strip()}, {_BASE.strip()}
SELECT batch, position, member, member_bytes FROM base b
WHERE NOT EXISTS (SELECT 1 FROM manifest m WHERE m.batch = b.batch AND m.member = b.member)
"""

_NAMED = """
named AS (
  SELECT batch, seq, member, position,
         replace(regexp_extract(member, '([^/]*)$', 1), '.xml', '.json') AS name
  FROM status WHERE status = 'readable'
)"""

LATEST_PER_NAME_SQL = f"""
WITH {_BATCHES}, {_MANIFEST.strip()}, {_BASE.strip()}, {_STATUS.strip()}, {_NAMED.strip()}
SELECT DISTINCT ON (batch, name) batch, name, seq, member, position
FROM named ORDER BY batch, name, seq DESC
"""

NAME_COLLISIONS_SQL = f"""
WITH {_BATCHES}, {_MANIFEST.strip()}, {_BASE.strip()}, {_STATUS.strip()}, {_NAMED.strip()}
SELECT batch, name, count(*) AS lines, list_sort(list_distinct(list(member))) AS members, max(seq) AS kept_seq
FROM named GROUP BY batch, name HAVING count(*) >= 2
"""

BATCH_MEMBER_COUNTS_SQL = f"""
WITH {_BATCHES}, {_MANIFEST.strip()}, {_BASE.strip()}, {_STATUS.strip()}, {_NAMED.strip()},
present AS (
  SELECT b.batch FROM batches b
  WHERE EXISTS (SELECT 1 FROM oa_file_lists f WHERE f.list_file = b.list_file)
     OR EXISTS (SELECT 1 FROM oa_members m WHERE m.archive = b.archive)
),
per_batch AS (
  SELECT p.batch,
         (SELECT count(*) FROM status s WHERE s.batch = p.batch) AS listed,
         (SELECT count(*) FROM status s WHERE s.batch = p.batch AND s.status = 'missing_file') AS missing,
         (SELECT count(*) FROM status s WHERE s.batch = p.batch AND s.status = 'empty_file') AS empty,
         (SELECT count(*) FROM status s WHERE s.batch = p.batch AND s.status = 'error') AS error,
         (SELECT count(*) FROM status s WHERE s.batch = p.batch AND s.status = 'readable') AS readable,
         (SELECT count(DISTINCT name) FROM named n WHERE n.batch = p.batch) AS names,
         (SELECT count(*) FROM base e WHERE e.batch = p.batch) AS members
  FROM present p
)
SELECT * FROM per_batch
UNION ALL
SELECT NULL, sum(listed), sum(missing), sum(empty), sum(error), sum(readable), sum(names), sum(members)
FROM per_batch
"""

MEMBER_QUERIES_SQL = {
    "select_archives": SELECT_ARCHIVES_SQL,
    "expand_archives": EXPAND_ARCHIVES_SQL,
    "decode_members": DECODE_MEMBERS_SQL,
    "read_manifests": READ_MANIFESTS_SQL,
    "license_filter": LICENSE_FILTER_SQL,
    "license_summary": LICENSE_SUMMARY_SQL,
    "manifest_join": MANIFEST_JOIN_SQL,
    "listed_member_status": LISTED_MEMBER_STATUS_SQL,
    "unlisted_members": UNLISTED_MEMBERS_SQL,
    "latest_per_name": LATEST_PER_NAME_SQL,
    "name_collisions": NAME_COLLISIONS_SQL,
    "batch_member_counts": BATCH_MEMBER_COUNTS_SQL,
}
