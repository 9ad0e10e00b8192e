"""DuckDB SQL stating the expected rows for the reports over landed snapshot rows."""

from snapmart.plans.sql_fragments import (
    FOUND_CTE, LISTING, TRACKED, TYPED_CTES, norm, struct_of,
)

_P = "WITH " + TYPED_CTES + ",\n"
_SEQ = """
seq AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS previous_snapshot
        FROM (SELECT DISTINCT snapshot FROM passing))"""
_ROW = struct_of(TRACKED)

CSV_TYPED_SCAN = "WITH " + TYPED_CTES + f"\nSELECT snapshot, file_id, row_no, {LISTING} FROM passing"

SNAPSHOT_VALIDATION = "WITH " + TYPED_CTES + "," + FOUND_CTE + f""",
files AS (SELECT snapshot, count(*) AS n_files FROM found GROUP BY snapshot),
per AS (SELECT snapshot, count(*) AS n_rows, count(*) FILTER (WHERE bad) AS n_bad_rows,
               count(*) FILTER (WHERE id IS NULL) AS n_null_ids
        FROM typed GROUP BY snapshot),
dist AS (SELECT snapshot, count(*) AS n_distinct FROM (SELECT DISTINCT snapshot, {LISTING}
         FROM listing_snapshots) GROUP BY snapshot),
conf AS (SELECT snapshot, count(*) AS n_conflicting_ids FROM (
           SELECT snapshot, id FROM (SELECT DISTINCT snapshot, {LISTING} FROM listing_snapshots)
           WHERE id IS NOT NULL GROUP BY snapshot, id HAVING count(*) >= 2) GROUP BY snapshot)
SELECT f.snapshot, f.n_files, coalesce(p.n_rows, 0) AS n_rows,
       coalesce(p.n_bad_rows, 0) AS n_bad_rows, coalesce(p.n_null_ids, 0) AS n_null_ids,
       coalesce(p.n_rows, 0) - coalesce(d.n_distinct, 0) AS n_repeated_rows,
       coalesce(c.n_conflicting_ids, 0) AS n_conflicting_ids,
       CASE WHEN coalesce(p.n_bad_rows, 0) > 0 THEN 'failed' ELSE 'ok' END AS status
FROM files f LEFT JOIN per p USING (snapshot) LEFT JOIN dist d USING (snapshot)
LEFT JOIN conf c USING (snapshot)"""

EVENT_LIFESPAN = _P + f"""
x AS (SELECT 1)
SELECT id, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot,
       count(DISTINCT snapshot) AS n_snapshots, count(DISTINCT {_ROW}) AS n_versions
FROM passing WHERE id IS NOT NULL GROUP BY id"""

WITHDRAWN_EVENTS = _P + _SEQ + """,
per AS (SELECT id, snapshot, max(date) AS d FROM passing WHERE id IS NOT NULL GROUP BY id, snapshot),
last AS (SELECT id, arg_max(snapshot, snapshot) AS last_snapshot FROM per GROUP BY id)
SELECT l.id, l.last_snapshot, p.d AS date, s.snapshot AS next_snapshot
FROM last l JOIN per p ON p.id = l.id AND p.snapshot = l.last_snapshot
JOIN seq s ON s.previous_snapshot = l.last_snapshot
WHERE p.d IS NULL OR p.d >= CAST(strptime(substr(s.snapshot, 1, 8), '%Y%m%d') AS DATE)"""

RESCHEDULES = _P + """
r AS (SELECT * FROM passing WHERE id IS NOT NULL AND time IS NOT NULL),
per AS (SELECT id, snapshot, max(time) AS t FROM r GROUP BY id, snapshot)
SELECT id, n_times,
       (SELECT t FROM per p WHERE p.id = x.id ORDER BY snapshot LIMIT 1) AS first_time,
       (SELECT t FROM per p WHERE p.id = x.id ORDER BY snapshot DESC LIMIT 1) AS last_time
FROM (SELECT id, count(DISTINCT time) AS n_times FROM r GROUP BY id) x WHERE n_times >= 2"""

_SINGLE = f"""
single AS (
  SELECT * FROM (SELECT DISTINCT snapshot, id, {', '.join(TRACKED)} FROM passing WHERE id IS NOT NULL)
  QUALIFY count(*) OVER (PARTITION BY snapshot, id) = 1)"""
_CHANGED = "list_filter([" + ", ".join(
    f"CASE WHEN c.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in TRACKED) + "], lambda x: x IS NOT NULL)"

LISTING_CHANGES = _P + _SEQ + "," + _SINGLE + f"""
SELECT c.snapshot, s.previous_snapshot, c.id, {_CHANGED} AS changed_columns
FROM single c JOIN seq s ON c.snapshot = s.snapshot
JOIN single p ON p.snapshot = s.previous_snapshot AND p.id = c.id
WHERE len({_CHANGED}) > 0"""

SNAPSHOT_DIFF = _P + _SEQ + f""",
sig AS (SELECT snapshot, id, list_sort(list(r)) AS sig FROM (
          SELECT DISTINCT snapshot, id, CAST({_ROW} AS VARCHAR) AS r FROM passing WHERE id IS NOT NULL)
        GROUP BY snapshot, id),
cur AS (SELECT s.snapshot, s.previous_snapshot, g.id, g.sig FROM seq s JOIN sig g USING (snapshot)),
prev AS (SELECT s.snapshot, g.id, g.sig FROM seq s JOIN sig g ON g.snapshot = s.previous_snapshot),
pairs AS (SELECT coalesce(c.snapshot, p.snapshot) AS snapshot, c.sig AS csig, p.sig AS psig
          FROM cur c FULL JOIN prev p ON c.snapshot = p.snapshot AND c.id = p.id)
SELECT s.snapshot, s.previous_snapshot,
  count(*) FILTER (WHERE csig IS NOT NULL AND psig IS NULL) AS n_added,
  count(*) FILTER (WHERE csig IS NULL AND psig IS NOT NULL) AS n_removed,
  count(*) FILTER (WHERE csig IS NOT NULL AND psig IS NOT NULL AND csig <> psig) AS n_changed,
  count(*) FILTER (WHERE csig IS NOT NULL AND psig IS NOT NULL AND csig = psig) AS n_unchanged
FROM seq s LEFT JOIN pairs USING (snapshot) GROUP BY s.snapshot, s.previous_snapshot"""

DUPLICATE_LISTINGS = f"""
SELECT snapshot, id, count(*) AS n_rows, count(DISTINCT {_ROW}) AS n_distinct
FROM listing_snapshots WHERE id IS NOT NULL GROUP BY snapshot, id HAVING count(*) >= 2"""

VENUE_SPELLING_VARIANTS = f"""
SELECT normalized, list_sort(list(venue)) AS variants, sum(n) AS n_rows
FROM (SELECT {norm('venue')} AS normalized, venue, count(*) AS n FROM listing_snapshots
      WHERE venue IS NOT NULL GROUP BY ALL)
GROUP BY normalized HAVING count(*) >= 2"""

_FIRST = """
per AS (SELECT id, snapshot, max(date) AS d, min(city) AS c FROM passing
        WHERE id IS NOT NULL GROUP BY id, snapshot),
firsts AS (SELECT * FROM per QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot) = 1),
leads AS (SELECT id, c AS city,
                 CAST(d - CAST(strptime(substr(snapshot, 1, 8), '%Y%m%d') AS DATE) AS INTEGER) AS lead
          FROM firsts WHERE d IS NOT NULL AND c IS NOT NULL)"""

LEAD_TIME_BY_CITY = _P + _FIRST + """
SELECT city, count(*) AS n_events, avg(lead) AS avg_lead_days, min(lead) AS min_lead_days,
       max(lead) AS max_lead_days
FROM leads GROUP BY city"""

COLUMN_PROFILE = f"""
WITH t AS (SELECT snapshot, {LISTING} FROM listing_snapshots),
cells AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (value FOR "column" IN ({LISTING})))
SELECT snapshot, "column", count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(DISTINCT value) AS n_distinct, CAST(max(length(value)) AS INTEGER) AS max_length
FROM cells GROUP BY snapshot, "column" """

STALE_OPEN_VERSIONS = """
WITH s AS (SELECT max(snapshot) AS name FROM listing_snapshots)
SELECT h.id, h.date, h.effective_start_date,
       CASE WHEN h.date IS NOT NULL THEN h.date < CAST(strptime(substr(s.name, 1, 8), '%Y%m%d') AS DATE) END
         AS past
FROM event_history h, s
WHERE h.is_current AND h.id IS NOT NULL
  AND h.id NOT IN (SELECT id FROM listing_snapshots WHERE snapshot = s.name AND id IS NOT NULL)"""
