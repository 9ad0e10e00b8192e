"""DuckDB SQL stating the expected rows for single-snapshot merges and merge previews.

Replays fold many merges in sequence and have no plain-SQL statement here;
they are tested against merging snapshot after snapshot instead.
"""

from snapmart.plans.sql_fragments import FOUND_CTE, HISTORY, LISTING, TRACKED, TYPED_CTES

SNAPSHOT = "2025030100H_events.csv"
LOAD_TS = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"


def _merge(null_safe: bool, same_load: bool) -> str:
    if null_safe:
        diff = " OR ".join(f"o.{c} IS DISTINCT FROM d.{c}" for c in TRACKED)
    else:
        diff = " OR ".join(f"coalesce(o.{c} <> d.{c}, false)" for c in TRACKED)
    s_cols = ", ".join(f"s.{c}" for c in LISTING.split(", "))
    reopen = ("\n  UNION ALL SELECT " + s_cols + f", {LOAD_TS}, NULL, true FROM s "
              "WHERE s.id IN (SELECT id FROM o JOIN pairs USING (rk))") if same_load else ""
    return "WITH " + TYPED_CTES + f""",
s AS (SELECT * FROM typed WHERE snapshot = '{SNAPSHOT}'),
o AS (SELECT row_number() OVER () AS rk, * FROM event_history),
d AS (SELECT DISTINCT {LISTING} FROM s WHERE id IS NOT NULL),
pairs AS (SELECT o.rk, count(*) AS n FROM o JOIN d ON o.id = d.id
          WHERE o.is_current AND ({diff}) GROUP BY o.rk),
ok AS (SELECT NOT EXISTS (SELECT 1 FROM s WHERE bad) AND NOT EXISTS (SELECT 1 FROM pairs WHERE n >= 2) AS ok),
merged AS (
  SELECT {', '.join('o.' + c for c in LISTING.split(', '))}, o.effective_start_date,
         CASE WHEN p.rk IS NOT NULL THEN {LOAD_TS} ELSE o.effective_end_date END AS effective_end_date,
         CASE WHEN p.rk IS NOT NULL THEN false ELSE o.is_current END AS is_current
  FROM o LEFT JOIN pairs p ON o.rk = p.rk
  UNION ALL SELECT {s_cols}, {LOAD_TS}, NULL, true FROM s
  WHERE s.id IS NULL OR s.id NOT IN (SELECT id FROM event_history WHERE is_current AND id IS NOT NULL){reopen})
SELECT * FROM merged WHERE (SELECT ok FROM ok)
UNION ALL SELECT {HISTORY} FROM event_history WHERE NOT (SELECT ok FROM ok)"""


SCD2_MERGE = _merge(False, False)
SCD2_MERGE_CONVENTIONAL = _merge(True, True)

_DIFF = " OR ".join(f"coalesce(o.{c} <> s.{c}, false)" for c in TRACKED)

MERGE_PREVIEW = "WITH " + TYPED_CTES + f""",
s AS (SELECT * FROM passing WHERE snapshot = '{SNAPSHOT}'),
o AS (SELECT * FROM event_history WHERE is_current AND id IS NOT NULL),
n AS (SELECT id, count(*) AS n_open FROM o GROUP BY id),
c AS (SELECT DISTINCT s.file_id, s.row_no FROM s JOIN o ON o.id = s.id WHERE {_DIFF})
SELECT s.file_id, s.row_no, s.id,
  CASE WHEN s.id IS NULL THEN 'null_id'
       WHEN n.n_open IS NULL THEN 'insert'
       WHEN c.file_id IS NOT NULL THEN 'close'
       ELSE 'unchanged' END AS action,
  coalesce(n.n_open, 0) AS n_open
FROM s LEFT JOIN n ON n.id = s.id LEFT JOIN c ON c.file_id = s.file_id AND c.row_no = s.row_no"""

LANDING_DISCOVERY = "WITH " + FOUND_CTE.strip() + """
SELECT file_id, snapshot, path, size_bytes, modified_at FROM found"""
