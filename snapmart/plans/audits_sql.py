"""DuckDB SQL stating the expected rows for the audits, the history repair and competing events."""

from snapmart.plans.extract_jobs_sql import _RECORDS
from snapmart.plans.sql_fragments import FACT_BY_NAME, STAR_CTES
from snapmart.schemas import LISTING_COLUMNS, TRACKED_COLUMNS

_LISTING = ", ".join(LISTING_COLUMNS)
_TEXTS = ", ".join(f"nullif({c}, '') AS {c}" for c in LISTING_COLUMNS)

LANDING_RECONCILIATION = "WITH " + _RECORDS.replace("page_number >= 1", "page_number >= 0") + f""",
extracted AS (
  SELECT strftime(started_at, '%Y%m%d%H') || 'H_events.csv' AS snapshot, {_TEXTS} FROM flat),
landed AS (
  SELECT snapshot, {_TEXTS} FROM listing_snapshots WHERE snapshot IN (SELECT snapshot FROM extracted)),
missing AS (SELECT * FROM extracted EXCEPT ALL SELECT * FROM landed),
extra AS (SELECT * FROM landed EXCEPT ALL SELECT * FROM extracted)
SELECT s.snapshot, count(*) AS n_extracted,
       (SELECT count(*) FROM landed l WHERE l.snapshot = s.snapshot) AS n_landed,
       (SELECT count(*) FROM missing m WHERE m.snapshot = s.snapshot) AS n_missing,
       (SELECT count(*) FROM extra x WHERE x.snapshot = s.snapshot) AS n_extra,
       (SELECT count(DISTINCT m.id) FROM missing m JOIN extra x USING (snapshot, id)
        WHERE m.snapshot = s.snapshot) AS n_altered
FROM extracted s GROUP BY s.snapshot"""

_SAME = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER o" for c in TRACKED_COLUMNS)

HISTORY_REPAIR = f"""
WITH stayed AS (
  SELECT * FROM event_history WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, effective_start_date ORDER BY is_current DESC,
    effective_end_date DESC NULLS LAST, {", ".join(f"{c} NULLS FIRST" for c in TRACKED_COLUMNS)}) = 1),
marked AS (
  SELECT *, CASE WHEN row_number() OVER o > 1 AND {_SAME} THEN 0 ELSE 1 END AS begins
  FROM stayed WINDOW o AS (PARTITION BY id ORDER BY effective_start_date)),
counted AS (
  SELECT *, sum(begins) OVER (PARTITION BY id ORDER BY effective_start_date) AS version FROM marked),
versions AS (
  SELECT {_LISTING}, version, min(effective_start_date) AS begun, bool_or(is_current) AS open,
         greatest(max(effective_start_date), max(effective_end_date)) AS upto
  FROM counted GROUP BY {_LISTING}, version),
ended AS (
  SELECT *, coalesce(lead(begun) OVER (PARTITION BY id ORDER BY version), CASE WHEN NOT open THEN upto END) AS ended
  FROM versions)
SELECT {_LISTING}, begun AS effective_start_date, ended AS effective_end_date, ended IS NULL AS is_current
FROM ended"""


def _repeated(table: str, column: str) -> str:
    return (f"(SELECT count(*) FROM {table} WHERE {column} IN "
            f"(SELECT {column} FROM {table} GROUP BY {column} HAVING count(*) > 1))")


STAR_TESTS = "WITH " + STAR_CTES + "," + FACT_BY_NAME + f"""
SELECT unnest(['event_key', 'venue_key', 'fact_key', 'event_id', 'venue_name', 'fact_event', 'fact_venue',
               'fact_surplus']) AS test,
       unnest([0, 0, 0, {_repeated('dim_event', 'id')}, {_repeated('dim_venue', 'venue')},
               (SELECT count(*) FROM fct WHERE event_sk IS NULL), (SELECT count(*) FROM fct WHERE venue_sk IS NULL),
               (SELECT count(*) FROM fct) - (SELECT count(*) FROM event_history WHERE is_current)]) AS n_failures"""

COMPETING_EVENTS = """
WITH used AS (
  SELECT DISTINCT id, date, radians(latitude) AS lat, radians(longitude) AS lon FROM event_history
  WHERE is_current AND id IS NOT NULL AND date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
rivals AS (
  SELECT a.id, a.date, b.id AS rival, 2 * 6371.0 * asin(sqrt(
    sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)) AS km
  FROM used a JOIN used b ON a.date = b.date AND a.id <> b.id)
SELECT u.id, u.date, count(DISTINCT r.rival) AS n_rivals, min(r.km) AS nearest_km
FROM (SELECT DISTINCT id, date FROM used) u LEFT JOIN rivals r ON r.id = u.id AND r.date = u.date AND r.km <= 2.0
GROUP BY u.id, u.date"""
