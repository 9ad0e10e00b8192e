"""DuckDB SQL stating the expected rows for events by type and the history with types."""

from snapmart.schemas import LISTING_COLUMNS

_TYPES = """
WITH entries AS (
  SELECT id, fetched_at, detail_id, list_filter(classifications, lambda e: e IS NOT NULL) AS e
  FROM event_classifications WHERE id IS NOT NULL),
chosen AS (
  SELECT id, fetched_at, detail_id, coalesce(list_filter(e, lambda x: coalesce(x."primary", false))[1], e[1]) AS e
  FROM entries),
cleaned AS (
  SELECT id, fetched_at, detail_id, CASE WHEN lower(trim(e.segment)) NOT IN ('', 'undefined') THEN
    array_to_string(list_transform(string_split(lower(trim(e.segment)), ' '),
                                   lambda w: upper(w[1]) || w[2:]), ' ') END AS segment,
    CASE WHEN lower(trim(e.genre)) NOT IN ('', 'undefined') THEN trim(e.genre) END AS genre
  FROM chosen)"""

EVENTS_BY_TYPE = _TYPES + """,
latest AS (
  SELECT * FROM cleaned QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, detail_id DESC) = 1)
SELECT segment, genre, count(DISTINCT h.id) AS n_events, count(*) AS n_listings
FROM event_history h LEFT JOIN latest l USING (id) WHERE h.is_current AND h.id IS NOT NULL GROUP BY segment, genre"""

# Asks for the type at every instant at which a row may be cut, and joins pieces that didn't change.
HISTORY_WITH_TYPES = _TYPES + f""",
history AS (SELECT *, row_number() OVER () AS n FROM event_history),
instants AS (
  SELECT n, id, effective_start_date AS t FROM history
  UNION SELECT h.n, h.id, c.fetched_at FROM history h JOIN cleaned c USING (id)
  WHERE c.fetched_at > effective_start_date AND (effective_end_date IS NULL OR c.fetched_at < effective_end_date)),
typed AS (
  SELECT i.n, i.t, c.segment, c.genre FROM instants i LEFT JOIN cleaned c ON c.id = i.id
  QUALIFY row_number() OVER (PARTITION BY i.n, i.t ORDER BY c.fetched_at <= i.t DESC,
    CASE WHEN c.fetched_at <= i.t THEN c.fetched_at END DESC, c.fetched_at, c.detail_id DESC) = 1),
cuts AS (
  SELECT * FROM typed WINDOW w AS (PARTITION BY n ORDER BY t)
  QUALIFY row_number() OVER w = 1 OR segment IS DISTINCT FROM lag(segment) OVER w
    OR genre IS DISTINCT FROM lag(genre) OVER w),
pieces AS (SELECT *, lead(t) OVER (PARTITION BY n ORDER BY t) AS next FROM cuts)
SELECT {", ".join(LISTING_COLUMNS)}, segment, genre, p.t AS effective_start_date,
       coalesce(next, effective_end_date) AS effective_end_date, is_current AND next IS NULL AS is_current
FROM pieces p JOIN history USING (n)"""
