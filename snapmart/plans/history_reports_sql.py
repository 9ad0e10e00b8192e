"""DuckDB SQL stating the expected rows for the reports over the history and current listings."""

from snapmart.plans.sql_fragments import LISTING, norm, struct_of, sunday_week

CUR = "WITH cur AS (SELECT * FROM event_history WHERE is_current)\n"

CURRENT_LISTINGS = f"SELECT {LISTING} FROM event_history WHERE is_current"

UPCOMING_EVENT_COUNT = CUR + """
SELECT count(DISTINCT id) AS n_events FROM cur
WHERE country = 'Netherlands' AND date >= DATE '2025-02-28' AND date < DATE '2025-02-28' + INTERVAL 30 DAY"""

EVENTS_BY_CITY_WEEK = CUR + f"""
SELECT city, CAST(year(date) AS INTEGER) AS year, {sunday_week('date')} AS week,
       count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM cur GROUP BY ALL"""

TOP_PROMOTERS = CUR + """
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, promotor_id) AS INTEGER) AS rank, *
FROM (SELECT promotor_id, count(DISTINCT id) AS n_events, count(DISTINCT venue) AS n_venues
      FROM cur WHERE promotor_id IS NOT NULL GROUP BY promotor_id)
QUALIFY rank <= 10"""

EVENTS_PER_DAY = CUR + "SELECT date, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM cur GROUP BY date"

EVENTS_BY_COUNTRY = CUR + """
SELECT country, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(DISTINCT city) AS n_cities
FROM cur GROUP BY country"""

VENUE_RANK_IN_CITY = CUR + """
SELECT city, venue, n_events,
       CAST(dense_rank() OVER (PARTITION BY city ORDER BY n_events DESC) AS INTEGER) AS rank
FROM (SELECT city, venue, count(*) AS n_events FROM cur
      WHERE city IS NOT NULL AND venue IS NOT NULL GROUP BY ALL)"""

BUSIEST_DAYS_PER_CITY = CUR + """
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY n_events DESC, date) AS INTEGER) AS rank,
       date, n_events
FROM (SELECT city, date, count(*) AS n_events FROM cur
      WHERE city IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 3"""

START_HOUR_DISTRIBUTION = CUR + """
SELECT TRY_CAST(substr(time, 1, 2) AS INTEGER) AS hour, count(*) AS n_rows FROM cur GROUP BY 1"""

PROMOTER_SHARE_BY_CITY = CUR + """
SELECT city, promotor_id, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY city) AS share
FROM (SELECT city, promotor_id, count(*) AS n_rows FROM cur WHERE city IS NOT NULL GROUP BY ALL)"""

VENUE_WEEK_OVER_WEEK = CUR + f"""
SELECT venue, year, week, n_events,
       lag(n_events) OVER (PARTITION BY venue ORDER BY year, week) AS prev_events,
       n_events - lag(n_events) OVER (PARTITION BY venue ORDER BY year, week) AS change
FROM (SELECT venue, CAST(year(date) AS INTEGER) AS year, {sunday_week('date')} AS week,
             count(*) AS n_events
      FROM cur WHERE venue IS NOT NULL AND date IS NOT NULL GROUP BY ALL)"""

LISTING_ROLLUP = CUR + """
SELECT CASE grouping(country, city, venue) WHEN 0 THEN 'venue' WHEN 1 THEN 'city'
            WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country, city, venue, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM cur GROUP BY ROLLUP (country, city, venue)"""

VENUE_NAME_CONFLICTS = CUR + f"""
SELECT venue, n_records, n_cities, n_rows, n_rows * (n_records - 1) AS extra_fact_rows
FROM (SELECT venue,
             count(DISTINCT {struct_of(['venue', 'city', 'country', 'postal_code', 'latitude', 'longitude', 'address'])}) AS n_records,
             count(DISTINCT city) AS n_cities, count(*) AS n_rows
      FROM cur WHERE venue IS NOT NULL GROUP BY venue)
WHERE n_records >= 2"""

EVENT_DUPLICATE_CLUSTERS = CUR + f"""
SELECT title, venue, date, time, list_sort(list(id)) AS ids, count(*) AS n_ids
FROM (SELECT DISTINCT {norm('name')} AS title, {norm('venue')} AS venue, date, time, id
      FROM cur WHERE id IS NOT NULL AND name IS NOT NULL AND venue IS NOT NULL AND date IS NOT NULL)
GROUP BY title, venue, date, time HAVING count(*) >= 2"""

EVENTS_NEAR_POINT = CUR + """
SELECT id, name, venue, date, distance_km FROM (
  SELECT *, 2 * 6371.0 * asin(sqrt(pow(sin(radians(latitude - 52.370) / 2), 2)
           + cos(radians(52.370)) * cos(radians(latitude)) * pow(sin(radians(longitude - 4.890) / 2), 2)))
           AS distance_km
  FROM cur WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
WHERE distance_km <= 5.0"""

HISTORY_AS_OF = f"""
SELECT {LISTING}, effective_start_date FROM event_history
WHERE effective_start_date <= TIMESTAMPTZ '2025-02-20 00:00:00+00'
  AND (effective_end_date IS NULL OR TIMESTAMPTZ '2025-02-20 00:00:00+00' < effective_end_date)"""

VERSION_COUNTS = """
SELECT id, count(*) AS n_versions, count(*) FILTER (WHERE is_current) AS n_open,
       min(effective_start_date) AS first_start, max(effective_start_date) AS last_start
FROM event_history WHERE id IS NOT NULL GROUP BY id"""

HISTORY_INTEGRITY_CHECK = """
WITH several AS (SELECT id FROM event_history WHERE is_current AND id IS NOT NULL
                 GROUP BY id HAVING count(*) >= 2),
flags AS (
  SELECT id,
    coalesce(is_current AND effective_end_date IS NOT NULL, false) AS open_with_end,
    coalesce(NOT is_current AND effective_end_date IS NULL, false) AS closed_without_end,
    coalesce(effective_end_date < effective_start_date, false) AS end_before_start,
    coalesce(is_current AND id IN (SELECT id FROM several), false) AS several_open,
    id IS NULL AS null_id
  FROM event_history)
SELECT 'open_with_end' AS rule, count(*) FILTER (WHERE open_with_end) AS n_rows,
       count(DISTINCT id) FILTER (WHERE open_with_end) AS n_ids FROM flags
UNION ALL SELECT 'closed_without_end', count(*) FILTER (WHERE closed_without_end),
       count(DISTINCT id) FILTER (WHERE closed_without_end) FROM flags
UNION ALL SELECT 'end_before_start', count(*) FILTER (WHERE end_before_start),
       count(DISTINCT id) FILTER (WHERE end_before_start) FROM flags
UNION ALL SELECT 'several_open', count(*) FILTER (WHERE several_open),
       count(DISTINCT id) FILTER (WHERE several_open) FROM flags
UNION ALL SELECT 'null_id', count(*) FILTER (WHERE null_id), 0 FROM flags"""

HISTORY_LOAD_AUDIT = """
WITH t AS (SELECT effective_start_date AS load_ts FROM event_history
           UNION SELECT effective_end_date FROM event_history WHERE effective_end_date IS NOT NULL)
SELECT t.load_ts,
  (SELECT count(*) FROM event_history h WHERE h.effective_start_date = t.load_ts) AS n_opened,
  (SELECT count(*) FROM event_history h WHERE h.effective_end_date = t.load_ts) AS n_closed,
  (SELECT count(*) FROM event_history h WHERE h.effective_start_date = t.load_ts AND h.id IS NULL)
    AS n_null_id_opened
FROM t"""
