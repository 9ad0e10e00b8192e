"""Shared pieces of the DuckDB SQL stating the expected rows used to test the Spark queries.

This SQL states what a query returns in plain SQL over the input
tables (registered as views under their own names); tests run it in DuckDB
and compare the rows with the Spark result.
"""

DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_RE = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DATETIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
DECIMAL_RE = "[+-]?[0-9]+(\\.[0-9]+)?"

LISTING = ("id, name, url, date, time, timezone, datetime, venue, city, country, "
           "postal_code, latitude, longitude, address, promotor_id")
TRACKED = [c.strip() for c in LISTING.split(",")][1:]
HISTORY = LISTING + ", effective_start_date, effective_end_date, is_current"

_DATE = f"CASE WHEN regexp_full_match(date, '{DATE_RE}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"
_DT = (f"CASE WHEN regexp_full_match(datetime, '{DATETIME_RE}') "
       f"THEN timezone('UTC', try_strptime(datetime, '%Y-%m-%dT%H:%M:%SZ')) END")


def _dec(c):
    return f"CASE WHEN regexp_full_match({c}, '{DECIMAL_RE}') THEN TRY_CAST({c} AS DOUBLE) END"


# Every snapshot row typed, with `bad` when a non-NULL cell fails its format,
# and `passing`: rows of snapshots without a bad row.
TYPED_CTES = f"""
typed AS (
  SELECT snapshot, file_id, row_no, id, name, url,
         {_DATE} AS date, time, timezone, {_DT} AS datetime,
         venue, city, country, postal_code,
         {_dec('latitude')} AS latitude, {_dec('longitude')} AS longitude,
         address, promotor_id,
         (date IS NOT NULL AND ({_DATE}) IS NULL)
      OR (time IS NOT NULL AND NOT regexp_full_match(time, '{TIME_RE}'))
      OR (datetime IS NOT NULL AND ({_DT}) IS NULL)
      OR (latitude IS NOT NULL AND ({_dec('latitude')}) IS NULL)
      OR (longitude IS NOT NULL AND ({_dec('longitude')}) IS NULL) AS bad
  FROM listing_snapshots),
passing AS (
  SELECT * FROM typed
  WHERE snapshot NOT IN (SELECT snapshot FROM typed WHERE bad))"""

# Current rows and the star, keys numbered in the order of all columns.
STAR_CTES = """
cur AS (SELECT * FROM event_history WHERE is_current),
dim_event AS (
  SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, name NULLS FIRST, url NULLS FIRST,
           date NULLS FIRST, time NULLS FIRST, timezone NULLS FIRST, datetime NULLS FIRST) AS BIGINT)
           AS event_sk, *
  FROM (SELECT DISTINCT id, name, url, date, time, timezone, datetime FROM cur WHERE id IS NOT NULL)),
dim_venue AS (
  SELECT CAST(row_number() OVER (ORDER BY venue NULLS FIRST, city NULLS FIRST, country NULLS FIRST,
           postal_code NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, address NULLS FIRST)
           AS BIGINT) AS venue_sk, *
  FROM (SELECT DISTINCT venue, city, country, postal_code, latitude, longitude, address
        FROM cur WHERE venue IS NOT NULL))"""

FACT_BY_NAME = """
fct_rows AS (
  SELECT de.event_sk, dv.venue_sk, c.promotor_id AS promotor_name
  FROM cur c LEFT JOIN dim_event de ON c.id = de.id LEFT JOIN dim_venue dv ON c.venue = dv.venue),
fct AS (
  SELECT CAST(row_number() OVER (ORDER BY event_sk NULLS FIRST, venue_sk NULLS FIRST,
           promotor_name NULLS FIRST) AS BIGINT) AS fct_event_sk, * FROM fct_rows)"""

FACT_ALL_COLUMNS = """
fct_rows AS (
  SELECT de.event_sk, dv.venue_sk, c.promotor_id AS promotor_name
  FROM cur c LEFT JOIN dim_event de ON c.id = de.id
  LEFT JOIN dim_venue dv ON c.venue = dv.venue AND c.city IS NOT DISTINCT FROM dv.city
    AND c.country IS NOT DISTINCT FROM dv.country AND c.postal_code IS NOT DISTINCT FROM dv.postal_code
    AND c.latitude IS NOT DISTINCT FROM dv.latitude AND c.longitude IS NOT DISTINCT FROM dv.longitude
    AND c.address IS NOT DISTINCT FROM dv.address),
fct AS (
  SELECT CAST(row_number() OVER (ORDER BY event_sk NULLS FIRST, venue_sk NULLS FIRST,
           promotor_name NULLS FIRST) AS BIGINT) AS fct_event_sk, * FROM fct_rows)"""

# Landed snapshot files, as discovery finds them with no day given.
FOUND_CTE = """
found AS (
  SELECT file_id, regexp_extract(path, '^landing/([^/]+\\.csv)(/[^/]+)?$', 1) AS snapshot,
         path, size_bytes, modified_at
  FROM landed_files
  WHERE regexp_extract(path, '^landing/([^/]+\\.csv)(/[^/]+)?$', 1) <> '' AND ends_with(path, '.csv'))"""


def norm(c: str) -> str:
    """Trim, collapse inner white space, lower-case."""
    return f"lower(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"


def sunday_week(c: str) -> str:
    return f"CAST(strftime({c}, '%U') AS INTEGER)"


def struct_of(cols, prefix="") -> str:
    return "struct_pack(" + ", ".join(f"{c} := {prefix}{c}" for c in cols) + ")"
