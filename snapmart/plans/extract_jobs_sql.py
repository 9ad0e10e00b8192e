"""DuckDB SQL stating the expected rows for the page scan, flattening, horizon and extract."""

from snapmart.plans.sql_fragments import DATETIME_RE

_PAGES = """
pages AS (
  SELECT file_id, request_id, page_number, fetched_at, body,
         CASE WHEN json_valid(body)
              THEN coalesce(json_array_length(json_extract(body, '$._embedded.events')), 0)
              ELSE 0 END AS n_records
  FROM listing_pages),
sess AS (
  SELECT request_id, min(page_number) FILTER (WHERE n_records = 0 AND page_number >= 1) AS stop_page,
         min(fetched_at) AS started_at
  FROM pages GROUP BY request_id),
kept AS (
  SELECT p.*, s.stop_page, s.started_at FROM pages p JOIN sess s USING (request_id)
  WHERE p.page_number >= 1 AND (s.stop_page IS NULL OR p.page_number < s.stop_page))"""

PAGE_SCAN = "WITH " + _PAGES + "\nSELECT file_id, request_id, page_number, n_records FROM kept"

LOAD_METRICS = "WITH " + _PAGES + """
SELECT p.request_id,
  count(*) FILTER (WHERE r) AS n_pages_read,
  coalesce(sum(n_records) FILTER (WHERE r), 0) AS n_records,
  any_value(s.stop_page) AS stop_page,
  count(*) FILTER (WHERE NOT r) AS n_pages_ignored,
  coalesce(sum(n_records) FILTER (WHERE NOT r), 0) AS n_records_ignored
FROM (SELECT *, page_number >= 1 AND (stop_page IS NULL OR page_number < stop_page) AS r
      FROM pages JOIN sess USING (request_id)) p
JOIN sess s USING (request_id) GROUP BY p.request_id"""


def _f(path: str) -> str:
    return f"json_extract_string(ev, '{path}')"


_RECORDS = _PAGES + """,
recs AS (
  SELECT k.file_id, k.request_id, k.page_number, k.started_at, CAST(i AS INTEGER) AS position,
         json_extract(k.body, '$._embedded.events[' || i || ']') AS ev
  FROM kept k, range(CAST(k.n_records AS BIGINT)) t(i)),
flat AS (
  SELECT file_id, request_id, page_number, position, started_at,
    """ + ",\n    ".join([
    _f("$._embedded.venues[0].country.countryCode") + " AS country_code",
    _f("$.id") + " AS id", _f("$.name") + " AS name", _f("$.url") + " AS url",
    _f("$.dates.start.localDate") + " AS date", _f("$.dates.start.localTime") + " AS time",
    _f("$.dates.timeZone") + " AS timezone", _f("$.dates.start.dateTime") + " AS datetime",
    _f("$._embedded.venues[0].name") + " AS venue",
    _f("$._embedded.venues[0].city.name") + " AS city",
    _f("$._embedded.venues[0].country.name") + " AS country",
    _f("$._embedded.venues[0].postalCode") + " AS postal_code",
    _f("$._embedded.venues[0].location.latitude") + " AS latitude",
    _f("$._embedded.venues[0].location.longitude") + " AS longitude",
    _f("$._embedded.venues[0].address.line1") + " AS address",
    _f("$.promoter.name") + " AS promotor_id",
]) + """
  FROM recs)"""

_RECORD_COLUMNS = ("file_id, request_id, page_number, position, country_code, id, name, url, date, "
                   "time, timezone, datetime, venue, city, country, postal_code, latitude, longitude, "
                   "address, promotor_id")

PAGE_LISTINGS = "WITH " + _RECORDS + f"\nSELECT {_RECORD_COLUMNS} FROM flat"

_HORIZON = f"""
horizon AS (
  SELECT * FROM flat
  WHERE country_code = 'NL'
    AND (datetime IS NULL OR NOT regexp_full_match(datetime, '{DATETIME_RE}')
         OR try_strptime(datetime, '%Y-%m-%dT%H:%M:%SZ') IS NULL
         OR timezone('UTC', try_strptime(datetime, '%Y-%m-%dT%H:%M:%SZ'))
            <= timezone('UTC', CAST(CAST(timezone('UTC', started_at) AS DATE) + INTERVAL 28 DAY AS TIMESTAMP))))"""

HORIZON_FILTER = "WITH " + _RECORDS + "," + _HORIZON + f"\nSELECT {_RECORD_COLUMNS} FROM horizon"

EXTRACT_SNAPSHOT = "WITH " + _RECORDS + "," + _HORIZON + """,
named AS (SELECT *, strftime(timezone('UTC', started_at), '%Y%m%d%H') || 'H_events.csv' AS snapshot
          FROM horizon),
winner AS (SELECT arg_max(request_id, first_fetch) AS request_id
           FROM (SELECT request_id, min(fetched_at) AS first_fetch FROM listing_pages GROUP BY request_id)
           GROUP BY date_trunc('hour', first_fetch))
SELECT snapshot, CAST(row_number() OVER (PARTITION BY request_id ORDER BY page_number, position) AS BIGINT)
         AS row_no,
       nullif(id, '') AS id, nullif(name, '') AS name, nullif(url, '') AS url,
       nullif(date, '') AS date, nullif(time, '') AS time, nullif(timezone, '') AS timezone,
       nullif(datetime, '') AS datetime, nullif(venue, '') AS venue, nullif(city, '') AS city,
       nullif(country, '') AS country, nullif(postal_code, '') AS postal_code,
       nullif(latitude, '') AS latitude, nullif(longitude, '') AS longitude,
       nullif(address, '') AS address, nullif(promotor_id, '') AS promotor_id
FROM named WHERE request_id IN (SELECT request_id FROM winner)"""
