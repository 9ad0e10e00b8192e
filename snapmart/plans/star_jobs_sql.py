"""DuckDB SQL stating the expected rows for the star and its dashboard queries.

Surrogate keys are free to differ between builds, so the tables are stated
without them: dimensions by their members, facts with the rows they refer to.
"""

from snapmart.plans.sql_fragments import FACT_ALL_COLUMNS, FACT_BY_NAME, STAR_CTES, sunday_week

_BY_NAME = "WITH " + STAR_CTES + "," + FACT_BY_NAME + "\n"
_ALL = "WITH " + STAR_CTES + "," + FACT_ALL_COLUMNS + "\n"

DIM_EVENT = "WITH " + STAR_CTES + "\nSELECT * EXCLUDE (event_sk) FROM dim_event"
DIM_VENUE = "WITH " + STAR_CTES + "\nSELECT * EXCLUDE (venue_sk) FROM dim_venue"

_FACT_ROWS = """
SELECT de.id, de.name, de.url, de.date, de.time, de.timezone, de.datetime,
       dv.venue, dv.city, dv.country, dv.postal_code, dv.latitude, dv.longitude, dv.address,
       f.promotor_name
FROM fct f LEFT JOIN dim_event de ON f.event_sk = de.event_sk
LEFT JOIN dim_venue dv ON f.venue_sk = dv.venue_sk"""

FCT_EVENTS = STAR_REFRESH = _BY_NAME + _FACT_ROWS
FCT_EVENTS_ALL_COLUMNS = _ALL + _FACT_ROWS

_VENUE_COUNTS = """
SELECT dv.venue, dv.city, count(*) AS n_events
FROM fct f JOIN dim_venue dv ON f.venue_sk = dv.venue_sk
WHERE dv.venue <> '' GROUP BY dv.venue, dv.city"""

EVENTS_BY_VENUE = _BY_NAME + _VENUE_COUNTS
EVENTS_BY_VENUE_ALL_COLUMNS = _ALL + _VENUE_COUNTS

EVENTS_BY_WEEK = _BY_NAME + f"""
SELECT {sunday_week('de.date')} AS week, count(*) AS n_events
FROM fct f LEFT JOIN dim_event de ON f.event_sk = de.event_sk GROUP BY 1"""

TOP_VENUES = _BY_NAME + f"""
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, venue, city) AS INTEGER) AS rank, *
FROM ({_VENUE_COUNTS}) QUALIFY rank <= 10"""
