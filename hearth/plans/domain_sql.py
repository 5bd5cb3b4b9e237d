"""DuckDB SQL stating what the budget, location, work-hours and notes models
return, over the raw tables registered as views under their names.  Tests
run them and compare the results with the Spark jobs."""

from hearth.plans.finance_sql import (
    CALENDAR_CTE,
    DIM_CALENDAR_CTE,
    DIM_CATEGORY_CTE,
    HOLIDAYS_CTE,
    STAGED_POSTINGS_CTE,
)

_CAL = (
    HOLIDAYS_CTE.format(first_year=2019, last_year=2025)
    + ","
    + CALENDAR_CTE.format(start="2019-01-01", end="2025-12-31")
    + ","
    + DIM_CALENDAR_CTE
)

_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Budget sheet rows on the sheet of their own year, blanks as 0, typed.
STAGED_BUDGET_CTE = (
    """
staged_budget AS (
    SELECT Category AS budget_category, "Type" AS transaction_type,
           CASE WHEN upper(trim(Running_Budget)) IN ('TRUE', '1') THEN TRUE
                WHEN upper(trim(Running_Budget)) IN ('FALSE', '0') THEN FALSE END AS running_budget,
           CAST("Year" AS INTEGER) AS year,
"""
    + ",\n".join(f'           CAST(round(COALESCE("{m}", 0), 2) AS DECIMAL(9,2)) AS {m.lower()}' for m in _MONTHS)
    + """
    FROM budget_sheet
    WHERE "Year" = TRY_CAST(sheet_title AS INTEGER)
)"""
)

BUDGET_MONTHS_CTE = (
    """
budget_months AS (
    SELECT budget_category, transaction_type, running_budget, year, month_name, amount,
           last_day(make_date(year, CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep',
                                                        'oct','nov','dec'], month_name) AS INTEGER), 1)) AS month_end
    FROM (UNPIVOT staged_budget ON jan, feb, mar, apr, may, jun, jul, aug, sep, oct, nov, dec
          INTO NAME month_name VALUE amount)
),
fct_budget AS (
    SELECT CAST(year(month_end) * 10000 + month(month_end) * 100 + day(month_end) AS BIGINT) AS calendar_id,
           md5(COALESCE(CAST(budget_category AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS category_id,
           transaction_type, CAST(amount AS DECIMAL(9,2)) AS amount, running_budget
    FROM budget_months
)"""
)

STAGE_BUDGET_SQL = "WITH " + STAGED_BUDGET_CTE + " SELECT * FROM staged_budget"
FCT_BUDGET_SQL = "WITH " + STAGED_BUDGET_CTE + "," + BUDGET_MONTHS_CTE + " SELECT * FROM fct_budget"

BUDGET_REPORT_SQL = (
    "WITH "
    + STAGED_BUDGET_CTE
    + ","
    + BUDGET_MONTHS_CTE
    + ","
    + STAGED_POSTINGS_CTE
    + ","
    + DIM_CATEGORY_CTE
    + ","
    + _CAL
    + """
SELECT k.category, f.transaction_type AS category_type, k.expense_type, k.main_category, f.running_budget,
       CAST(c.year AS INTEGER) AS year, CAST(c.month_actual AS INTEGER) AS month_actual,
       c.month_name_long, c.month_name_short, c.month_zero_added,
       c.year || '-' || c.month_zero_added AS month,
       CAST(f.amount AS DECIMAL(10,2)) AS amount
FROM fct_budget f
LEFT JOIN dim_calendar c ON c.calendar_id = f.calendar_id
LEFT JOIN dim_category k ON k.category_id = f.category_id"""
)

BUDGET_VS_ACTUALS_SQL = (
    "WITH "
    + STAGED_BUDGET_CTE
    + ","
    + BUDGET_MONTHS_CTE
    + ","
    + STAGED_POSTINGS_CTE
    + """,
b AS (SELECT budget_category AS category, strftime(month_end, '%Y-%m') AS month,
             CAST(SUM(amount) AS DECIMAL(38,2)) AS budgeted
      FROM budget_months GROUP BY 1, 2),
a AS (SELECT category, strftime(posting_at, '%Y-%m') AS month, CAST(SUM(amount) AS DECIMAL(38,2)) AS actual
      FROM staged_postings
      WHERE category IS NOT NULL AND category <> 'None' AND posting_at IS NOT NULL
      GROUP BY 1, 2)
SELECT CASE WHEN b.month IS NOT NULL THEN b.category ELSE a.category END AS category,
       COALESCE(b.month, a.month) AS month, b.budgeted, a.actual
FROM b FULL OUTER JOIN a ON b.category IS NOT DISTINCT FROM a.category AND b.month = a.month"""
)

_UTC = r"""CASE WHEN regexp_matches({c}, '([+-]\d\d:?\d\d|Z)$')
                THEN timezone('UTC', CAST({c} AS TIMESTAMPTZ)) ELSE CAST({c} AS TIMESTAMP) END"""

STAGE_BUDGET_PAGES_SQL = (
    "SELECT id, "
    + _UTC.format(c="created_time")
    + " AS created_at, "
    + _UTC.format(c="last_edited_time")
    + """ AS modified_at,
       replace(properties_Category_select_name, '´', ',') AS budget_category,
       properties_Type_select_name AS transaction_type,
       CAST(properties_Year_select_name AS VARCHAR) AS year, url, """
    + ", ".join(f"properties_{m}_number AS {m.lower()}" for m in _MONTHS)
    + " FROM budget_pages"
)

# ------------------------------------------------------------------ location


def _positions(where: str, with_entity: bool = False) -> str:
    entity = "entity_id, " if with_entity else ""
    return (
        f"""
SELECT {entity}"""
        + _UTC.format(c="last_updated")
        + """ AS create_at,
       state AS location,
       TRY_CAST(map_extract_value(attributes, 'latitude') AS DOUBLE) AS latitude_degrees,
       TRY_CAST(map_extract_value(attributes, 'longitude') AS DOUBLE) AS longitude_degrees,
       TRY_CAST(map_extract_value(attributes, 'course') AS DOUBLE) AS course_degrees,
       TRY_CAST(map_extract_value(attributes, 'speed') AS DOUBLE) AS speed_meters_per_second,
       TRY_CAST(map_extract_value(attributes, 'altitude') AS DOUBLE) AS altitude_meters,
       map_extract_value(attributes, 'gps_accuracy') AS gps_accuracy_meters,
       map_extract_value(attributes, 'vertical_accuracy') AS vertical_accuracy_meters
FROM device_states
WHERE map_extract_value(attributes, 'latitude') IS NOT NULL
  AND map_extract_value(attributes, 'longitude') IS NOT NULL
  AND """
        + where
    )


STAGED_POSITIONS_CTE = "positions AS (" + _positions("entity_id = 'device_tracker.family_phone'") + ")"

_POS_ORDER = """create_at NULLS LAST, latitude_degrees NULLS LAST, longitude_degrees NULLS LAST, location NULLS LAST,
    course_degrees NULLS LAST, speed_meters_per_second NULLS LAST, altitude_meters NULLS LAST,
    gps_accuracy_meters NULLS LAST, vertical_accuracy_meters NULLS LAST"""

_FACT_COLUMNS = """
       md5(COALESCE(CAST(latitude_degrees AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           COALESCE(CAST(longitude_degrees AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS location_id,
       gps_accuracy_meters,
       COALESCE(year(create_at) * 10000 + month(create_at) * 100 + day(create_at), 0)::BIGINT AS event_date_id,
       COALESCE(hour(create_at) * 10000 + minute(create_at) * 100 + second(create_at), 0)::BIGINT AS event_time_id,
       date_diff('minute', prev_at, create_at)::BIGINT AS duration_minutes,
       speed_meters_per_second * 3.6 AS speed_kilometers_per_hour,
       course_degrees,
       CASE WHEN location = 'not_home' THEN 'Unknown' WHEN location = 'home' THEN 'Home' ELSE location END
           AS known_location"""

FCT_POSITIONS_CTE = (
    STAGED_POSITIONS_CTE
    + """,
fct_positions AS (
    SELECT"""
    + _FACT_COLUMNS
    + """
    FROM (SELECT *, lag(create_at) OVER (ORDER BY """
    + _POS_ORDER
    + """) AS prev_at FROM positions)
)"""
)

STAGE_POSITIONS_SQL = "WITH " + STAGED_POSITIONS_CTE + " SELECT * FROM positions"
FCT_POSITIONS_SQL = "WITH " + FCT_POSITIONS_CTE + " SELECT * FROM fct_positions"
FCT_POSITIONS_BY_DEVICE_SQL = (
    "WITH tracked AS ("
    + _positions("starts_with(entity_id, 'device_tracker.')", with_entity=True)
    + ") SELECT entity_id,"
    + _FACT_COLUMNS
    + " FROM (SELECT *, lag(create_at) OVER (PARTITION BY entity_id ORDER BY "
    + _POS_ORDER
    + ") AS prev_at FROM tracked)"
)
TIME_PER_PLACE_SQL = (
    "WITH "
    + FCT_POSITIONS_CTE
    + """
SELECT known_location, event_date_id, CAST(SUM(duration_minutes) AS BIGINT) AS minutes,
       CAST(COUNT(*) AS BIGINT) AS fixes
FROM fct_positions GROUP BY 1, 2"""
)

_HAVERSINE = """2 * 6371000.0 * asin(sqrt(least(1.0,
        pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""

STEP_DISTANCE_SQL = (
    "WITH "
    + STAGED_POSITIONS_CTE
    + """
SELECT create_at, latitude_degrees, longitude_degrees, """
    + _HAVERSINE.format(lat1="plat", lon1="plon", lat2="latitude_degrees", lon2="longitude_degrees")
    + """ AS distance_meter
FROM (SELECT *, lag(latitude_degrees) OVER w AS plat, lag(longitude_degrees) OVER w AS plon
      FROM positions WINDOW w AS (ORDER BY """
    + _POS_ORDER
    + "))"
)

_POINTS = "points AS (SELECT DISTINCT latitude_degrees, longitude_degrees FROM positions)"

NEAREST_ADDRESS_SQL = (
    "WITH "
    + STAGED_POSITIONS_CTE
    + ","
    + _POINTS
    + """
SELECT latitude_degrees, longitude_degrees, address_id, adressebetegnelse, distance_meters
FROM (SELECT p.latitude_degrees, p.longitude_degrees, a.address_id, a.adressebetegnelse, """
    + _HAVERSINE.format(lat1="p.latitude_degrees", lon1="p.longitude_degrees", lat2="a.latitude", lon2="a.longitude")
    + """ AS distance_meters
      FROM points p, address_points a)
QUALIFY row_number() OVER (PARTITION BY latitude_degrees, longitude_degrees
                           ORDER BY distance_meters, address_id) = 1"""
)

GEOFENCE_LABELS_SQL = (
    "WITH "
    + STAGED_POSITIONS_CTE
    + ","
    + _POINTS
    + """
SELECT DISTINCT p.latitude_degrees, p.longitude_degrees, COALESCE(z.name, '?') AS location_of_interest
FROM points p LEFT JOIN zones z ON """
    + _HAVERSINE.format(lat1="p.latitude_degrees", lon1="p.longitude_degrees", lat2="z.latitude", lon2="z.longitude")
    + " < 100"
)

PENDING_POINTS_SQL = (
    "WITH "
    + STAGED_POSITIONS_CTE
    + ","
    + _POINTS
    + """
SELECT * FROM points p
WHERE NOT EXISTS (SELECT 1 FROM geo_addresses g
                  WHERE g.latitude_degrees = p.latitude_degrees AND g.longitude_degrees = p.longitude_degrees)"""
)

_FIELDS = """adressebetegnelse, vejstykke_navn, husnr, postnummer_nr, postnummer_navn, adgangspunkt_hoejde,
       sogn_navn, region_navn, landsdel_navn, retskreds_navn, politikreds_navn, storkreds_navn, valglandsdel_navn"""

ADDRESS_LOOKUP_LOAD_SQL = (
    "WITH "
    + STAGED_POSITIONS_CTE
    + ","
    + _POINTS
    + """,
pending AS (SELECT * FROM points p
            WHERE NOT EXISTS (SELECT 1 FROM geo_addresses g WHERE g.latitude_degrees = p.latitude_degrees
                                                              AND g.longitude_degrees = p.longitude_degrees)),
best AS (SELECT p.latitude_degrees, p.longitude_degrees, a.address_id
         FROM pending p, address_points a
         QUALIFY row_number() OVER (PARTITION BY p.latitude_degrees, p.longitude_degrees
                                    ORDER BY """
    + _HAVERSINE.format(lat1="p.latitude_degrees", lon1="p.longitude_degrees", lat2="a.latitude", lon2="a.longitude")
    + """, a.address_id) = 1)
SELECT b.latitude_degrees, b.longitude_degrees, """
    + ", ".join("a." + f.strip() for f in _FIELDS.replace("\n", " ").split(","))
    + """, DATE '2025-01-01' AS lookup_date
FROM best b JOIN address_points a USING (address_id)"""
)

STAGE_ADDRESSES_SQL = "SELECT * FROM geo_addresses"
STAGE_ZONES_SQL = "SELECT id, name, latitude, longitude, radius FROM zones"

POSITIONS_KEYED_REPLACE_SQL = (
    "WITH stored AS ("
    + _positions("entity_id = 'device_tracker.family_phone' AND load_date < DATE '2024-07-01'")
    + "), batch AS ("
    + _positions("entity_id = 'device_tracker.family_phone' AND load_date >= DATE '2024-07-01'")
    + """)
SELECT * FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.latitude_degrees IS NOT DISTINCT FROM s.latitude_degrees
                                          AND b.longitude_degrees IS NOT DISTINCT FROM s.longitude_degrees)
UNION ALL SELECT * FROM batch"""
)

MISSING_DAYS_SQL = """
SELECT CAST(d AS DATE) AS missing_day
FROM generate_series(DATE '2024-12-21', DATE '2025-01-19', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT DISTINCT load_date FROM device_states WHERE load_date IS NOT NULL)"""

LOCATIONS_CTE = (
    _POINTS
    + """,
locations AS (
    SELECT DISTINCT
           md5(CAST(p.latitude_degrees AS VARCHAR) || '-' || CAST(p.longitude_degrees AS VARCHAR)) AS location_id,
           p.latitude_degrees, p.longitude_degrees,
           CASE WHEN g.latitude_degrees IS NULL THEN 0 ELSE 1 END AS address_matched,
           """
    + ", ".join("g." + f.strip() for f in _FIELDS.replace("\n", " ").split(","))
    + """
    FROM points p LEFT JOIN geo_addresses g
      ON g.latitude_degrees = p.latitude_degrees AND g.longitude_degrees = p.longitude_degrees
)"""
)

LOCATIONS_REPORT_SQL = "WITH " + STAGED_POSITIONS_CTE + "," + LOCATIONS_CTE + " SELECT * FROM locations"

POSITIONS_REPORT_SQL = (
    "WITH "
    + FCT_POSITIONS_CTE
    + ","
    + LOCATIONS_CTE
    + ","
    + _CAL
    + """,
dim_time AS (
    SELECT COALESCE(hour(t) * 10000 + minute(t) * 100 + second(t), 0)::BIGINT AS time_id,
           strftime(t, '%H:%M:%S') AS second_string
    FROM (SELECT TIMESTAMP '1900-01-01 00:00:00' + n * INTERVAL 1 SECOND AS t FROM range(1, 86401) r(n))
)
SELECT l.latitude_degrees AS latitude, l.longitude_degrees AS longitude, f.known_location AS location_of_interest,
       c.date_actual, t.second_string, f.duration_minutes, 0 AS distance_meter
FROM fct_positions f
LEFT JOIN locations l ON l.location_id = f.location_id
LEFT JOIN dim_calendar c ON c.calendar_id = f.event_date_id
LEFT JOIN dim_time t ON t.time_id = f.event_time_id"""
)

HIGH_WATERMARKS_SQL = """
SELECT 'store_receipts' AS source,
       COALESCE(max(archive_modified_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS watermark FROM store_receipts
UNION ALL SELECT 'hour_cells', COALESCE(max(object_modified_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') FROM hour_cells
UNION ALL SELECT 'note_commits', max(committer_date) FROM note_commits
UNION ALL SELECT 'device_states', timezone('UTC', CAST(max(load_date) AS TIMESTAMP)) FROM device_states"""

# ------------------------------------------------------------------ work hours

_SECTION_MARKERS = [
    ("consultancy", "Details Overview - Consultancy Hours", 1),
    ("presales", "Details Overview - Presales Hours", 2),
    ("development", "Details Overview - Internal Development Hours", 3),
    ("vacation", "Details Overview - Vacation Hours", 4),
    ("management", "Details Overview - Internal Management Hours", 5),
]

WORK_HOURS_CTE = (
    """
latest AS (
    SELECT DISTINCT ON (object_name, object_modified_at, row_idx, col_idx) *
    FROM hour_cells
    WHERE object_modified_at = (SELECT max(object_modified_at) FROM hour_cells h2
                                WHERE h2.object_name = hour_cells.object_name)
),
markers AS (
    SELECT object_name, section, pos, min(row_idx) AS marker_row FROM (
        SELECT object_name, row_idx, 'overview' AS section, 0 AS pos FROM latest
        WHERE col_idx = CASE layout_version WHEN 'v2' THEN 2 WHEN 'v3' THEN 1 END
          AND starts_with(value, 'Employee: ')
"""
    + "".join(
        f"""        UNION ALL SELECT object_name, row_idx, '{n}', {p} FROM latest
        WHERE col_idx = CASE layout_version WHEN 'v2' THEN 2 WHEN 'v3' THEN 1 END AND contains(value, '{m}')
"""
        for n, m, p in _SECTION_MARKERS
    )
    + """    ) GROUP BY 1, 2, 3
),
bounds AS (
    SELECT m.object_name, m.section, m.marker_row + 1 AS header_row, m.marker_row + 2 AS first_row,
           COALESCE(lead(m.marker_row) OVER (PARTITION BY m.object_name ORDER BY m.pos) - 3,
                    (SELECT max(row_idx) FROM latest l WHERE l.object_name = m.object_name) - 1) AS last_row
    FROM markers m
),
named AS (
    SELECT d.object_name, b.section, d.row_idx, h.value AS header, d.value
    FROM latest d
    JOIN bounds b ON b.object_name = d.object_name AND d.row_idx BETWEEN b.first_row AND b.last_row
    LEFT JOIN latest h ON h.object_name = d.object_name AND h.row_idx = b.header_row AND h.col_idx = d.col_idx
         AND h.value IS NOT NULL
    WHERE b.section <> 'overview'
)"""
)


def _detail_sql(section: str, columns: list[tuple[str, str]]) -> str:
    cols = ",\n       ".join(f"max(CASE WHEN header = '{h}' THEN value END) AS \"{out}\"" for h, out in columns)
    return (
        "WITH "
        + WORK_HOURS_CTE
        + f"""
SELECT {cols}, object_name
FROM named WHERE section = '{section}'
GROUP BY object_name, row_idx"""
    )


CONSULTANCY_HOURS_DETAIL_SQL = _detail_sql(
    "consultancy", [("Date", "Date"), ("Customer", "Customer"), ("Project", "Project"), ("Hours", "Hours")]
)
PRESALES_HOURS_DETAIL_SQL = _detail_sql("presales", [("Date", "Date"), ("Customer", "Customer"), ("Hours", "Hours")])
DEVELOPMENT_HOURS_DETAIL_SQL = _detail_sql(
    "development", [("Date", "Date"), ("Activity", "Activity"), ("Internal Dev. Hours", "Hours")]
)
MANAGEMENT_HOURS_DETAIL_SQL = _detail_sql(
    "management", [("Date", "Date"), ("Activity", "Activity"), ("Hours", "Hours")]
)
_VACATION = (
    "WITH "
    + WORK_HOURS_CTE
    + """,
vacation AS (
    SELECT max(CASE WHEN header = 'date' THEN value END) AS effective_date,
           max(CASE WHEN header = 'Vacation Hours' THEN value END) AS vacation_hours
    FROM named WHERE section = 'vacation' GROUP BY object_name, row_idx
)"""
)
STAGE_VACATION_HOURS_SQL = _VACATION + " SELECT * FROM vacation"
_VACATION_FACTS = """,
vacation_days AS (
    SELECT COALESCE(CAST(strftime(CAST(left(effective_date, 10) AS DATE), '%Y%m%d') AS BIGINT), 0) AS calendar_id
    FROM vacation
)"""
FCT_VACATION_DAYS_SQL = _VACATION + _VACATION_FACTS + " SELECT * FROM vacation_days"
VACATION_REPORT_SQL = (
    _VACATION
    + _VACATION_FACTS
    + ","
    + _CAL
    + """
SELECT c.date_actual, c.weekday_actual, c.weekday_name_short, c.weekday_name_long, c.month_actual,
       c.month_name_short, c.month_name_long, c.quarter_name, c.year
FROM vacation_days v JOIN dim_calendar c ON c.calendar_id = v.calendar_id
WHERE c.month_name_long = 'December'
ORDER BY c.date_actual"""
)

# ------------------------------------------------------------------ notes

STAGE_COMMITS_SQL = (
    "SELECT hash, author_date, committer_date, deletions, insertions, lines, files FROM note_commits"
)

DONE_LINES_SQL = """
WITH notes AS (
    SELECT * FROM note_files
    WHERE string_split(filename, '.')[-1] NOT IN ('png', 'edn', 'gitignore', 'DS_Store', 'eml', 'logseq', 'drawio')
),
pairs AS (
    SELECT filename, unnest(diff_parsed.added) AS pair, 'added' AS change_type FROM notes
    UNION ALL
    SELECT filename, unnest(diff_parsed.deleted) AS pair, 'deleted' AS change_type FROM notes
)
SELECT DISTINCT filename, pair[1] AS line_number, pair[2] AS line_text, change_type
FROM pairs WHERE contains(pair[2], 'DONE')"""

DIFF_LINES_SQL = r"""
WITH files AS (
    SELECT row_number() OVER () AS rid, commit_hash, filename, load_date, diff
    FROM note_files WHERE diff IS NOT NULL AND diff <> ''
),
lines AS (
    SELECT rid, commit_hash, filename, load_date, pos, line,
           CASE WHEN regexp_matches(line, '^@@ -[0-9]+(,[0-9]+)? \+[0-9]+(,[0-9]+)? @@') THEN '@'
                ELSE left(line, 1) END AS kind
    FROM (SELECT rid, commit_hash, filename, load_date,
                 unnest(string_split(diff, chr(10))) AS line,
                 unnest(range(1, len(string_split(diff, chr(10))) + 1)) AS pos
          FROM files)
),
hunks AS (
    SELECT *, SUM(CASE WHEN kind = '@' THEN 1 ELSE 0 END) OVER (PARTITION BY rid ORDER BY pos) AS hunk FROM lines
),
numbered AS (
    SELECT *,
           CAST(regexp_extract(first_value(line) OVER h, '^@@ -([0-9]+)', 1) AS BIGINT) AS old0,
           CAST(regexp_extract(first_value(line) OVER h, '\+([0-9]+)', 1) AS BIGINT) AS new0,
           COALESCE(SUM(CASE WHEN kind IN (' ', '-') THEN 1 ELSE 0 END)
                    OVER (h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS old_seen,
           COALESCE(SUM(CASE WHEN kind IN (' ', '+') THEN 1 ELSE 0 END)
                    OVER (h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS new_seen
    FROM hunks
    WINDOW h AS (PARTITION BY rid, hunk ORDER BY pos)
)
SELECT commit_hash, filename, load_date,
       CASE WHEN kind = '+' THEN 'added' ELSE 'deleted' END AS change_type,
       CAST(CASE WHEN kind = '+' THEN new0 + new_seen ELSE old0 + old_seen END AS BIGINT) AS line_number,
       substr(line, 2) AS line_text
FROM numbered WHERE hunk > 0 AND kind IN ('+', '-')"""
