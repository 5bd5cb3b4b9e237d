"""DuckDB SQL stating what the visit, price, task, overview and day models
return, over the raw tables registered as views under their names."""

from hearth.plans import domain_sql, finance_sql

TASK_HISTORY_SQL = """
WITH log AS (
    SELECT DISTINCT ON (id) *, CAST(event_date AS TIMESTAMPTZ) AS happened FROM task_events WHERE object_type = 'item'
),
ids AS (SELECT object_id AS task_id FROM log UNION SELECT id FROM task_items),
tasks AS (
    SELECT ids.task_id,
           COALESCE(i.content, (SELECT extra_data_content FROM log WHERE object_id = ids.task_id
                                AND extra_data_content IS NOT NULL ORDER BY happened DESC, id DESC LIMIT 1)) AS content,
           COALESCE(i.project_id, (SELECT parent_project_id FROM log WHERE object_id = ids.task_id
                                   AND parent_project_id IS NOT NULL ORDER BY happened DESC, id DESC LIMIT 1)) AS project_id,
           COALESCE((SELECT min(happened) FROM log WHERE object_id = ids.task_id AND event_type = 'added'),
                    CAST(i.created_at AS TIMESTAMPTZ)) AS added_at,
           (SELECT count(*) FROM log WHERE object_id = ids.task_id AND event_type = 'completed') AS completions,
           (SELECT max(happened) FROM log WHERE object_id = ids.task_id AND event_type = 'completed') AS last_completed_at,
           i.id IS NOT NULL AND i.is_completed IS NOT TRUE AS is_open
    FROM ids LEFT JOIN task_items i ON i.id = ids.task_id
)
SELECT task_id, content, project_id, p.name AS project_name, added_at, completions, last_completed_at, is_open
FROM tasks LEFT JOIN task_projects p ON p.id = project_id"""

PRODUCT_PRICE_HISTORY_SQL = (
    "WITH all_lines AS ("
    + finance_sql.STAGE_RECEIPT_LINES_SQL.replace("FROM kept_receipts", "FROM (SELECT DISTINCT ON (receiptId) * FROM kept_receipts)")
    + """),
months AS (
    SELECT product_name, strftime(purchase_datetime, '%Y-%m') AS month, count(*) AS purchases, min(price) AS lowest_price,
           max(price) AS highest_price, avg(price) AS average_price
    FROM all_lines WHERE product_name IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
)
SELECT *, lag(average_price) OVER (PARTITION BY product_name ORDER BY month) AS previous_price FROM months"""
)

PLACE_VISITS_SQL = (
    "WITH fixes AS (SELECT entity_id, create_at,"
    " CASE location WHEN 'not_home' THEN 'Unknown' WHEN 'home' THEN 'Home' ELSE location END AS known_location FROM ("
    + domain_sql._positions("starts_with(entity_id, 'device_tracker.')", with_entity=True)
    + """)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY create_at NULLS LAST, known_location NULLS LAST) AS n FROM fixes
),
grouped AS (
    SELECT *, n - row_number() OVER (PARTITION BY entity_id, known_location ORDER BY n) AS run FROM numbered
),
visits AS (
    SELECT entity_id, known_location, arg_min(create_at, n) AS arrived_at, arg_max(create_at, n) AS last_seen_at, min(n) AS n
    FROM grouped GROUP BY entity_id, known_location, run
)
SELECT entity_id, known_location, arrived_at, last_seen_at,
       lead(arrived_at) OVER (PARTITION BY entity_id ORDER BY n) AS left_at
FROM visits"""
)

HOURS_OVERVIEW_SQL = (
    "WITH "
    + domain_sql.WORK_HOURS_CTE
    + """,
entries AS (
    SELECT k.object_name, k.object_modified_at, k.value AS key, COALESCE(v.value, '0') AS value
    FROM latest k
    JOIN markers a ON a.object_name = k.object_name AND a.section = 'overview'
    JOIN markers b ON b.object_name = k.object_name AND b.section = 'consultancy'
    LEFT JOIN latest v ON v.object_name = k.object_name AND v.row_idx = k.row_idx AND v.col_idx = k.col_idx + 1
    WHERE k.col_idx = CASE k.layout_version WHEN 'v2' THEN 2 WHEN 'v3' THEN 1 END
      AND k.value IS NOT NULL AND k.row_idx BETWEEN a.marker_row + 1 AND b.marker_row - 2
)
SELECT object_name,
       max(value) FILTER (key = 'Consultancy Hours') AS consultancy_hours,
       max(value) FILTER (key = 'Presales Hours') AS presales_hours,
       max(value) FILTER (key = 'Internal Development Hours') AS internal_development_hours_util,
       max(value) FILTER (key = 'Vacation Hours') AS vacation_hours,
       max(value) FILTER (key = 'Norm Hours') AS norm_hours,
       max(value) FILTER (key = 'Utilization') AS utilization,
       object_modified_at
FROM entries GROUP BY object_name, object_modified_at HAVING count(*) = count(DISTINCT key)"""
)

_WORKED = " UNION ALL ".join(
    f'SELECT "Date", "Hours" FROM ({sql})'
    for sql in (
        domain_sql.CONSULTANCY_HOURS_DETAIL_SQL,
        domain_sql.PRESALES_HOURS_DETAIL_SQL,
        domain_sql.DEVELOPMENT_HOURS_DETAIL_SQL,
        domain_sql.MANAGEMENT_HOURS_DETAIL_SQL,
    )
)
DAY_SUMMARY_SQL = f"""
WITH days AS (SELECT calendar_id, date_actual, is_working_day, holiday FROM ({finance_sql.DIM_CALENDAR_SQL})),
spending AS (SELECT CAST(posting_at AS DATE) AS d, -sum(amount) AS spent
             FROM ({finance_sql.STAGE_POSTINGS_SQL}) WHERE category_type = 'Expense' GROUP BY 1),
bought AS (SELECT CAST(purchase_at AS DATE) AS d, count(DISTINCT receipt_id) AS receipts
           FROM ({finance_sql.STAGE_RECEIPTS_SQL}) GROUP BY 1),
home AS (SELECT event_date_id, sum(duration_minutes) AS minutes_home
         FROM ({domain_sql.FCT_POSITIONS_SQL}) WHERE known_location = 'Home' GROUP BY 1),
worked AS (SELECT TRY_CAST(left("Date", 10) AS DATE) AS d, sum(TRY_CAST("Hours" AS DOUBLE)) AS hours_worked
           FROM ({_WORKED}) GROUP BY 1),
off AS (SELECT DISTINCT calendar_id FROM ({domain_sql.FCT_VACATION_DAYS_SQL})),
done AS (SELECT CAST(left(event_date, 10) AS DATE) AS d, count(DISTINCT id) AS tasks_completed FROM task_events
         WHERE object_type = 'item' AND event_type = 'completed' GROUP BY 1),
written AS (SELECT CAST(timezone('UTC', committer_date) AS DATE) AS d, count(DISTINCT hash) AS commits FROM note_commits GROUP BY 1)
SELECT date_actual, is_working_day, holiday, CAST(COALESCE(spent, 0) AS DECIMAL(38,2)) AS spent,
       COALESCE(receipts, 0) AS receipts, COALESCE(minutes_home, 0) AS minutes_home, COALESCE(hours_worked, 0) AS hours_worked,
       off.calendar_id IS NOT NULL AS vacation, COALESCE(tasks_completed, 0) AS tasks_completed, COALESCE(commits, 0) AS commits
FROM days
LEFT JOIN spending ON spending.d = date_actual
LEFT JOIN bought ON bought.d = date_actual
LEFT JOIN home ON home.event_date_id = days.calendar_id
LEFT JOIN worked ON worked.d = date_actual
LEFT JOIN off ON off.calendar_id = days.calendar_id
LEFT JOIN done ON done.d = date_actual
LEFT JOIN written ON written.d = date_actual"""
