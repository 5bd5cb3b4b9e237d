"""DuckDB SQL stating what the finance and calendar models return.

These statements are independent checks of the Spark models, written from
the models' definitions over the raw tables registered as views under their
names.  Tests run them in DuckDB and compare the results with the Spark jobs.
"""

# Staged postings: typed, corrected dates win, text sentinels become NULL.
STAGED_POSTINGS_CTE = """
staged_postings AS (
    SELECT
        CAST(Id AS VARCHAR) AS posting_id,
        AccountName AS account_name,
        CASE WHEN CustomDate IS NOT NULL AND CustomDate <> 'None'
             THEN TRY_CAST(CustomDate AS TIMESTAMP)
             ELSE TRY_CAST("Date" AS TIMESTAMP) END AS posting_at,
        Description AS description,
        MainCategoryName AS main_category,
        CategoryName AS category,
        CategoryType AS category_type,
        ExpenseType AS expense_type,
        CAST(Amount AS DECIMAL(19,2)) AS amount,
        TRY_CAST(NULLIF(CAST(Balance AS VARCHAR), 'nan') AS DECIMAL(19,2)) AS balance,
        Currency AS currency,
        NULLIF(CounterEntryId, '') AS counter_posting_id,
        NULLIF(Comment, 'None') AS comment
    FROM bank_postings
)"""

# Receipt headers of each receipt's newest archive, typed; purchase time in UTC.
STAGED_RECEIPTS_CTE = r"""
kept_receipts AS (
    SELECT * FROM store_receipts
    QUALIFY rank() OVER (PARTITION BY receiptId
                         ORDER BY archive_modified_at DESC, source_archive DESC) = 1
),
staged_receipts AS (
    SELECT
        CAST(id AS BIGINT) AS id,
        "type" AS type,
        receiptId AS receipt_id,
        CASE WHEN regexp_matches(purchaseDateTimeString, '([+-]\d\d:?\d\d|Z)$')
             THEN timezone('UTC', CAST(purchaseDateTimeString AS TIMESTAMPTZ))
             ELSE CAST(purchaseDateTimeString AS TIMESTAMP) END AS purchase_at,
        orderNumber AS order_number,
        headerText AS header_text,
        footerText AS footer_text,
        CAST(price_amount AS DECIMAL(18,2)) AS price_amount,
        CAST(price_vat AS DECIMAL(18,2)) AS price_vat,
        price_currency,
        CAST(price_exchangeRate AS DECIMAL(18,2)) AS price_exchange_rate,
        CAST(price_vatPercentage AS INTEGER) AS price_vat_percentage,
        price_vatRates AS price_vat_rates,
        merchant_merchantId AS merchant_id,
        merchant_storeId AS merchant_store_id,
        merchant_name,
        merchant_address,
        merchant_address2 AS merchant_adress2,
        merchant_zipCode AS merchant_zip_code,
        merchant_city,
        merchant_phoneNumber AS merchant_phone_number,
        merchant_registrationNumber AS merchant_registration_number,
        merchant_logo,
        merchant_country,
        barcode_type,
        barcode_value,
        barcode_displayValue AS barcode_display_value,
        receiptImage_contentType AS receipt_image_content_type,
        receiptImage_bytes AS receipt_image_bytes,
        receiptImage_imageType AS receipt_image_image_type,
        CAST(receiptImage_columns AS INTEGER) AS receipt_image_columns,
        receiptImage_text AS receipt_image_text
    FROM kept_receipts
)"""

# Each receipt's earliest-day candidate posting of the opposite amount.
RECEIPT_MATCHES_CTE = """
match_candidates AS (
    SELECT r.receipt_id, p.posting_id,
           date_diff('day', CAST(r.purchase_at AS DATE), CAST(p.posting_at AS DATE)) AS day_diff
    FROM (SELECT DISTINCT receipt_id, price_amount, purchase_at FROM staged_receipts) r
    JOIN staged_postings p
      ON CAST(r.price_amount AS DECIMAL(19,2)) = -p.amount
     AND r.purchase_at >= CAST(CAST(p.posting_at AS DATE) AS TIMESTAMP) - INTERVAL 5 DAY
     AND r.purchase_at <= p.posting_at + INTERVAL 24 HOUR
),
receipt_matches AS (
    SELECT receipt_id, posting_id FROM match_candidates
    QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY day_diff, posting_id) = 1
)"""

DIM_CATEGORY_CTE = """
dim_category AS (
    SELECT md5(COALESCE(CAST(category AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS category_id,
           category, main_category, category_type, expense_type
    FROM (SELECT DISTINCT category, main_category, category_type, expense_type
          FROM staged_postings WHERE category IS NOT NULL AND category <> 'None')
)"""

FCT_POSTINGS_CTE = """
fct_postings AS (
    SELECT
        COALESCE(year(p.posting_at) * 10000 + month(p.posting_at) * 100 + day(p.posting_at), 0)::BIGINT
            AS calendar_posting_id,
        COALESCE(hour(p.posting_at) * 10000 + minute(p.posting_at) * 100 + second(p.posting_at), 0)::BIGINT
            AS time_posting_id,
        md5(COALESCE(CAST(p.category AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS category_id,
        md5(COALESCE(CAST(m.receipt_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS receipt_id,
        md5(COALESCE(r.merchant_id || '|' || r.merchant_address, '_dbt_utils_surrogate_key_null_')) AS merchant_id,
        p.account_name, p.description, p.amount, p.balance, p.currency, p.comment,
        c.account_name AS counter_account_name
    FROM staged_postings p
    LEFT JOIN staged_postings c ON c.posting_id = p.counter_posting_id
    LEFT JOIN receipt_matches m ON m.posting_id = p.posting_id
    LEFT JOIN staged_receipts r ON r.receipt_id = m.receipt_id
)"""

# Easter Sunday per year by the anonymous Gregorian computus, then the
# holiday rules applied to every year of the range.
HOLIDAYS_CTE = """
years AS (SELECT y::INTEGER AS year FROM range({first_year}, {last_year} + 1) t(y)),
easter AS (
    SELECT year,
           (year % 19) AS a, (year // 100) AS b, (year % 100) AS c
    FROM years
),
easter2 AS (
    SELECT year, a, b, c, b // 4 AS d, b % 4 AS e, (b + 8) // 25 AS f, c // 4 AS i, c % 4 AS k FROM easter
),
easter3 AS (
    SELECT year, a, e, i, k, (19 * a + b - d - ((b - f + 1) // 3) + 15) % 30 AS h FROM easter2
),
easter4 AS (
    SELECT year, a, h, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM easter3
),
easter_days AS (
    SELECT year,
           make_date(year, ((h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114) // 31)::INTEGER,
                     (((h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114) % 31) + 1)::INTEGER) AS easter_sunday
    FROM easter4
),
holiday_dates AS (
    SELECT CASE WHEN r.month IS NOT NULL AND r.day IS NOT NULL
                THEN make_date(y.year, r.month, r.day)
                ELSE CAST(e.easter_sunday + r.easter_offset * INTERVAL 1 DAY AS DATE) END AS holiday_date,
           r.name, y.year
    FROM holiday_rules r
    JOIN years y ON (r.first_year IS NULL OR r.first_year <= y.year)
                AND (r.last_year IS NULL OR y.year <= r.last_year)
    JOIN easter_days e ON e.year = y.year
)"""

CALENDAR_CTE = """
days AS (
    SELECT CAST(d AS DATE) AS d
    FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) t(d)
),
holiday_names AS (
    SELECT holiday_date, string_agg(name, ', ' ORDER BY name) AS holiday FROM holiday_dates GROUP BY holiday_date
),
calendar AS (
    SELECT
        CAST(d AS TIMESTAMP) AS date_actual,
        strftime(d, '%-d') AS day_actual,
        strftime(d, '%d') AS day_zero_added,
        CAST(isodow(d) AS BIGINT) AS weekday_actual,
        strftime(d, '%a') AS weekday_name_short,
        strftime(d, '%A') AS weekday_name_long,
        strftime(d, '%-m') AS month_actual,
        strftime(d, '%m') AS month_zero_added,
        strftime(d, '%b') AS month_name_short,
        strftime(d, '%B') AS month_name_long,
        CAST(quarter(d) AS INTEGER) AS quarter_actual,
        'Q' || quarter(d) AS quarter_name,
        strftime(d, '%Y') || 'Q' || quarter(d) AS year_quarter_name,
        CAST(dayofyear(d) AS BIGINT) AS day_of_year,
        strftime(d, '%V') AS iso_week_of_year,
        strftime(d, '%G') AS iso_year,
        strftime(d, '%Y') AS year,
        CAST(date_trunc('month', d) AS TIMESTAMP) AS first_day_of_month,
        CAST(last_day(d) AS TIMESTAMP) AS end_of_month,
        CAST(date_trunc('year', d) AS TIMESTAMP) AS first_day_of_year,
        (isodow(d) <= 5 AND h.holiday IS NULL) AS is_working_day,
        h.holiday
    FROM days LEFT JOIN holiday_names h ON h.holiday_date = days.d
)"""

DIM_CALENDAR_CTE = """
dim_calendar AS (
    SELECT CAST(year(date_actual) * 10000 + month(date_actual) * 100 + day(date_actual) AS BIGINT) AS calendar_id, *
    FROM calendar
)"""


def _calendar(start: str = "2019-01-01", end: str = "2025-12-31") -> str:
    return (
        HOLIDAYS_CTE.format(first_year=int(start[:4]), last_year=int(end[:4]))
        + ","
        + CALENDAR_CTE.format(start=start, end=end)
    )


_FIN = STAGED_POSTINGS_CTE + "," + STAGED_RECEIPTS_CTE + "," + RECEIPT_MATCHES_CTE

STAGE_POSTINGS_SQL = "WITH " + STAGED_POSTINGS_CTE + " SELECT * FROM staged_postings"
STAGE_RECEIPTS_SQL = "WITH " + STAGED_RECEIPTS_CTE + " SELECT * FROM staged_receipts"
RECEIPT_MATCHES_SQL = "WITH " + _FIN + " SELECT * FROM receipt_matches"
DIM_CATEGORY_SQL = "WITH " + STAGED_POSTINGS_CTE + "," + DIM_CATEGORY_CTE + " SELECT * FROM dim_category"
FCT_POSTINGS_SQL = "WITH " + _FIN + "," + FCT_POSTINGS_CTE + " SELECT * FROM fct_postings"
HOLIDAY_DATES_SQL = "WITH " + HOLIDAYS_CTE.format(first_year=2019, last_year=2025) + " SELECT * FROM holiday_dates"
CALENDAR_LOAD_SQL = "WITH " + _calendar() + " SELECT * FROM calendar"
DIM_CALENDAR_SQL = "WITH " + _calendar() + "," + DIM_CALENDAR_CTE + " SELECT * FROM dim_calendar"
STAGE_CALENDAR_SQL = (
    "WITH " + _calendar("2018-01-01", "2025-12-31") + " SELECT * FROM calendar"
)

# The household ledger: reclassified facts of one account plus an opening
# row, merged by UNION, with a running balance in date order.
ACTUALS_SQL = (
    "WITH "
    + _FIN
    + ","
    + FCT_POSTINGS_CTE
    + ","
    + DIM_CATEGORY_CTE
    + ","
    + _calendar()
    + ","
    + DIM_CALENDAR_CTE
    + """,
ledger AS (
    SELECT c.date_actual,
           c.year || '-' || c.month_zero_added AS month,
           f.description, f.account_name, f.counter_account_name,
           k.main_category,
           CASE WHEN f.counter_account_name = 'Salary Account' THEN 'Income'
                WHEN f.counter_account_name = 'Building Account' THEN 'Expense'
                WHEN k.category_type = 'Saving' THEN 'Expense'
                ELSE k.category_type END AS category_type,
           k.category,
           CAST(f.amount AS DECIMAL(10,2)) AS amount
    FROM fct_postings f
    LEFT JOIN dim_calendar c ON c.calendar_id = f.calendar_posting_id
    LEFT JOIN dim_category k ON k.category_id = f.category_id
    WHERE f.account_name = 'Household Budget'
    UNION
    SELECT TIMESTAMP '1999-01-01 00:00:00', '1900-1', 'balance correction', 'household budget', NULL,
           'Hidden', 'Income', 'Account Transfer', CAST(7042.32 AS DECIMAL(10,2))
)
SELECT *, CAST(SUM(amount) OVER (
        ORDER BY date_actual NULLS LAST, month NULLS LAST, description NULLS LAST, account_name NULLS LAST,
                 counter_account_name NULLS LAST, main_category NULLS LAST, category_type NULLS LAST,
                 category NULLS LAST, amount NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS balance
FROM ledger
ORDER BY date_actual DESC NULLS LAST"""
)

ALL_ACCOUNTS_LEDGER_SQL = (
    "WITH "
    + STAGED_POSTINGS_CTE
    + """
SELECT account_name, posting_id, posting_at, amount,
       CAST(row_number() OVER w AS BIGINT) AS seq,
       CAST(SUM(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS balance
FROM staged_postings
WINDOW w AS (PARTITION BY account_name ORDER BY posting_at NULLS LAST, posting_id)"""
)

MERCHANT_MONTHLY_SPEND_SQL = (
    "WITH "
    + _FIN
    + """
SELECT r.merchant_name, strftime(p.posting_at, '%Y-%m') AS month,
       CAST(SUM(p.amount) AS DECIMAL(38,2)) AS spend,
       CAST(COUNT(DISTINCT m.receipt_id) AS BIGINT) AS receipts
FROM receipt_matches m
JOIN (SELECT DISTINCT receipt_id, merchant_name FROM staged_receipts) r ON r.receipt_id = m.receipt_id
JOIN staged_postings p ON p.posting_id = m.posting_id
GROUP BY 1, 2"""
)

UNMATCHED_RECEIPTS_SQL = (
    "WITH "
    + _FIN
    + """
SELECT DISTINCT receipt_id, purchase_at, price_amount, merchant_name
FROM staged_receipts
WHERE receipt_id NOT IN (SELECT receipt_id FROM receipt_matches)"""
)

STAGE_RECEIPT_LINES_SQL = (
    "WITH "
    + STAGED_RECEIPTS_CTE
    + r""",
lines AS (
    SELECT receiptId AS receipt_id,
           CASE WHEN regexp_matches(purchaseDateTimeString, '([+-]\d\d:?\d\d|Z)$')
                THEN timezone('UTC', CAST(purchaseDateTimeString AS TIMESTAMPTZ))
                ELSE CAST(purchaseDateTimeString AS TIMESTAMP) END AS purchase_datetime,
           merchant_name, unnest(receiptLines) AS receipt_line
    FROM kept_receipts
)
SELECT receipt_id, purchase_datetime, merchant_name,
       receipt_line.lineNumber AS line_number, lower(receipt_line.name) AS product_name,
       receipt_line.count AS quantity, receipt_line.itemPrice.amount AS price,
       receipt_line.totalPrice.amount AS total_price, receipt_line
FROM lines ORDER BY purchase_datetime DESC"""
)
