"""DuckDB SQL that states what the feed jobs return, over the tables as views.

Each constant is a complete statement; they share ``FEED_LINES_SQL``, a chain
of common table expressions that normalizes, tags and prices the feed the
same way the Spark jobs do, written independently with window functions.
The test suite runs both and compares the results.
"""

# The values that mean "no value" in a feed, compared exactly before trimming.
_NULL_TOKENS = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)

# Characters trimmed from both ends: Unicode White_Space and U+001C..U+001F, by code point.
_WS = (
    "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)"
    "||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)"
    "||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)"
)

_DATE_RE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}))?$"
_NUM_RE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

_CONTENT = (
    "order_id", "order_date", "customer_id", "product_id", "product_name", "category",
    "quantity", "unit_price", "country", "status", "sales_channel", "note",
)
_RAW = ", ".join(f"CASE WHEN {c} IN {_NULL_TOKENS} THEN NULL ELSE {c} END AS r_{c}" for c in _CONTENT)
_RAW_KEY = ", ".join(f"r_{c}" for c in _CONTENT)
_TRIM = ", ".join(
    f"NULLIF(trim(r_{c}, {_WS}), '') AS t_{c}" for c in _CONTENT[:10]
)

_RULE_CASES = ", ".join(
    f"CASE WHEN {r} THEN '{r}' END"
    for r in (
        "duplicate_row", "missing_order_id", "duplicate_order_id", "invalid_order_date", "missing_customer_id",
        "missing_product_id", "missing_product_name", "missing_category", "missing_country",
        "invalid_quantity_type", "non_positive_quantity", "invalid_unit_price_type", "negative_unit_price",
        "unsupported_status",
    )
)

_SUPPORTED = "('pending', 'completed', 'shipped', 'cancelled')"
_RECOGNIZED = "('completed', 'shipped')"


def _feed_lines_sql(scope: str = "", order: str = "line_id", supported: str = _SUPPORTED, recognized: str = _RECOGNIZED, lines: str = "order_feed") -> str:
    return f"""
WITH raw AS (
  SELECT line_id, file_name, line_no, {_RAW} FROM {lines}
), trimmed AS (
  SELECT *, {_TRIM} FROM raw
), norm AS (
  SELECT line_id, file_name, line_no, {_RAW_KEY},
    t_order_id AS order_id,
    CASE WHEN regexp_full_match(t_order_date, '{_DATE_RE}')
          AND (regexp_extract(t_order_date, '{_DATE_RE}', 5) = ''
               OR (CAST(regexp_extract(t_order_date, '{_DATE_RE}', 5) AS INT) < 24
                   AND CAST(regexp_extract(t_order_date, '{_DATE_RE}', 6) AS INT) < 60
                   AND CAST(regexp_extract(t_order_date, '{_DATE_RE}', 7) AS INT) < 60))
         THEN TRY_CAST(regexp_extract(t_order_date, '{_DATE_RE}', 1) || '-'
                       || lpad(regexp_extract(t_order_date, '{_DATE_RE}', 2), 2, '0') || '-'
                       || lpad(regexp_extract(t_order_date, '{_DATE_RE}', 3), 2, '0') AS DATE) END AS order_date,
    t_customer_id AS customer_id, t_product_id AS product_id, t_product_name AS product_name,
    t_category AS category,
    CASE WHEN regexp_full_match(t_quantity, '{_NUM_RE}') THEN TRY_CAST(t_quantity AS DECIMAL(38,18)) END AS quantity,
    CASE WHEN regexp_full_match(t_unit_price, '{_NUM_RE}') THEN TRY_CAST(t_unit_price AS DECIMAL(38,18)) END AS unit_price,
    t_country AS country, lower(t_status) AS status, r_sales_channel AS sales_channel, r_note AS note
  FROM trimmed
), flags AS (
  SELECT *,
    {order} > min({order}) OVER (PARTITION BY {scope}{_RAW_KEY}) AS duplicate_row,
    order_id IS NULL AS missing_order_id,
    COALESCE(order_id IS NOT NULL AND {order} > min({order}) OVER (PARTITION BY {scope}order_id), FALSE) AS duplicate_order_id,
    order_date IS NULL AS invalid_order_date,
    customer_id IS NULL AS missing_customer_id,
    product_id IS NULL AS missing_product_id,
    product_name IS NULL AS missing_product_name,
    category IS NULL AS missing_category,
    country IS NULL AS missing_country,
    (quantity IS NULL OR quantity <> floor(quantity) OR TRY_CAST(quantity AS BIGINT) IS NULL) AS invalid_quantity_type,
    COALESCE(quantity <= 0, FALSE) AS non_positive_quantity,
    TRY_CAST(round(unit_price, 2) AS DECIMAL(18,2)) IS NULL AS invalid_unit_price_type,
    COALESCE(unit_price < 0, FALSE) AS negative_unit_price,
    (status IS NULL OR status NOT IN {supported}) AS unsupported_status
  FROM norm
), tagged AS (
  SELECT *, list_filter([{_RULE_CASES}], lambda x: x IS NOT NULL) AS reasons FROM flags
), accepted AS (
  SELECT line_id, file_name, line_no, order_id, order_date, customer_id, product_id, product_name, category,
    CAST(quantity AS BIGINT) AS quantity, CAST(round(unit_price, 2) AS DECIMAL(18,2)) AS unit_price,
    country, status, sales_channel, note
  FROM tagged WHERE len(reasons) = 0
), priced AS (
  SELECT *, CAST(unit_price * 100 AS BIGINT) AS unit_price_cents,
    quantity * CAST(unit_price * 100 AS BIGINT) AS gross_revenue_cents,
    CASE WHEN status IN {recognized} THEN quantity * CAST(unit_price * 100 AS BIGINT) ELSE 0 END
      AS sales_revenue_cents,
    strftime(order_date, '%Y-%m') AS order_month
  FROM accepted
)
"""


FEED_LINES_SQL = _feed_lines_sql()


def _money(cents: str, precision: int) -> str:
    return f"CAST(CAST({cents} AS DECIMAL(38,0)) * 0.01 AS DECIMAL({precision},2))"


def _rate(n: str, d: str) -> str:
    return (
        f"CASE WHEN {d} = 0 THEN 0.0 ELSE CAST((CAST({n} AS HUGEINT) * 20000 + {d}) // (2 * CAST({d} AS HUGEINT)) "
        f"AS DOUBLE) / 10000.0 END"
    )


_MEASURES = (
    "CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(sum(quantity) AS BIGINT) AS units_ordered, "
    "CAST(sum(gross_revenue_cents) AS BIGINT) AS gross_revenue_cents, "
    "CAST(sum(sales_revenue_cents) AS BIGINT) AS revenue_cents"
)


def _summary(keys: str, money: bool, source: str = "priced") -> str:
    cols = f"{keys}, {_MEASURES}"
    inner = f"SELECT {cols} FROM {source} GROUP BY {keys}"
    if not money:
        return FEED_LINES_SQL + inner
    return (
        FEED_LINES_SQL
        + f"SELECT *, {_money('gross_revenue_cents', 22)} AS gross_revenue, {_money('revenue_cents', 22)} AS revenue "
        + f"FROM ({inner}) s"
    )


MONTHLY_SUMMARY_SQL = _summary("order_month", True)
CUSTOMER_SUMMARY_SQL = _summary("customer_id", True)
PRODUCT_SUMMARY_SQL = _summary("product_id, product_name, category", True)
CATEGORY_SUMMARY_SQL = _summary("category", True)
COUNTRY_SUMMARY_SQL = _summary("country", False)
CUSTOMER_MONTH_SUMMARY_SQL = _summary("customer_id, order_month", False)
CATEGORY_MONTH_SUMMARY_SQL = _summary("category, order_month", False)
CHANNEL_SUMMARY_SQL = _summary("sales_channel", False)
STATUS_SUMMARY_SQL = _summary("status", False)
SOURCE_MONTH_SUMMARY_SQL = _summary(
    "source_system, order_month", False, "(SELECT p.*, f.source_system FROM priced p LEFT JOIN feed_files f USING (file_name))"
)

RECORD_COUNTS_SQL = FEED_LINES_SQL + """
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count_if(len(reasons) = 0) AS BIGINT) AS valid_records,
       CAST(count_if(len(reasons) > 0) AS BIGINT) AS invalid_records
FROM tagged
"""

QUALITY_RATES_SQL = (
    "SELECT total_records, valid_records, invalid_records, "
    f"{_rate('valid_records', 'total_records')} AS acceptance_rate, "
    f"{_rate('invalid_records', 'total_records')} AS rejection_rate FROM ({RECORD_COUNTS_SQL}) c"
)

ISSUE_COUNTS_SQL = FEED_LINES_SQL + """
SELECT reason, CAST(count(*) AS BIGINT) AS lines FROM (SELECT unnest(reasons) AS reason FROM tagged) GROUP BY reason
"""

RULE_FLAGS_SQL = FEED_LINES_SQL + """
SELECT line_id, duplicate_row, missing_order_id, duplicate_order_id, invalid_order_date, missing_customer_id,
  missing_product_id, missing_product_name, missing_category, missing_country, invalid_quantity_type,
  non_positive_quantity, invalid_unit_price_type, negative_unit_price, unsupported_status
FROM tagged
"""

REJECTION_REASONS_SQL = FEED_LINES_SQL + "SELECT line_id, reasons, len(reasons) = 0 AS accepted FROM tagged"

NORMALIZED_ORDERS_SQL = FEED_LINES_SQL + """
SELECT line_id, order_id, order_date, customer_id, product_id, product_name, category, quantity, unit_price,
  country, status, sales_channel, note FROM norm
"""

ACCEPTED_ORDERS_SQL = FEED_LINES_SQL + """
SELECT line_id, order_id, order_date, customer_id, product_id, product_name, category, quantity, unit_price,
  country, status, sales_channel, note FROM accepted
"""

REJECTED_ORDERS_SQL = FEED_LINES_SQL + """
SELECT line_id, file_name, line_no, order_id, order_date, customer_id, product_id, product_name, category,
  quantity, unit_price, country, status, sales_channel, note, array_to_string(reasons, ';') AS rejection_reasons
FROM tagged WHERE len(reasons) > 0
"""

PRICED_ORDERS_SQL = FEED_LINES_SQL + f"""
SELECT line_id, order_id, customer_id, product_id, product_name, category, status, quantity, unit_price,
  unit_price_cents, gross_revenue_cents, sales_revenue_cents,
  {_money('gross_revenue_cents', 20)} AS gross_revenue, {_money('sales_revenue_cents', 20)} AS sales_revenue,
  order_month
FROM priced
"""

REVENUE_TOTALS_SQL = f"""
SELECT gross_revenue_cents, revenue_cents, {_money('gross_revenue_cents', 22)} AS gross_revenue,
  {_money('revenue_cents', 22)} AS total_sales_revenue,
  {_rate('revenue_cents', 'gross_revenue_cents')} AS recognized_revenue_rate
FROM ({FEED_LINES_SQL} SELECT CAST(COALESCE(sum(gross_revenue_cents), 0) AS BIGINT) AS gross_revenue_cents,
  CAST(COALESCE(sum(sales_revenue_cents), 0) AS BIGINT) AS revenue_cents FROM priced) t
"""

AVERAGE_ORDER_VALUE_SQL = f"""
SELECT revenue_orders,
  CASE WHEN revenue_orders = 0 THEN CAST(0 AS DECIMAL(20,2))
       ELSE {_money('CAST(round_even(CAST(cents AS DECIMAL(38,0)) / revenue_orders, 0) AS BIGINT)', 20)} END
    AS average_order_value
FROM ({FEED_LINES_SQL} SELECT CAST(count_if(sales_revenue_cents > 0) AS BIGINT) AS revenue_orders,
  CAST(COALESCE(sum(sales_revenue_cents) FILTER (WHERE sales_revenue_cents > 0), 0) AS BIGINT) AS cents
  FROM priced) t
"""

UNIQUE_CUSTOMERS_SQL = FEED_LINES_SQL + "SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers FROM priced"

STATUS_DISTRIBUTION_SQL = FEED_LINES_SQL + "SELECT status, CAST(count(*) AS BIGINT) AS orders FROM priced GROUP BY status"

BEST_SELLING_PRODUCT_SQL = (
    f"SELECT (SELECT product_name FROM ({PRODUCT_SUMMARY_SQL}) s ORDER BY units_ordered DESC, product_name ASC LIMIT 1)"
    " AS best_selling_product"
)
HIGHEST_REVENUE_PRODUCT_SQL = (
    f"SELECT (SELECT product_name FROM ({PRODUCT_SUMMARY_SQL}) s ORDER BY revenue_cents DESC, product_name ASC LIMIT 1)"
    " AS highest_revenue_product"
)
HIGHEST_REVENUE_CUSTOMER_SQL = (
    f"SELECT (SELECT customer_id FROM ({CUSTOMER_SUMMARY_SQL}) s ORDER BY revenue_cents DESC, customer_id ASC LIMIT 1)"
    " AS highest_revenue_customer"
)

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue_cents DESC, product_name, product_id, category) AS INT) AS rank,
  product_id, product_name, category, revenue_cents, units_ordered
FROM ({PRODUCT_SUMMARY_SQL}) s
QUALIFY rank <= 10
"""

TOP_CUSTOMERS_PER_MONTH_SQL = f"""
SELECT order_month, CAST(row_number() OVER (PARTITION BY order_month ORDER BY revenue_cents DESC, customer_id) AS INT)
  AS rank, customer_id, revenue_cents
FROM ({CUSTOMER_MONTH_SUMMARY_SQL}) s
QUALIFY rank <= 3
"""

ACCEPTED_FIRST_VALID_SQL = FEED_LINES_SQL + """
SELECT line_id, order_id, order_date, customer_id, product_id, product_name, category,
  CAST(quantity AS BIGINT) AS quantity, CAST(round(unit_price, 2) AS DECIMAL(18,2)) AS unit_price,
  country, status, sales_channel, note
FROM flags
WHERE NOT (missing_order_id OR invalid_order_date OR missing_customer_id OR missing_product_id
  OR missing_product_name OR missing_category OR missing_country OR invalid_quantity_type
  OR non_positive_quantity OR invalid_unit_price_type OR negative_unit_price OR unsupported_status)
QUALIFY line_id = min(line_id) OVER (PARTITION BY order_id)
"""

PARSED_ORDER_DATES_SQL = FEED_LINES_SQL + """
SELECT o.order_date AS raw_order_date, any_value(n.order_date) AS order_date, CAST(count(*) AS BIGINT) AS lines
FROM order_feed o JOIN norm n USING (line_id) GROUP BY o.order_date
"""

PARSED_QUANTITIES_SQL = FEED_LINES_SQL + """
SELECT o.quantity AS raw_quantity, any_value(n.quantity) AS quantity_value,
  bool_and(f.invalid_quantity_type) AS invalid_quantity_type, bool_and(f.non_positive_quantity) AS non_positive_quantity,
  CAST(count(*) AS BIGINT) AS lines
FROM order_feed o JOIN flags f USING (line_id) JOIN norm n USING (line_id) GROUP BY o.quantity
"""

PARSED_UNIT_PRICES_SQL = FEED_LINES_SQL + """
SELECT o.unit_price AS raw_unit_price, any_value(n.unit_price) AS price_value,
  any_value(CAST(TRY_CAST(round(n.unit_price, 2) AS DECIMAL(18,2)) * 100 AS BIGINT)) AS unit_price_cents,
  bool_and(f.invalid_unit_price_type) AS invalid_unit_price_type, bool_and(f.negative_unit_price) AS negative_unit_price,
  CAST(count(*) AS BIGINT) AS lines
FROM order_feed o JOIN flags f USING (line_id) JOIN norm n USING (line_id) GROUP BY o.unit_price
"""

STATUS_AUDIT_SQL = FEED_LINES_SQL + """
SELECT o.status AS raw_status, any_value(n.status) AS status,
  COALESCE(any_value(n.status) IN ('pending', 'completed', 'shipped', 'cancelled'), FALSE) AS supported,
  COALESCE(any_value(n.status) IN ('completed', 'shipped'), FALSE) AS recognized,
  CAST(count(*) AS BIGINT) AS lines
FROM order_feed o JOIN norm n USING (line_id) GROUP BY o.status
"""

NULL_TOKEN_COUNTS_SQL = f"""
SELECT column_name, token, CAST(count(*) AS BIGINT) AS lines
FROM (UNPIVOT (SELECT {', '.join(_CONTENT)} FROM order_feed) ON {', '.join(_CONTENT)} INTO NAME column_name VALUE token)
WHERE token IN {_NULL_TOKENS}
GROUP BY column_name, token
"""

DUPLICATE_ROWS_SQL = FEED_LINES_SQL + f"""
SELECT line_id, file_name, first_line_id FROM (
  SELECT line_id, file_name, min(line_id) OVER (PARTITION BY {_RAW_KEY}) AS first_line_id FROM norm
) WHERE line_id > first_line_id
"""

RESENT_LINES_BY_FILE_SQL = FEED_LINES_SQL + f"""
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
  CAST(count_if(line_id > first_line_id AND first_file = file_name) AS BIGINT) AS repeats_within_file,
  CAST(count_if(line_id > first_line_id AND first_file <> file_name) AS BIGINT) AS resends_from_other_files
FROM (
  SELECT line_id, file_name, min(line_id) OVER w AS first_line_id, arg_min(file_name, line_id) OVER w AS first_file
  FROM norm WINDOW w AS (PARTITION BY {_RAW_KEY})
) GROUP BY file_name
"""

DUPLICATE_ORDER_IDS_SQL = FEED_LINES_SQL + """
SELECT order_id, CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT file_name) AS BIGINT) AS file_count,
  min(line_id) AS first_line_id
FROM norm WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
"""

MULTI_LINE_ORDERS_SQL = FEED_LINES_SQL + """
SELECT order_id, CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT product_id) AS BIGINT) AS product_count,
  max(CASE WHEN len(reasons) = 0 THEN line_id END) AS accepted_line_id
FROM tagged WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(DISTINCT product_id) >= 2
"""

DECLARED_ROWS_CHECK_SQL = """
SELECT f.file_name, f.declared_rows, CAST(COALESCE(c.n, 0) AS BIGINT) AS actual_rows,
  f.declared_rows = COALESCE(c.n, 0) AS matches
FROM feed_files f LEFT JOIN (SELECT file_name, count(*) AS n FROM order_feed GROUP BY file_name) c USING (file_name)
WHERE f.declared_rows IS NOT NULL
"""

LATE_ARRIVALS_SQL = FEED_LINES_SQL + """
SELECT order_month, strftime(f.received_at AT TIME ZONE 'UTC', '%Y-%m') AS received_month,
  CAST(count(*) AS BIGINT) AS lines, CAST(sum(sales_revenue_cents) AS BIGINT) AS revenue_cents
FROM priced p JOIN feed_files f USING (file_name) GROUP BY ALL
"""

ISSUE_COUNTS_BY_SOURCE_SQL = FEED_LINES_SQL + """
SELECT f.source_system, reason, CAST(count(*) AS BIGINT) AS lines
FROM (SELECT file_name, unnest(reasons) AS reason FROM tagged) t LEFT JOIN feed_files f USING (file_name)
GROUP BY ALL
"""

DAILY_FEED_QUALITY_SQL = FEED_LINES_SQL + f"""
SELECT received_date, source_system, files, lines, rejected_lines, {_rate('rejected_lines', 'lines')} AS rejection_rate
FROM (
  SELECT CAST(f.received_at AT TIME ZONE 'UTC' AS DATE) AS received_date, f.source_system,
    CAST(count(DISTINCT t.file_name) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS lines,
    CAST(count_if(len(reasons) > 0) AS BIGINT) AS rejected_lines
  FROM tagged t JOIN feed_files f USING (file_name) GROUP BY ALL
)
"""

REJECTED_LINES_BY_CUSTOMER_SQL = FEED_LINES_SQL + f"""
SELECT customer_id, lines, rejected_lines, {_rate('rejected_lines', 'lines')} AS rejection_rate
FROM (SELECT customer_id, CAST(count(*) AS BIGINT) AS lines, CAST(count_if(len(reasons) > 0) AS BIGINT) AS rejected_lines
      FROM tagged WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""

RECONCILIATION_SQL = f"""
WITH s AS (
  SELECT 'customer' AS summary, * FROM (SELECT sum(order_count) o, sum(units_ordered) u, sum(gross_revenue_cents) g, sum(revenue_cents) r FROM ({CUSTOMER_SUMMARY_SQL}))
  UNION ALL SELECT 'product', * FROM (SELECT sum(order_count), sum(units_ordered), sum(gross_revenue_cents), sum(revenue_cents) FROM ({PRODUCT_SUMMARY_SQL}))
  UNION ALL SELECT 'category', * FROM (SELECT sum(order_count), sum(units_ordered), sum(gross_revenue_cents), sum(revenue_cents) FROM ({CATEGORY_SUMMARY_SQL}))
  UNION ALL SELECT 'month', * FROM (SELECT sum(order_count), sum(units_ordered), sum(gross_revenue_cents), sum(revenue_cents) FROM ({MONTHLY_SUMMARY_SQL}))
), e AS (
  {FEED_LINES_SQL} SELECT count(*) o, sum(quantity) u, sum(gross_revenue_cents) g, sum(sales_revenue_cents) r FROM priced
), pairs AS (
  SELECT summary, 'order_count' AS metric, CAST(e.o AS BIGINT) AS expected, CAST(COALESCE(s.o, 0) AS BIGINT) AS actual FROM s, e
  UNION ALL SELECT summary, 'units_ordered', CAST(COALESCE(e.u, 0) AS BIGINT), CAST(COALESCE(s.u, 0) AS BIGINT) FROM s, e
  UNION ALL SELECT summary, 'gross_revenue_cents', CAST(COALESCE(e.g, 0) AS BIGINT), CAST(COALESCE(s.g, 0) AS BIGINT) FROM s, e
  UNION ALL SELECT summary, 'revenue_cents', CAST(COALESCE(e.r, 0) AS BIGINT), CAST(COALESCE(s.r, 0) AS BIGINT) FROM s, e
)
SELECT summary, metric, expected, actual, expected = actual AS matches FROM pairs
"""

_FILE_STATUS = f"""
SELECT file_name,
  CASE WHEN header IS NULL OR (SELECT count(*) FROM order_feed o WHERE o.file_name = f.file_name) = 0 THEN 'input_error'
       WHEN len(list_filter({list(_CONTENT[:10])}, lambda c: NOT list_contains(string_split(header, ','), c))) > 0
         OR len(string_split(header, ',')) <> len(list_distinct(string_split(header, ','))) THEN 'schema_error'
       ELSE 'published' END AS outcome
FROM feed_files f
"""

PER_FILE_REPORT_RUNS_SQL = _feed_lines_sql("file_name, ", "line_no") + f""", totals AS (
  SELECT file_name, count(*) AS total_orders, count_if(len(reasons) = 0) AS valid_orders,
    count_if(len(reasons) > 0) AS rejected_records FROM tagged GROUP BY file_name
), money AS (
  SELECT file_name, sum(gross_revenue_cents) AS g, sum(sales_revenue_cents) AS r FROM priced GROUP BY file_name
), status AS ({_FILE_STATUS})
SELECT s.file_name, s.outcome, CAST(CASE WHEN s.outcome = 'published' THEN 0 ELSE 2 END AS INT) AS exit_code,
  CAST(CASE WHEN s.outcome = 'published' THEN t.total_orders END AS BIGINT) AS total_orders,
  CAST(CASE WHEN s.outcome = 'published' THEN t.valid_orders END AS BIGINT) AS valid_orders,
  CAST(CASE WHEN s.outcome = 'published' THEN t.rejected_records END AS BIGINT) AS rejected_records,
  CAST(CASE WHEN s.outcome = 'published' THEN COALESCE(m.g, 0) END AS BIGINT) AS gross_revenue_cents,
  CAST(CASE WHEN s.outcome = 'published' THEN COALESCE(m.r, 0) END AS BIGINT) AS revenue_cents
FROM status s LEFT JOIN totals t USING (file_name) LEFT JOIN money m USING (file_name)
"""

CUSTOM_STATUS_SETS_SQL = _feed_lines_sql(
    supported="(SELECT status FROM order_statuses WHERE supported)",
    recognized="(SELECT status FROM order_statuses WHERE recognized)",
) + "SELECT line_id, status, sales_revenue_cents FROM priced"

SUMMARY_POSITIONS_SQL = f"""
SELECT 'customer' AS summary, customer_id AS key_value, CAST(NULL AS VARCHAR) AS product_name,
  CAST(NULL AS VARCHAR) AS category_name,
  row_number() OVER (ORDER BY revenue_cents DESC, customer_id DESC) AS position
FROM ({CUSTOMER_SUMMARY_SQL})
UNION ALL
SELECT 'product', product_id, product_name, category,
  row_number() OVER (ORDER BY revenue_cents DESC, product_id DESC, product_name, category)
FROM ({PRODUCT_SUMMARY_SQL})
UNION ALL
SELECT 'category', category, NULL, NULL, row_number() OVER (ORDER BY revenue_cents DESC, category DESC)
FROM ({CATEGORY_SUMMARY_SQL})
UNION ALL
SELECT 'month', order_month, NULL, NULL, row_number() OVER (ORDER BY order_month) FROM ({MONTHLY_SUMMARY_SQL})
"""

FEED_HEADER_CHECK_SQL = f"""
SELECT file_name, missing_columns, duplicate_columns, len(missing_columns) = 0 AND len(duplicate_columns) = 0 AS valid
FROM (
  SELECT file_name,
    list_sort(list_filter({list(_CONTENT[:10])}, lambda c: NOT list_contains(string_split(header, ','), c))) AS missing_columns,
    list_sort(list_distinct(list_filter(string_split(header, ','),
      lambda x: len(list_filter(string_split(header, ','), lambda y: y = x)) > 1))) AS duplicate_columns
  FROM feed_files WHERE header IS NOT NULL
)
"""

RESUME_PENDING_FILES_SQL = """
WITH listed AS (
  SELECT run_id, started_at, state, unnest(file_names) AS file_name FROM load_runs
), attempts AS (
  SELECT file_name, count(*) AS attempts, arg_max(run_id, (started_at, run_id)) AS last_run_id
  FROM listed WHERE state <> 'committed' GROUP BY file_name
)
SELECT f.file_name, CAST(f.received_at AS TIMESTAMP) AS received_at, CAST(COALESCE(a.attempts, 0) AS BIGINT) AS attempts, a.last_run_id
FROM feed_files f LEFT JOIN attempts a USING (file_name)
WHERE f.file_name NOT IN (SELECT file_name FROM listed WHERE state = 'committed')
"""

STREAM_MONTHLY_SUMMARY_SQL = _summary("order_month", False)

STREAM_QUARANTINE_SINK_SQL = FEED_LINES_SQL + """
SELECT line_id, file_name, line_no, array_to_string(reasons, ';') AS rejection_reasons
FROM tagged WHERE len(reasons) > 0
"""

STREAM_MONTHLY_REVENUE_WATERMARKED_SQL = FEED_LINES_SQL + """
SELECT order_month,
  CAST(count_if(NOT late) AS BIGINT) AS order_count,
  CAST(COALESCE(sum(CASE WHEN NOT late THEN sales_revenue_cents END), 0) AS BIGINT) AS revenue_cents,
  CAST(count_if(late) AS BIGINT) AS late_lines
FROM (
  SELECT p.order_month, p.sales_revenue_cents,
    COALESCE(date_diff('day', p.order_date, CAST(f.received_at AT TIME ZONE 'UTC' AS DATE)) > 30, FALSE) AS late
  FROM priced p LEFT JOIN feed_files f USING (file_name)
)
GROUP BY order_month
"""


def _all_summaries_sql(lines: str) -> str:
    """Every row of the four summaries over ``lines``."""
    measures = (
        "count(DISTINCT order_id) AS n, sum(quantity) AS units, sum(gross_revenue_cents) AS gross, sum(sales_revenue_cents) AS revenue"
    )
    return f"""{_feed_lines_sql(lines=lines)}
SELECT 'customer' AS summary, customer_id AS key_value, NULL AS product_name, NULL AS category_name, {measures} FROM priced GROUP BY customer_id
UNION ALL SELECT 'product', product_id, product_name, category, {measures} FROM priced GROUP BY product_id, product_name, category
UNION ALL SELECT 'category', category, NULL, NULL, {measures} FROM priced GROUP BY category
UNION ALL SELECT 'month', order_month, NULL, NULL, {measures} FROM priced GROUP BY order_month"""


_LOADED_LINES = """(SELECT * FROM order_feed WHERE file_name IN (
  SELECT f FROM (SELECT unnest(file_names) AS f FROM load_runs WHERE state = 'committed') WHERE f IS NOT NULL))"""

REPORT_REFRESH_SQL = f"""
SELECT summary, key_value, product_name, category_name,
  CASE WHEN sum(n) FILTER (side < 0) IS NULL THEN 'added' WHEN sum(n) FILTER (side > 0) IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CAST(sum(side * n) AS BIGINT) AS order_count_change,
  CAST(sum(side * units) AS BIGINT) AS units_ordered_change,
  CAST(sum(side * gross) AS BIGINT) AS gross_revenue_cents_change,
  CAST(sum(side * revenue) AS BIGINT) AS revenue_cents_change
FROM (SELECT 1 AS side, * FROM ({_all_summaries_sql("order_feed")})
      UNION ALL SELECT -1, * FROM ({_all_summaries_sql(_LOADED_LINES)}))
GROUP BY summary, key_value, product_name, category_name
HAVING sum(side * n) <> 0 OR sum(side * units) <> 0 OR sum(side * gross) <> 0 OR sum(side * revenue) <> 0
"""
