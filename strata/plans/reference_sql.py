"""Reference SQL for the jobs, written for DuckDB over the input tables
(each registered as a view under its table name).

It restates each job's result independently of the Spark plans and is used
by the tests to check them. The run context is the fixed replay context
(run id 'run-test', now 2024-03-31 12:00 UTC, run date 2024-03-31) and the
as-of date is 2024-03-29.
"""

from __future__ import annotations

NOW = "TIMESTAMPTZ '2024-03-31 12:00:00+00'"
RUN_DATE = "DATE '2024-03-31'"
AS_OF = "DATE '2024-03-29'"
WINDOW_START = "TIMESTAMPTZ '2024-03-24 12:00:00+00'"

# Outer white space as Python's str.strip() sees it.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean(col: str) -> str:
    s = _strip(col)
    return f"(CASE WHEN {s} IN ('', 'nan', 'None') THEN NULL ELSE {s} END)"


def _title(col: str) -> str:
    c = _clean(col)
    runs = rf"regexp_extract_all({c}, '\p{{L}}+|\P{{L}}+')"
    cased = rf"list_transform({runs}, lambda t: CASE WHEN regexp_matches(t, '^\p{{L}}') THEN upper(substr(t, 1, 1)) || lower(substr(t, 2)) ELSE t END)"
    return f"(CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string({cased}, '') END)"


_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _value(col: str) -> str:
    s = _strip(col)
    parsed = (
        f"(CASE WHEN regexp_full_match({s}, '{_DECIMAL}') THEN TRY_CAST({s} AS DOUBLE) "
        rf"WHEN regexp_full_match(lower({s}), '\+?(inf|infinity)') THEN CAST('inf' AS DOUBLE) END)"
    )
    return f"(CASE WHEN NOT isnan({parsed}) AND {parsed} >= 0 THEN {parsed} END)"


def _quantity(col: str) -> str:
    s = _strip(col)
    d = f"TRY_CAST({s} AS DOUBLE)"
    whole = (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) "
        f"WHEN regexp_full_match({s}, '{_DECIMAL}') AND {d} = floor({d}) AND abs({d}) < 9.2e18 THEN CAST({d} AS BIGINT) END)"
    )
    return f"(CASE WHEN {whole} >= 0 THEN {whole} END)"


def _order_date(col: str) -> str:
    s = _strip(col)
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?"
    return f"(CASE WHEN regexp_full_match({s}, '{pattern}') THEN TRY_CAST(substr({s}, 1, 10) AS DATE) END)"


def _created_at(col: str) -> str:
    s = _strip(col)
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"
    zone = r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
    return (
        f"(CASE WHEN NOT regexp_full_match({s}, '{pattern}') THEN NULL "
        f"WHEN regexp_matches({s}, '{zone}') THEN TRY_CAST({s} AS TIMESTAMPTZ) "
        f"WHEN regexp_matches({s}, '[T ][0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST({s} || '+00:00' AS TIMESTAMPTZ) "
        f"ELSE TRY_CAST({s} || ' 00:00:00+00:00' AS TIMESTAMPTZ) END)"
    )


def _email(col: str) -> str:
    s = _strip(col)
    return rf"(CASE WHEN regexp_full_match({s}, '[^@\s]+@[^@\s]+\.[^@\s]+') THEN {s} END)"


def _xsum(expr: str, scale: int = 6) -> str:
    """Exact sum of a double expression as DECIMAL(38, scale), converted to
    double once; the plain double sum when a value is not finite or does not
    fit."""
    d = f"TRY_CAST(({expr}) AS DECIMAL(38,{scale}))"
    return (f"(CASE WHEN count_if({d} IS NULL AND ({expr}) IS NOT NULL) = 0 AND sum({d}) IS NOT NULL "
            f"THEN CAST(sum({d}) AS DOUBLE) ELSE sum({expr}) END)")


COMMITTED_RUNS_SQL = """
SELECT layer, dataset, dt, run_id, max(exported_at) AS exported_at
FROM snapshot_manifests GROUP BY layer, dataset, dt, run_id
"""

LATEST_BRONZE_RUN_SQL = f"""
SELECT dt, run_id FROM ({COMMITTED_RUNS_SQL}) c
WHERE layer = 'bronze' AND dataset = 'demo'
ORDER BY dt DESC, exported_at DESC, run_id DESC LIMIT 1
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT s.* FROM sales_snapshots s
JOIN ({LATEST_BRONZE_RUN_SQL}) l ON s.snapshot_dt = l.dt AND s.run_id = l.run_id
"""


def silver_of(rows_sql: str, keep: str = "") -> str:
    """Silver rows of snapshot rows: exact duplicates once, then the cleaning
    rules; ``keep`` lists extra columns that pass through."""
    extra = f"{keep}, " if keep else ""
    return f"""
SELECT {extra}
  id,
  {_clean('name')} AS name,
  {_title('category')} AS category,
  {_value('value')} AS value,
  {_quantity('quantity')} AS quantity,
  {_order_date('order_date')} AS order_date,
  {_title('region')} AS region,
  lower({_clean('status')}) AS status,
  {_email('customer_email')} AS customer_email,
  {_clean('notes')} AS notes,
  {_created_at('created_at')} AS created_at,
  'run-test' AS _pipeline_run_id,
  source_table AS _source_table,
  extracted_at AS _extracted_at,
  {NOW} AS _silver_processed_at
FROM (SELECT DISTINCT {extra}id, name, category, value, quantity, order_date, region, status, customer_email,
                      notes, created_at, source_table, extracted_at FROM ({rows_sql}) r) d
"""


SILVER_SALES_CLEAN_SQL = silver_of(LATEST_SNAPSHOT_SQL)

_REVENUE = _xsum("coalesce(value, 0)")
_MEASURES = f"""
  CAST(count(*) AS BIGINT) AS order_count,
  {_REVENUE} AS total_revenue,
  {_REVENUE} / count(*) AS avg_order_value,
  CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity"""
_DISTINCT = """
  CAST(count(DISTINCT customer_email) AS BIGINT) AS unique_customers,
  CAST(count(DISTINCT region) AS BIGINT) AS unique_regions,
  CAST(count(DISTINCT category) AS BIGINT) AS unique_categories"""
_STAMP = f"'run-test' AS _pipeline_run_id, {NOW} AS _gold_processed_at"


def _with_silver(body: str, silver: str = SILVER_SALES_CLEAN_SQL) -> str:
    return f"WITH silver AS ({silver})\n{body}"


GOLD_DAILY_BODY = f"""SELECT order_date, {_MEASURES}, {_DISTINCT}, {_STAMP}
FROM silver WHERE order_date IS NOT NULL GROUP BY order_date"""
GOLD_WEEKLY_BODY = f"""SELECT printf('%04d-W%02d', isoyear(order_date), week(order_date)) AS year_week,
  CAST(date_trunc('week', order_date) AS DATE) AS week_start, {_MEASURES}, {_DISTINCT}, {_STAMP}
FROM silver WHERE order_date IS NOT NULL GROUP BY 1, 2"""
GOLD_MONTHLY_BODY = f"""SELECT strftime(order_date, '%Y-%m') AS year_month,
  CAST(date_trunc('month', order_date) AS DATE) AS month_start, {_MEASURES}, {_DISTINCT}, {_STAMP}
FROM silver WHERE order_date IS NOT NULL GROUP BY 1, 2"""
GOLD_YEARLY_BODY = f"""SELECT CAST(year(order_date) AS INTEGER) AS year, {_MEASURES}, {_DISTINCT}, {_STAMP}
FROM silver WHERE order_date IS NOT NULL GROUP BY 1"""
GOLD_BY_REGION_BODY = f"""SELECT region, {_MEASURES}, {RUN_DATE} AS report_date, {_STAMP}
FROM silver WHERE region IS NOT NULL GROUP BY region"""
GOLD_BY_CATEGORY_BODY = f"""SELECT category, CAST(count(id) AS BIGINT) AS order_count,
  {_REVENUE} AS total_revenue, {_REVENUE} / count(*) AS avg_order_value,
  CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity, {RUN_DATE} AS report_date, {_STAMP}
FROM silver WHERE category IS NOT NULL GROUP BY category"""

GOLD_DAILY_SQL = _with_silver(GOLD_DAILY_BODY)
GOLD_WEEKLY_SQL = _with_silver(GOLD_WEEKLY_BODY)
GOLD_MONTHLY_SQL = _with_silver(GOLD_MONTHLY_BODY)
GOLD_YEARLY_SQL = _with_silver(GOLD_YEARLY_BODY)
GOLD_BY_REGION_SQL = _with_silver(GOLD_BY_REGION_BODY)
GOLD_BY_CATEGORY_SQL = _with_silver(GOLD_BY_CATEGORY_BODY)


def _report(gold_body: str, select: str) -> str:
    return f"WITH silver AS ({SILVER_SALES_CLEAN_SQL}), g AS ({gold_body})\n{select}"


KPI_TOTAL_REVENUE_SQL = _report(GOLD_DAILY_BODY, f"SELECT {_xsum('total_revenue')} AS total_revenue FROM g")
KPI_TOTAL_ORDERS_SQL = _report(GOLD_DAILY_BODY, "SELECT CAST(sum(order_count) AS BIGINT) AS total_orders FROM g")
KPI_AVG_ORDER_VALUE_SQL = _report(
    GOLD_DAILY_BODY, f"SELECT {_xsum('avg_order_value', 12)} / count(avg_order_value) AS avg_order_value FROM g"
)
REVENUE_BY_CATEGORY_CHART_SQL = _report(
    GOLD_BY_CATEGORY_BODY,
    f"SELECT report_date, category, {_xsum('total_revenue')} AS revenue FROM g GROUP BY 1, 2 "
    "ORDER BY revenue DESC, category ASC, report_date DESC LIMIT 50",
)
ORDERS_BY_REGION_CHART_SQL = _report(
    GOLD_BY_REGION_BODY,
    "SELECT region, CAST(sum(order_count) AS BIGINT) AS orders FROM g GROUP BY 1 ORDER BY orders DESC, region ASC LIMIT 20",
)
REVENUE_BY_REGION_CHART_SQL = _report(
    GOLD_BY_REGION_BODY,
    f"SELECT report_date, region, {_xsum('total_revenue')} AS revenue FROM g GROUP BY 1, 2 "
    "ORDER BY revenue DESC, region ASC, report_date DESC LIMIT 20",
)
DAILY_REVENUE_TREND_SQL = _report(
    GOLD_DAILY_BODY,
    f"SELECT order_date, {_xsum('total_revenue')} AS revenue FROM g GROUP BY 1 ORDER BY order_date DESC LIMIT 500",
)
DAILY_SALES_TABLE_SQL = _report(
    GOLD_DAILY_BODY,
    "SELECT order_date, order_count, total_revenue, avg_order_value, total_quantity, unique_customers, unique_regions "
    "FROM g ORDER BY order_date DESC LIMIT 100",
)
RECENT_DAILY_REVENUE_SQL = _report(
    GOLD_DAILY_BODY,
    f"SELECT order_date, total_revenue, order_count FROM g WHERE order_date >= {RUN_DATE} - INTERVAL 7 DAY ORDER BY order_date",
)
WEEKLY_REVENUE_LATEST_SQL = _report(
    GOLD_WEEKLY_BODY,
    "SELECT year_week, week_start, total_revenue, order_count FROM g ORDER BY year_week DESC LIMIT 12",
)
MONTHLY_REVENUE_SQL = _report(
    GOLD_MONTHLY_BODY, "SELECT year_month, month_start, total_revenue, order_count FROM g ORDER BY year_month DESC"
)
YEARLY_REVENUE_SQL = _report(
    GOLD_YEARLY_BODY, "SELECT year, total_revenue, order_count, avg_order_value FROM g ORDER BY year DESC"
)
TOP_CATEGORIES_SQL = _report(
    GOLD_BY_CATEGORY_BODY,
    f"SELECT category, {_xsum('total_revenue')} AS revenue FROM g GROUP BY 1 ORDER BY revenue DESC, category ASC",
)
ORDER_STATUS_MIX_SQL = _with_silver("SELECT status, CAST(count(*) AS BIGINT) AS orders FROM silver GROUP BY status")
ROLLUP_GRAIN_CONSISTENCY_SQL = f"""WITH silver AS ({SILVER_SALES_CLEAN_SQL}),
d AS ({GOLD_DAILY_BODY}), w AS ({GOLD_WEEKLY_BODY}), m AS ({GOLD_MONTHLY_BODY}), y AS ({GOLD_YEARLY_BODY})
SELECT 'daily' AS grain, CAST(sum(order_count) AS BIGINT) AS order_count, {_xsum('total_revenue')} AS total_revenue,
       CAST(sum(total_quantity) AS BIGINT) AS total_quantity FROM d
UNION ALL SELECT 'weekly', CAST(sum(order_count) AS BIGINT), {_xsum('total_revenue')}, CAST(sum(total_quantity) AS BIGINT) FROM w
UNION ALL SELECT 'monthly', CAST(sum(order_count) AS BIGINT), {_xsum('total_revenue')}, CAST(sum(total_quantity) AS BIGINT) FROM m
UNION ALL SELECT 'yearly', CAST(sum(order_count) AS BIGINT), {_xsum('total_revenue')}, CAST(sum(total_quantity) AS BIGINT) FROM y"""

NULL_PROFILE_SQL = _with_silver(
    """SELECT field, null_count, negative_count, row_count FROM (
  SELECT 'id' AS field, CAST(count_if(id IS NULL) AS BIGINT) AS null_count, CAST(count_if(id < 0) AS BIGINT) AS negative_count, CAST(count(*) AS BIGINT) AS row_count FROM silver
  UNION ALL SELECT 'name', CAST(count_if(name IS NULL) AS BIGINT), 0, CAST(count(*) AS BIGINT) FROM silver
  UNION ALL SELECT 'category', CAST(count_if(category IS NULL) AS BIGINT), 0, CAST(count(*) AS BIGINT) FROM silver
  UNION ALL SELECT 'value', CAST(count_if(value IS NULL) AS BIGINT), CAST(count_if(value < 0) AS BIGINT), CAST(count(*) AS BIGINT) FROM silver
  UNION ALL SELECT 'quantity', CAST(count_if(quantity IS NULL) AS BIGINT), CAST(count_if(quantity < 0) AS BIGINT), CAST(count(*) AS BIGINT) FROM silver
  UNION ALL SELECT 'order_date', CAST(count_if(order_date IS NULL) AS BIGINT), 0, CAST(count(*) AS BIGINT) FROM silver
  UNION ALL SELECT 'region', CAST(count_if(region IS NULL) AS BIGINT), 0, CAST(count(*) AS BIGINT) FROM silver
  UNION ALL SELECT 'status', CAST(count_if(status IS NULL) AS BIGINT), 0, CAST(count(*) AS BIGINT) FROM silver
  UNION ALL SELECT 'customer_email', CAST(count_if(customer_email IS NULL) AS BIGINT), 0, CAST(count(*) AS BIGINT) FROM silver
  UNION ALL SELECT 'created_at', CAST(count_if(created_at IS NULL) AS BIGINT), 0, CAST(count(*) AS BIGINT) FROM silver
) p"""
)
REGION_VALUE_STATS_SQL = _with_silver(
    f"""SELECT region, CAST(count(id) AS BIGINT) AS id_count, {_xsum('value')} AS value_sum,
       {_xsum('value')} / count(value) AS value_mean,
       min(value) AS value_min, max(value) AS value_max
FROM silver WHERE region IS NOT NULL GROUP BY region"""
)
LAYER_CHECKS_SQL = _with_silver(
    """SELECT 'not_empty' AS rule, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM silver
UNION ALL SELECT 'lineage_columns', CAST(0 AS BIGINT)
UNION ALL SELECT 'null_run_id', CAST(count_if(_pipeline_run_id IS NULL) AS BIGINT) FROM silver
UNION ALL SELECT 'negative_value', CAST(count_if(value < 0) AS BIGINT) FROM silver
UNION ALL SELECT 'negative_quantity', CAST(count_if(quantity < 0) AS BIGINT) FROM silver"""
)
APPROX_MONTHLY_UNIQUE_CUSTOMERS_EXACT_SQL = _with_silver(
    """SELECT strftime(order_date, '%Y-%m') AS year_month, CAST(count(DISTINCT customer_email) AS DOUBLE) AS unique_customers_estimate
FROM silver WHERE order_date IS NOT NULL GROUP BY 1"""
)

_HISTORY_SILVER = silver_of(
    f"""SELECT s.* FROM sales_snapshots s JOIN ({COMMITTED_RUNS_SQL}) c
        ON c.layer = 'bronze' AND c.dataset = 'demo' AND s.snapshot_dt = c.dt AND s.run_id = c.run_id""",
    keep="run_id, snapshot_dt",
)
SNAPSHOT_HISTORY_DAILY_REVENUE_SQL = f"""WITH silver AS ({_HISTORY_SILVER})
SELECT run_id, snapshot_dt, order_date, CAST(count(*) AS BIGINT) AS order_count, {_REVENUE} AS total_revenue
FROM silver WHERE order_date IS NOT NULL GROUP BY 1, 2, 3"""
KPIS_ALL_RUNS_SQL = f"""WITH silver AS ({_HISTORY_SILVER}),
daily AS (SELECT run_id, order_date, count(*) AS order_count, {_REVENUE} AS total_revenue
          FROM silver WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({COMMITTED_RUNS_SQL}) c WHERE layer = 'bronze' AND dataset = 'demo') AS runs,
       {_xsum('total_revenue')} AS total_revenue, CAST(sum(order_count) AS BIGINT) AS total_orders FROM daily"""

# Snapshot reads.
LATEST_SNAPSHOT_READ_SQL = LATEST_SNAPSHOT_SQL
SNAPSHOT_PARTITIONS_SQL = f"""SELECT DISTINCT dt FROM ({COMMITTED_RUNS_SQL}) c
WHERE layer = 'bronze' AND dataset = 'demo' ORDER BY dt DESC"""
SNAPSHOT_AS_OF_DATE_SQL = f"""SELECT s.* FROM sales_snapshots s JOIN (
  SELECT dt, run_id FROM ({COMMITTED_RUNS_SQL}) c WHERE layer = 'bronze' AND dataset = 'demo' AND dt = {AS_OF}
  ORDER BY exported_at DESC, run_id DESC LIMIT 1) l ON s.snapshot_dt = l.dt AND s.run_id = l.run_id"""
UNION_RUNS_OF_DATE_SQL = f"""SELECT s.* FROM sales_snapshots s JOIN ({COMMITTED_RUNS_SQL}) c
  ON c.layer = 'bronze' AND c.dataset = 'demo' AND c.dt = {AS_OF} AND s.snapshot_dt = c.dt AND s.run_id = c.run_id"""
LATEST_RUN_PER_DATASET_SQL = f"""SELECT layer, dataset, dt, run_id, exported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY layer, dataset ORDER BY dt DESC, exported_at DESC, run_id DESC) AS rn
  FROM ({COMMITTED_RUNS_SQL}) c) r WHERE rn = 1"""
_TWO_NEWEST = f"""SELECT dt, run_id, row_number() OVER (ORDER BY dt DESC, exported_at DESC, run_id DESC) AS k
  FROM ({COMMITTED_RUNS_SQL}) c WHERE layer = 'bronze' AND dataset = 'demo' QUALIFY k <= 2"""
SNAPSHOT_NEW_ROWS_SQL = f"""WITH runs AS ({_TWO_NEWEST}),
new AS (SELECT s.* FROM sales_snapshots s JOIN runs r ON r.k = 1 AND s.snapshot_dt = r.dt AND s.run_id = r.run_id),
old AS (SELECT s.id FROM sales_snapshots s JOIN runs r ON r.k = 2 AND s.snapshot_dt = r.dt AND s.run_id = r.run_id WHERE s.id IS NOT NULL)
SELECT * FROM new WHERE id IS NULL OR id NOT IN (SELECT id FROM old)"""
SNAPSHOT_DELTA_SQL = f"""WITH runs AS ({_TWO_NEWEST}),
n AS (SELECT r.k, count(*) AS c FROM sales_snapshots s JOIN runs r ON s.snapshot_dt = r.dt AND s.run_id = r.run_id GROUP BY r.k)
SELECT CAST(coalesce((SELECT c FROM n WHERE k = 1), 0) AS BIGINT) AS new_rows,
       CAST(coalesce((SELECT c FROM n WHERE k = 2), 0) AS BIGINT) AS old_rows,
       CAST(coalesce((SELECT c FROM n WHERE k = 1), 0) - coalesce((SELECT c FROM n WHERE k = 2), 0) AS BIGINT) AS difference"""
LINEAGE_AUDIT_SQL = """SELECT run_id, source_table, max(snapshot_dt) AS snapshot_dt, CAST(count(*) AS BIGINT) AS row_count,
  min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM sales_snapshots GROUP BY run_id, source_table"""
LAYER_INVENTORY_SQL = r"""WITH expected(storage_layer, dataset) AS (VALUES
  ('bronze', 'demo'), ('silver', 'demo'), ('silver', 'csv_upload'), ('gold', 'gold_daily'), ('gold', 'gold_weekly'),
  ('gold', 'gold_monthly'), ('gold', 'gold_yearly'), ('gold', 'gold_by_region'), ('gold', 'gold_by_category')),
files AS (
  SELECT bucket_name AS storage_layer, split_part(object_key, '/', 1) AS dataset,
         regexp_extract(object_key, '/run_id=([^/]+)/', 1) AS run, object_size_bytes
  FROM lake_listing
  WHERE regexp_full_match(object_key, '[^/]+/dt=[^/]+/run_id=[^/]+/[^/]+')
    AND NOT regexp_matches(object_key, '(^|/)[_.]'))
SELECT e.storage_layer, e.dataset, count(f.run) > 0 AS exists, CAST(count(f.run) AS BIGINT) AS file_count,
       CAST(coalesce(sum(f.object_size_bytes), 0) AS BIGINT) AS total_bytes, CAST(count(DISTINCT f.run) AS BIGINT) AS run_count
FROM expected e LEFT JOIN files f ON f.storage_layer = e.storage_layer AND f.dataset = e.dataset
GROUP BY e.storage_layer, e.dataset"""

# Monitoring.
TOTAL_RUNS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_runs FROM pipeline_runs"
LAST_RUN_STATUS_SQL = "SELECT status FROM pipeline_runs ORDER BY started_at DESC, run_id DESC LIMIT 1"
_LATEST_QUALITY = "FROM quality_metrics ORDER BY processed_at DESC, pipeline_run_id DESC, source_key DESC LIMIT 1"
LAST_CSV_RAW_ROWS_SQL = f"SELECT raw_rows {_LATEST_QUALITY}"
LAST_CSV_QUALITY_SCORE_SQL = (
    f"SELECT CASE WHEN raw_rows = 0 THEN 0.0 ELSE cleaned_rows * 100.0 / raw_rows END AS quality_score {_LATEST_QUALITY}"
)
CSV_FILES_PROCESSED_SQL = "SELECT CAST(count_if(status = 'success') AS BIGINT) AS files_processed FROM upload_events"
CSV_FAILED_FILES_SQL = "SELECT CAST(count_if(status = 'failed') AS BIGINT) AS failed_files FROM upload_events"
CSV_QUALITY_OVER_TIME_SQL = f"""SELECT processed_at AS time, raw_rows, cleaned_rows, dropped_rows FROM quality_metrics
WHERE processed_at BETWEEN {WINDOW_START} AND {NOW} ORDER BY time"""
CSV_STATUS_MIX_SQL = f"""SELECT status, CAST(count(*) AS BIGINT) AS cnt FROM upload_events
WHERE processed_at BETWEEN {WINDOW_START} AND {NOW} GROUP BY status"""
RUN_THROUGHPUT_SQL = f"""SELECT started_at AS time, rows_extracted, rows_silver FROM pipeline_runs
WHERE started_at BETWEEN {WINDOW_START} AND {NOW} ORDER BY time"""
RECENT_UPLOAD_EVENTS_SQL = """SELECT source_key, status, row_count, duplicate_rows, dropped_rows, processed_at, pipeline_run_id, error_message
FROM upload_events ORDER BY processed_at DESC, pipeline_run_id DESC, source_key DESC LIMIT 30"""
RECENT_RUNS_SQL = f"""SELECT run_id, pipeline_name, status, started_at, ended_at,
  CAST(floor(epoch(coalesce(ended_at, {NOW}))) - floor(epoch(started_at)) AS BIGINT) AS duration_sec,
  rows_extracted, rows_silver, error_message
FROM pipeline_runs ORDER BY started_at DESC, run_id DESC LIMIT 30"""
RECENT_FAILED_RUNS_SQL = """SELECT error_message, started_at FROM pipeline_runs WHERE status = 'failed'
ORDER BY started_at DESC, run_id DESC LIMIT 5"""
FAILED_UPLOADS_LIST_SQL = """SELECT * FROM upload_events WHERE status = 'failed'
ORDER BY processed_at DESC, pipeline_run_id DESC, source_key DESC"""
CSV_QUALITY_SUMMARY_SQL = """SELECT source_key, raw_rows, cleaned_rows,
  CASE WHEN raw_rows <> 0 THEN round_even(cleaned_rows * 100.0 / raw_rows, 1) END AS quality_pct, duplicate_rows, processed_at
FROM quality_metrics ORDER BY processed_at DESC, pipeline_run_id DESC, source_key DESC LIMIT 20"""
RUN_SUCCESS_RATE_SQL = f"""SELECT pipeline_name, CAST(count_if(status = 'success') AS BIGINT) AS success,
  CAST(count_if(status = 'failed') AS BIGINT) AS failed,
  round_even(count_if(status = 'success') * 100.0 / count(*), 1) AS success_rate
FROM pipeline_runs WHERE started_at >= {WINDOW_START} GROUP BY pipeline_name"""
TIME_SINCE_LAST_SUCCESS_SQL = f"""SELECT CAST(floor(epoch({NOW})) - floor(epoch(max(ended_at) FILTER (WHERE status = 'success'))) AS BIGINT)
  AS seconds_since_success FROM pipeline_runs"""
RUN_STATUS_MIX_SQL = "SELECT status, CAST(count(*) AS BIGINT) AS cnt FROM pipeline_runs GROUP BY status"
SERVING_TABLE_ROW_COUNTS_SQL = """WITH expected(table_name) AS (VALUES ('silver_demo'), ('gold_demo_daily'), ('gold_demo_weekly'),
  ('gold_demo_monthly'), ('gold_demo_yearly'), ('gold_demo_by_region'), ('gold_demo_by_category'), ('pipeline_runs'),
  ('csv_clean_rows'), ('csv_quality_metrics'), ('csv_upload_events')),
counts AS (
  SELECT 'pipeline_runs' AS table_name, CAST(count(*) AS BIGINT) AS n FROM pipeline_runs
  UNION ALL SELECT 'csv_quality_metrics', CAST(count(*) AS BIGINT) FROM quality_metrics
  UNION ALL SELECT 'csv_upload_events', CAST(count(*) AS BIGINT) FROM upload_events)
SELECT e.table_name, c.n IS NOT NULL AS exists, c.n AS row_count FROM expected e LEFT JOIN counts c USING (table_name)"""

# Uploads and lookups.
UPLOAD_LISTING_SQL = """SELECT source_key, etag, source_size, source_last_modified, starts_with(source_key, 'csv_upload/') AS in_prefix
FROM upload_objects WHERE lower(source_key) LIKE '%.csv'"""
PENDING_UPLOADS_SQL = f"""SELECT l.* FROM ({UPLOAD_LISTING_SQL}) l
WHERE NOT EXISTS (SELECT 1 FROM upload_events e WHERE e.status = 'success' AND e.source_key = l.source_key AND e.etag = l.etag
                  AND trim(e.source_key) <> '' AND trim(e.etag) <> '')"""
UPLOAD_PRIORITY_SQL = f"""SELECT *, CAST(row_number() OVER (ORDER BY in_prefix DESC, source_last_modified ASC, source_key ASC) AS BIGINT) AS priority
FROM ({PENDING_UPLOADS_SQL}) p"""
REGION_CODE_ENRICH_SQL = """SELECT o.id, o.region_code, c.region_name FROM priced_orders o
LEFT JOIN (SELECT region_code, max(region_name) AS region_name FROM region_codes GROUP BY region_code) c ON o.region_code = c.region_code"""


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL for every job whose result SQL can state."""
    return {**_read_only_sql(), **PIPELINE_SQL, **HISTORY_SQL}


def _read_only_sql() -> dict[str, str]:
    return {
        "silver_sales_clean": SILVER_SALES_CLEAN_SQL,
        "gold_daily": GOLD_DAILY_SQL,
        "gold_weekly": GOLD_WEEKLY_SQL,
        "gold_monthly": GOLD_MONTHLY_SQL,
        "gold_yearly": GOLD_YEARLY_SQL,
        "gold_by_region": GOLD_BY_REGION_SQL,
        "gold_by_category": GOLD_BY_CATEGORY_SQL,
        "kpi_total_revenue": KPI_TOTAL_REVENUE_SQL,
        "kpi_total_orders": KPI_TOTAL_ORDERS_SQL,
        "kpi_avg_order_value": KPI_AVG_ORDER_VALUE_SQL,
        "revenue_by_category_chart": REVENUE_BY_CATEGORY_CHART_SQL,
        "orders_by_region_chart": ORDERS_BY_REGION_CHART_SQL,
        "revenue_by_region_chart": REVENUE_BY_REGION_CHART_SQL,
        "daily_revenue_trend": DAILY_REVENUE_TREND_SQL,
        "daily_sales_table": DAILY_SALES_TABLE_SQL,
        "recent_daily_revenue": RECENT_DAILY_REVENUE_SQL,
        "weekly_revenue_latest": WEEKLY_REVENUE_LATEST_SQL,
        "monthly_revenue": MONTHLY_REVENUE_SQL,
        "yearly_revenue": YEARLY_REVENUE_SQL,
        "top_categories": TOP_CATEGORIES_SQL,
        "order_status_mix": ORDER_STATUS_MIX_SQL,
        "rollup_grain_consistency": ROLLUP_GRAIN_CONSISTENCY_SQL,
        "null_profile": NULL_PROFILE_SQL,
        "region_value_stats": REGION_VALUE_STATS_SQL,
        "layer_checks": LAYER_CHECKS_SQL,
        "snapshot_history_daily_revenue": SNAPSHOT_HISTORY_DAILY_REVENUE_SQL,
        "kpis_all_runs": KPIS_ALL_RUNS_SQL,
        "latest_snapshot_read": LATEST_SNAPSHOT_READ_SQL,
        "snapshot_partitions": SNAPSHOT_PARTITIONS_SQL,
        "snapshot_as_of_date": SNAPSHOT_AS_OF_DATE_SQL,
        "union_runs_of_date": UNION_RUNS_OF_DATE_SQL,
        "latest_run_per_dataset": LATEST_RUN_PER_DATASET_SQL,
        "snapshot_new_rows": SNAPSHOT_NEW_ROWS_SQL,
        "snapshot_delta": SNAPSHOT_DELTA_SQL,
        "lineage_audit": LINEAGE_AUDIT_SQL,
        "layer_inventory": LAYER_INVENTORY_SQL,
        "total_runs": TOTAL_RUNS_SQL,
        "last_run_status": LAST_RUN_STATUS_SQL,
        "last_csv_raw_rows": LAST_CSV_RAW_ROWS_SQL,
        "last_csv_quality_score": LAST_CSV_QUALITY_SCORE_SQL,
        "csv_files_processed": CSV_FILES_PROCESSED_SQL,
        "csv_failed_files": CSV_FAILED_FILES_SQL,
        "csv_quality_over_time": CSV_QUALITY_OVER_TIME_SQL,
        "csv_status_mix": CSV_STATUS_MIX_SQL,
        "run_throughput": RUN_THROUGHPUT_SQL,
        "recent_upload_events": RECENT_UPLOAD_EVENTS_SQL,
        "recent_runs": RECENT_RUNS_SQL,
        "recent_failed_runs": RECENT_FAILED_RUNS_SQL,
        "failed_uploads_list": FAILED_UPLOADS_LIST_SQL,
        "csv_quality_summary": CSV_QUALITY_SUMMARY_SQL,
        "run_success_rate": RUN_SUCCESS_RATE_SQL,
        "time_since_last_success": TIME_SINCE_LAST_SUCCESS_SQL,
        "run_status_mix": RUN_STATUS_MIX_SQL,
        "serving_table_row_counts": SERVING_TABLE_ROW_COUNTS_SQL,
        "upload_listing": UPLOAD_LISTING_SQL,
        "pending_uploads": PENDING_UPLOADS_SQL,
        "upload_priority": UPLOAD_PRIORITY_SQL,
        "region_code_enrich": REGION_CODE_ENRICH_SQL,
        "upload_failure_reasons": UPLOAD_FAILURE_REASONS_SQL,
        "daily_run_volume": DAILY_RUN_VOLUME_SQL,
        "serving_freshness": SERVING_FRESHNESS_SQL,
        "snapshot_changes": SNAPSHOT_CHANGES_SQL,
        "upload_file_history": UPLOAD_FILE_HISTORY_SQL,
    }


# Pipelines whose returned rows SQL can state.
SILVER_BACKFILL_FOR_DATE_SQL = silver_of(SNAPSHOT_AS_OF_DATE_SQL)

SERVING_REBUILD_SQL = f"""WITH silver AS ({SILVER_SALES_CLEAN_SQL})
SELECT 'silver_demo' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver
UNION ALL SELECT 'gold_demo_daily', CAST(count(DISTINCT order_date) AS BIGINT) FROM silver
UNION ALL SELECT 'gold_demo_weekly', CAST(count(DISTINCT printf('%04d-W%02d', isoyear(order_date), week(order_date))) AS BIGINT) FROM silver
UNION ALL SELECT 'gold_demo_monthly', CAST(count(DISTINCT strftime(order_date, '%Y-%m')) AS BIGINT) FROM silver
UNION ALL SELECT 'gold_demo_yearly', CAST(count(DISTINCT year(order_date)) AS BIGINT) FROM silver
UNION ALL SELECT 'gold_demo_by_region', CAST(count(DISTINCT region) AS BIGINT) FROM silver
UNION ALL SELECT 'gold_demo_by_category', CAST(count(DISTINCT category) AS BIGINT) FROM silver"""

_PRICED_SILVER = f"""
SELECT order_date, {_title('category')} AS category, {_title('region')} AS region,
       CASE WHEN quantity >= 0 THEN quantity END AS quantity, unit_price
FROM (SELECT DISTINCT * FROM priced_orders) p"""
PRICED_SALES_RUN_SQL = f"""WITH silver AS ({_PRICED_SILVER})
SELECT order_date, CAST(count(*) AS BIGINT) AS order_count,
  {_xsum('coalesce(CAST(unit_price AS DOUBLE), 0) * coalesce(CAST(quantity AS DOUBLE), 0)')} AS total_revenue,
  {_xsum('coalesce(CAST(unit_price AS DOUBLE), 0) * coalesce(CAST(quantity AS DOUBLE), 0)')} / count(*) AS avg_order_value,
  CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity, CAST(0 AS BIGINT) AS unique_customers,
  CAST(count(DISTINCT region) AS BIGINT) AS unique_regions, CAST(count(DISTINCT category) AS BIGINT) AS unique_categories,
  {_STAMP}
FROM silver WHERE order_date IS NOT NULL GROUP BY order_date"""


def _text_or_null(col: str) -> str:
    return f"CASE WHEN CAST({col} AS VARCHAR) <> '' THEN CAST({col} AS VARCHAR) END AS {col}"


RAW_SALES_ARCHIVE_SQL = f"""SELECT {', '.join(_text_or_null(c) for c in (
    'id', 'name', 'category', 'value', 'quantity', 'order_date', 'region', 'status', 'customer_email', 'notes', 'created_at'))},
  {NOW} AS ingested_at
FROM ({LATEST_SNAPSHOT_SQL}) s"""


UPLOAD_FAILURE_REASONS_SQL = """SELECT printf('%04d-W%02d', isoyear(CAST(processed_at AS DATE)), week(CAST(processed_at AS DATE))) AS year_week,
  coalesce(CASE WHEN trim(error_message) <> '' THEN error_message END, '(no message)') AS error_message,
  CAST(count(*) AS BIGINT) AS failures, CAST(count(DISTINCT source_key) AS BIGINT) AS files
FROM upload_events WHERE status = 'failed' GROUP BY 1, 2"""
DAILY_RUN_VOLUME_SQL = """SELECT CAST(started_at AS DATE) AS run_date, pipeline_name, CAST(count(*) AS BIGINT) AS runs,
  CAST(count_if(status = 'success') AS BIGINT) AS successes, CAST(count_if(status = 'failed') AS BIGINT) AS failures,
  CAST(sum(rows_extracted) AS BIGINT) AS rows_extracted, CAST(sum(rows_silver) AS BIGINT) AS rows_silver
FROM pipeline_runs GROUP BY 1, 2"""

# Newest load per serving ledger and per committed lake dataset; ties on
# time go to the greatest run id.
SERVING_FRESHNESS_SQL = f"""WITH loads AS (
  SELECT 'pipeline_runs' AS table_name, 'serving' AS layer, run_id AS load_run, started_at AS load_at FROM pipeline_runs
  UNION ALL SELECT 'csv_quality_metrics', 'serving', pipeline_run_id, processed_at FROM quality_metrics
  UNION ALL SELECT 'csv_upload_events', 'serving', pipeline_run_id, processed_at FROM upload_events
  UNION ALL SELECT dataset, layer, run_id, exported_at FROM snapshot_manifests),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, layer ORDER BY load_at DESC, load_run DESC) AS rn
  FROM loads WHERE load_at IS NOT NULL),
expected(table_name, layer) AS (VALUES ('pipeline_runs', 'serving'), ('csv_quality_metrics', 'serving'),
  ('csv_upload_events', 'serving'))
SELECT k.table_name, k.layer, r.load_run AS latest_run_id, r.load_at AS latest_at,
  CAST(floor(epoch({NOW})) - floor(epoch(r.load_at)) AS BIGINT) AS age_seconds
FROM (SELECT * FROM expected UNION SELECT DISTINCT dataset, layer FROM snapshot_manifests WHERE exported_at IS NOT NULL) k
LEFT JOIN ranked r ON r.table_name = k.table_name AND r.layer = k.layer AND r.rn = 1"""

# Per committed bronze run against the run before it: each id's rows are
# compared as a multiset of row values (lineage columns excluded).
_ROW_COLS = "id, name, category, value, quantity, order_date, region, status, customer_email, notes, created_at"
SNAPSHOT_CHANGES_SQL = f"""WITH runs AS (
  SELECT dt, run_id, max(exported_at) AS exported_at FROM snapshot_manifests
  WHERE layer = 'bronze' AND dataset = 'demo' GROUP BY dt, run_id),
seq AS (SELECT dt, run_id, row_number() OVER (ORDER BY dt, exported_at NULLS FIRST, run_id) AS seq FROM runs),
seqp AS (SELECT s.*, p.run_id AS previous_run_id FROM seq s LEFT JOIN seq p ON p.seq = s.seq - 1),
snap_rows AS (SELECT q.seq, {_ROW_COLS} FROM sales_snapshots s JOIN seq q ON s.snapshot_dt = q.dt AND s.run_id = q.run_id),
versions AS (
  SELECT seq AS pair, {_ROW_COLS}, count(*) AS n_new, 0 AS n_old FROM snap_rows GROUP BY seq, {_ROW_COLS}
  UNION ALL
  SELECT seq + 1 AS pair, {_ROW_COLS}, 0 AS n_new, count(*) AS n_old FROM snap_rows GROUP BY seq, {_ROW_COLS}),
per_version AS (SELECT pair, id, sum(n_new) AS n_new, sum(n_old) AS n_old FROM versions GROUP BY pair, {_ROW_COLS}),
per_key AS (SELECT pair, id, sum(n_new) AS n_rows, bool_or(n_new > 0) AS has_new, bool_or(n_old > 0) AS has_old,
  bool_or(n_new <> n_old) AS differs FROM per_version GROUP BY pair, id),
per_run AS (SELECT pair, sum(n_rows) AS row_count, sum(n_rows) FILTER (WHERE id IS NULL) AS null_key_rows,
  count(*) FILTER (WHERE id IS NOT NULL AND has_new AND NOT has_old) AS added_ids,
  count(*) FILTER (WHERE id IS NOT NULL AND has_old AND NOT has_new) AS removed_ids,
  count(*) FILTER (WHERE id IS NOT NULL AND has_new AND has_old AND differs) AS changed_ids,
  count(*) FILTER (WHERE id IS NOT NULL AND has_new AND has_old AND NOT differs) AS unchanged_ids
  FROM per_key GROUP BY pair)
SELECT s.run_id, s.dt AS snapshot_dt, s.previous_run_id,
  CAST(coalesce(p.row_count, 0) AS BIGINT) AS row_count, CAST(coalesce(p.null_key_rows, 0) AS BIGINT) AS null_key_rows,
  CAST(coalesce(p.added_ids, 0) AS BIGINT) AS added_ids, CAST(coalesce(p.removed_ids, 0) AS BIGINT) AS removed_ids,
  CAST(coalesce(p.changed_ids, 0) AS BIGINT) AS changed_ids, CAST(coalesce(p.unchanged_ids, 0) AS BIGINT) AS unchanged_ids
FROM seqp s LEFT JOIN per_run p ON p.pair = s.seq"""

# Per upload key over the event ledger; the latest attempt is the greatest
# (processed_at, run id, etag, status, error), missing values lowest.
UPLOAD_FILE_HISTORY_SQL = """WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_key ORDER BY processed_at DESC NULLS LAST,
    pipeline_run_id DESC NULLS LAST, etag DESC NULLS LAST, status DESC NULLS LAST, error_message DESC NULLS LAST) AS rn
  FROM upload_events)
SELECT source_key, CAST(count(DISTINCT etag) AS BIGINT) AS versions, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count_if(status = 'success') AS BIGINT) AS successes, CAST(count_if(status = 'failed') AS BIGINT) AS failures,
  CAST(sum(row_count) FILTER (WHERE status = 'success') AS BIGINT) AS rows_loaded,
  min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at,
  max(status) FILTER (WHERE rn = 1) AS last_status, max(error_message) FILTER (WHERE rn = 1) AS last_error
FROM ranked GROUP BY source_key"""

PIPELINE_SQL = {
    "silver_backfill_for_date": SILVER_BACKFILL_FOR_DATE_SQL,
    "serving_rebuild": SERVING_REBUILD_SQL,
    "priced_sales_run": PRICED_SALES_RUN_SQL,
    "raw_sales_archive": RAW_SALES_ARCHIVE_SQL,
}

# Cleaned rows of every committed bronze run, with the run's number.
_RUNS_SILVER = f"""runs AS (
  SELECT dt, run_id, exported_at, row_number() OVER (ORDER BY dt, exported_at, run_id) AS seq
  FROM ({COMMITTED_RUNS_SQL}) c WHERE layer = 'bronze' AND dataset = 'demo'),
silver AS ({silver_of("SELECT r.seq, s.* FROM sales_snapshots s JOIN runs r ON s.snapshot_dt = r.dt AND s.run_id = r.run_id", "seq")})"""

ORDER_VERSION_HISTORY_SQL = f"""WITH {_RUNS_SILVER},
states AS (SELECT DISTINCT seq, {_ROW_COLS} FROM silver),
islands AS (SELECT *, seq - row_number() OVER (PARTITION BY {_ROW_COLS} ORDER BY seq) AS island FROM states),
stretches AS (SELECT {_ROW_COLS}, min(seq) AS a, max(seq) AS b FROM islands GROUP BY {_ROW_COLS}, island)
SELECT {_ROW_COLS}, f.run_id AS first_run_id, l.run_id AS last_run_id, f.exported_at AS valid_from, n.exported_at AS valid_to
FROM (SELECT s.*, a AS fa, b AS lb FROM stretches s) s JOIN runs f ON f.seq = fa JOIN runs l ON l.seq = lb
LEFT JOIN runs n ON n.seq = lb + 1"""

SNAPSHOT_LATE_ROWS_SQL = f"""WITH {_RUNS_SILVER},
late AS (
  SELECT s.seq, s.id, s.value, s.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver o WHERE o.seq = s.seq - 1 AND o.id = s.id) AS is_new
  FROM silver s JOIN runs p ON p.seq = s.seq - 1 WHERE s.order_date < p.dt)
SELECT r.run_id, r.dt, p.run_id AS previous_run_id,
  CASE WHEN p.seq IS NOT NULL THEN count_if(l.is_new) END AS late_rows,
  CASE WHEN p.seq IS NOT NULL THEN coalesce(sum(l.value) FILTER (WHERE l.is_new), 0) END AS late_revenue,
  CASE WHEN p.seq IS NOT NULL THEN count(*) FILTER (WHERE l.seq IS NOT NULL AND l.id IS NULL) END AS no_id_rows
FROM runs r LEFT JOIN runs p ON p.seq = r.seq - 1 LEFT JOIN late l ON l.seq = r.seq
GROUP BY r.run_id, r.dt, p.run_id, p.seq"""

CUSTOMER_COHORT_RETENTION_SQL = _with_silver("""SELECT strftime(first_month, '%Y-%m') AS cohort_month,
  strftime(order_date, '%Y-%m') AS activity_month,
  CAST(date_diff('month', first_month, date_trunc('month', any_value(order_date))) AS INTEGER) AS months_since,
  count(DISTINCT customer_email) AS customers, any_value(cohort_size) AS cohort_size,
  count(DISTINCT customer_email) / any_value(cohort_size) AS retention_rate, coalesce(sum(value), 0) AS revenue
FROM (SELECT customer_email AS email, date_trunc('month', min(order_date)) AS first_month,
        count(*) OVER (PARTITION BY date_trunc('month', min(order_date))) AS cohort_size
      FROM silver WHERE order_date IS NOT NULL AND customer_email IS NOT NULL GROUP BY 1) c
JOIN silver ON customer_email = email AND order_date IS NOT NULL GROUP BY first_month, activity_month""")

METADATA_RULE_CHECKS_SQL = """SELECT 'object_layer' AS rule, count(*) AS violations FROM lake_listing
WHERE coalesce(bucket_name, '') NOT IN ('bronze', 'silver', 'gold')
UNION ALL SELECT 'object_unique', (SELECT count(*) FROM lake_listing)
  - (SELECT count(*) FROM (SELECT DISTINCT bucket_name, object_key FROM lake_listing))
UNION ALL SELECT 'manifest_layer', count(*) FROM snapshot_manifests WHERE coalesce(layer, '') NOT IN ('bronze', 'silver', 'gold')
UNION ALL SELECT 'run_status', count(*) FROM pipeline_runs WHERE coalesce(status, '') NOT IN ('running', 'success', 'failed')"""

SERVING_LATEST_KPIS_SQL = _report(GOLD_DAILY_BODY, f"""SELECT (SELECT run_id FROM ({LATEST_BRONZE_RUN_SQL})) AS run_id,
  sum(total_revenue) AS total_revenue, CAST(sum(order_count) AS BIGINT) AS total_orders, avg(avg_order_value) AS avg_order_value
FROM g""")

HISTORY_SQL = {
    "order_version_history": ORDER_VERSION_HISTORY_SQL,
    "snapshot_late_rows": SNAPSHOT_LATE_ROWS_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "metadata_rule_checks": METADATA_RULE_CHECKS_SQL,
    "serving_latest_kpis": SERVING_LATEST_KPIS_SQL,
}
