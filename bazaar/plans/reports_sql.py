"""Reference SQL for the report queries, in DuckDB's dialect.

Each constant states, independently of the Spark code, what one report
returns over the tables ``order_lines``, ``landing_files`` and ``ingest_runs``
registered as views. The test suite runs both and compares the results.
"""

from __future__ import annotations

# Text that holds a number: optional sign, digits, optional fraction and exponent.
_NUM_RE = r"'^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$'"


def _num(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, {_NUM_RE}) THEN CAST(regexp_extract({col}, {_NUM_RE}, 1) AS DOUBLE) END)"


def _strict_date(col: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({col}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}$') THEN "
        f"CAST(try_strptime(substr({col}, 1, 6) || '20' || substr({col}, 7, 2), '%m-%d-%Y') AS DATE) END)"
    )


def _loose_date(col: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({col}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}$') THEN "
        f"CAST(try_strptime(lpad(split_part({col}, '-', 1), 2, '0') || '-' || lpad(split_part({col}, '-', 2), 2, '0')"
        f" || '-20' || split_part({col}, '-', 3), '%m-%d-%Y') AS DATE) END)"
    )


REPORT = (
    '"index", order_id, "date", status, fulfilment, sales_channel, ship_service_level, sku, category, '
    "size, asin, courier_status, qty, currency, amount, ship_city, ship_state, ship_postal_code, "
    "promotion_ids, b2b, fulfilled_by, unnamed_22"
)
SILVER = (
    '"index", order_id, status, fulfilment, sales_channel, ship_service_level, sku, category, size, asin, '
    "courier_status, qty, currency, amount, ship_city, ship_state, ship_postal_code, promotion_ids, b2b, "
    'fulfilled_by, source_file, "date"'
)

_BRONZE = """bronze AS (
  SELECT o.* FROM order_lines o
  JOIN (SELECT landing_file AS f, min(landed_at) AS t FROM order_lines GROUP BY 1) e
    ON o.landing_file = e.f AND o.landed_at = e.t
)"""

_TYPED = f"""typed AS (
  SELECT "index", order_id, coalesce(status, 'Unknown') AS status, fulfilment, sales_channel,
    ship_service_level, sku, category, size, asin, coalesce(courier_status, 'Unknown') AS courier_status,
    TRY_CAST(trunc({_num('qty')}) AS INTEGER) AS qty, coalesce(currency, 'INR') AS currency,
    coalesce({_num('amount')}, 0.0) AS amount, ship_city, ship_state,
    CAST(TRY_CAST(trunc({_num('ship_postal_code')}) AS BIGINT) AS VARCHAR) AS ship_postal_code,
    promotion_ids, b2b, fulfilled_by, landing_file AS source_file, {_strict_date('"date"')} AS "date",
    landed_at
  FROM bronze
)"""

_SILVER = f"""silver AS (
  SELECT {SILVER} FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, sku ORDER BY "index") AS rn FROM typed
  ) WHERE rn = 1
)"""

WITH_SILVER = f"WITH {_BRONZE},\n{_TYPED},\n{_SILVER}\n"

_REV = "CAST(round(sum(CAST(amount AS DECIMAL(24,6))), 2) AS DOUBLE)"
_GOLD = (
    f"{_REV} AS total_revenue, CAST(sum(qty) AS BIGINT) AS total_qty, "
    "count(DISTINCT order_id) AS unique_orders, count(order_id) AS order_lines"
)

DAILY_REVENUE = WITH_SILVER + f'SELECT "date", {_GOLD} FROM silver GROUP BY 1 ORDER BY 1 NULLS FIRST'
CATEGORY_REVENUE = WITH_SILVER + f"SELECT category, {_GOLD} FROM silver GROUP BY 1 ORDER BY 2 DESC"
STATUS_FULFILLMENT = (
    WITH_SILVER
    + f"SELECT status, fulfilment, count(DISTINCT order_id) AS unique_orders, {_REV} AS total_revenue "
    "FROM silver GROUP BY 1, 2 ORDER BY 1, 2"
)
MONTHLY_REVENUE = (
    WITH_SILVER
    + f'SELECT CAST(year("date") AS INTEGER) AS order_year, CAST(month("date") AS INTEGER) AS order_month, {_GOLD} '
    "FROM silver GROUP BY 1, 2"
)


def _class_revenue(by: str) -> str:
    cls = (
        "CASE WHEN status IN ('Shipped', 'Shipped - Delivered to Buyer') THEN 'realized' "
        "WHEN status = 'Cancelled' THEN 'cancelled' ELSE 'open' END"
    )

    def rev(c: str) -> str:
        return (
            f"coalesce(CAST(round(sum(CASE WHEN {cls} = '{c}' THEN CAST(amount AS DECIMAL(24,6)) END), 2) AS DOUBLE), 0.0)"
            f" AS {c}_revenue"
        )

    return (
        WITH_SILVER
        + f"SELECT {by}, {rev('realized')}, {rev('cancelled')}, {rev('open')}, "
        f"count(*) FILTER (WHERE {cls} = 'realized') AS realized_lines FROM silver GROUP BY 1"
    )


REALIZED_REVENUE = _class_revenue("category")
DAILY_REALIZED_REVENUE = _class_revenue('"date"')

AMOUNT_CENTER = (
    WITH_SILVER
    + "SELECT category, count(*) AS lines, avg(amount) AS mean_amount, median(amount) AS median_amount "
    "FROM silver GROUP BY 1"
)
SALES_BY_CATEGORY_SIZE = (
    WITH_SILVER
    + f"SELECT category, size, {_REV} AS total_revenue, CAST(sum(qty) AS BIGINT) AS total_qty, "
    "avg(amount) AS avg_amount FROM silver GROUP BY 1, 2"
)
SALES_BY_LOCATION = (
    WITH_SILVER
    + f"SELECT ship_state, ship_city, {_REV} AS total_revenue, count(DISTINCT order_id) AS unique_orders, "
    "count(order_id) AS order_lines FROM silver GROUP BY 1, 2"
)
FULFILMENT_RATES = (
    WITH_SILVER
    + "SELECT fulfilment, count(*) AS lines, "
    "100.0 * count(*) FILTER (WHERE courier_status = 'Shipped') / count(*) AS shipped_pct, "
    "100.0 * count(*) FILTER (WHERE courier_status = 'Unshipped') / count(*) AS unshipped_pct, "
    "100.0 * count(*) FILTER (WHERE courier_status = 'Cancelled') / count(*) AS cancelled_pct, "
    "100.0 * count(*) FILTER (WHERE courier_status IS NULL OR courier_status NOT IN "
    "('Shipped', 'Unshipped', 'Cancelled')) / count(*) AS other_pct FROM silver GROUP BY 1"
)
B2B_SUMMARY = (
    WITH_SILVER
    + "SELECT CASE WHEN lower(b2b) = 'true' THEN true WHEN lower(b2b) = 'false' THEN false END AS b2b_flag, "
    f"{_GOLD} FROM silver GROUP BY 1"
)
PROMOTION_SUMMARY = (
    WITH_SILVER
    + "SELECT (promotion_ids IS NOT NULL AND trim(promotion_ids) <> '') AS has_promotion, "
    f"{_GOLD} FROM silver GROUP BY 1"
)
_CANCELLED = "(lower(trim(split_part(status, ' - ', 1))) = 'cancelled')"
CANCELLATION_BY_CATEGORY = (
    WITH_SILVER
    + f"SELECT category, count(*) AS lines, count(*) FILTER (WHERE {_CANCELLED}) AS cancelled_lines, "
    f"100.0 * count(*) FILTER (WHERE {_CANCELLED}) / count(*) AS cancel_pct, "
    f"coalesce(CAST(round(sum(CASE WHEN {_CANCELLED} THEN CAST(amount AS DECIMAL(24,6)) END), 2) AS DOUBLE), 0.0) "
    "AS cancelled_revenue FROM silver GROUP BY 1"
)
DERIVE_ORDER_FIELDS = (
    WITH_SILVER
    + "SELECT order_id, sku, CAST(year(\"date\") AS INTEGER) AS order_year, "
    'CAST(month("date") AS INTEGER) AS order_month, '
    "lower(trim(split_part(status, ' - ', 1))) AS normalized_status, "
    f"{_CANCELLED} AS is_cancelled, "
    "(promotion_ids IS NOT NULL AND trim(promotion_ids) <> '') AS has_promotion, "
    "CASE WHEN lower(b2b) = 'true' THEN true WHEN lower(b2b) = 'false' THEN false END AS b2b_flag FROM silver"
)
FILL_CANCELLED_AMOUNT = (
    f"WITH {_BRONZE},\n{_TYPED.replace('coalesce(' + _num('amount') + ', 0.0) AS amount', _num('amount') + ' AS amount')},\n"
    f"{_SILVER}\n"
    f"SELECT order_id, sku, status, CASE WHEN {_CANCELLED} THEN coalesce(amount, 0.0) ELSE amount END AS amount "
    "FROM silver"
)
FILL_MISSING_ADDRESS = (
    WITH_SILVER
    + "SELECT order_id, sku, coalesce(ship_city, 'UNKNOWN') AS ship_city, "
    "coalesce(ship_state, 'UNKNOWN') AS ship_state, coalesce(ship_postal_code, 'UNKNOWN') AS ship_postal_code "
    "FROM silver"
)
DROP_MISSING_ADDRESS = (
    WITH_SILVER
    + "SELECT order_id, sku, ship_city, ship_state, ship_postal_code FROM silver "
    "WHERE ship_city IS NOT NULL AND ship_state IS NOT NULL AND ship_postal_code IS NOT NULL"
)
KEEP_LATEST = (
    f"WITH {_BRONZE},\n{_TYPED},\n"
    f"latest AS (SELECT {SILVER} FROM (SELECT *, row_number() OVER (PARTITION BY order_id, sku "
    'ORDER BY landed_at DESC, "index" DESC) AS rn FROM typed) WHERE rn = 1)\n'
    "SELECT * FROM latest"
)
DAILY_REVENUE_LATEST = (
    KEEP_LATEST.replace("SELECT * FROM latest", "")
    + f'SELECT "date", {_GOLD} FROM latest GROUP BY 1'
)
SILVER_CLEAN = WITH_SILVER + "SELECT * FROM silver"
SORT_LINES = WITH_SILVER + 'SELECT * FROM silver ORDER BY "date" NULLS FIRST, amount DESC, "index"'
READ_CATEGORY_PARTITION = WITH_SILVER + "SELECT * FROM silver WHERE category = 'kurta'"
LINES_ON_DAY = f"SELECT {REPORT} FROM order_lines WHERE \"date\" = '04-07-22'"


def _counts(col: str) -> str:
    return f"SELECT {col}, count(*) AS \"rows\" FROM order_lines WHERE {col} IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1"


STATUS_COUNTS = _counts("status")
CATEGORY_COUNTS = _counts("category")
SIZE_COUNTS = _counts("size")

AMOUNT_HISTOGRAM = f"""WITH v AS (SELECT {_num('amount')} AS v FROM order_lines),
s AS (SELECT min(v) AS lo, max(v) AS hi FROM v WHERE v IS NOT NULL),
b AS (
  SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE least(CAST(floor((v.v - s.lo) / ((s.hi - s.lo) / 40)) AS INTEGER) + 1, 40) END AS bin
  FROM v, s WHERE v.v IS NOT NULL
),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 41))
SELECT g.bin, s.lo + (g.bin - 1) * ((s.hi - s.lo) / 40) AS lower, s.lo + g.bin * ((s.hi - s.lo) / 40) AS upper,
  CAST(count(b.bin) AS BIGINT) AS "rows"
FROM g CROSS JOIN s LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, s.lo, s.hi ORDER BY g.bin"""

AMOUNT_DENSITY = f"""WITH v AS (SELECT {_num('amount')} AS v FROM order_lines WHERE {_num('amount')} IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v),
p AS (
  SELECT CAST(k AS INTEGER) AS point,
    CASE WHEN k = 199 THEN s.hi ELSE s.lo + k * (s.hi - s.lo) / 199 END AS x,
    s.sd * pow(s.n, -0.2) AS h, s.n AS n
  FROM range(0, 200) t(k), s WHERE s.n >= 2 AND s.sd > 0
)
SELECT p.point, p.x, sum(exp(-0.5 * ((p.x - v.v) / p.h) * ((p.x - v.v) / p.h))) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM p, v GROUP BY p.point, p.x, p.h, p.n ORDER BY p.point"""

_AMOUNT0 = f"coalesce({_num('amount')}, 0.0)"
STATUS_REVENUE = (
    f"SELECT status, count(order_id) AS order_lines, sum({_AMOUNT0}) AS revenue, avg({_AMOUNT0}) AS avg_amount "
    "FROM order_lines WHERE status IS NOT NULL GROUP BY 1 ORDER BY 3 DESC"
)
CATEGORY_SUMMARY = (
    f"SELECT category, count(order_id) AS order_lines, coalesce(CAST(sum(CAST(trunc({_num('qty')}) AS BIGINT)) AS BIGINT), 0) AS qty, "
    f"sum({_AMOUNT0}) AS revenue, avg({_AMOUNT0}) AS avg_amount "
    "FROM order_lines WHERE category IS NOT NULL GROUP BY 1 ORDER BY 4 DESC"
)
COURIER_SHARE_BY_FULFILMENT = """WITH k AS (SELECT fulfilment, courier_status FROM order_lines
  WHERE fulfilment IS NOT NULL AND courier_status IS NOT NULL),
f AS (SELECT fulfilment, count(*) AS n FROM k GROUP BY 1),
c AS (SELECT DISTINCT courier_status FROM k),
fc AS (SELECT fulfilment, courier_status, count(*) AS n FROM k GROUP BY 1, 2)
SELECT f.fulfilment, c.courier_status, 100.0 * coalesce(fc.n, 0) / f.n AS share_pct
FROM f CROSS JOIN c LEFT JOIN fc ON fc.fulfilment = f.fulfilment AND fc.courier_status = c.courier_status"""
TOP_STATES = (
    "SELECT CAST(row_number() OVER (ORDER BY revenue DESC, ship_state ASC NULLS LAST) AS INTEGER) AS rank, "
    "ship_state, order_lines, revenue FROM ("
    f"SELECT ship_state, count(order_id) AS order_lines, sum({_AMOUNT0}) AS revenue FROM order_lines GROUP BY 1) "
    "ORDER BY revenue DESC, ship_state ASC NULLS LAST LIMIT 15"
)
TABLE_SHAPE = 'SELECT count(*) AS "rows", CAST(22 AS INTEGER) AS "columns" FROM order_lines'

_COLS = [c.strip().strip('"') for c in REPORT.split(",")]
COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{'bigint' if c == 'index' else 'string'}' AS dtype, "
    f'count("{c}") AS non_null_count, count(*) - count("{c}") AS null_count, '
    f'count(DISTINCT "{c}") AS unique_count FROM order_lines'
    for c in _COLS
)
MISSING_REPORT = (
    "SELECT \"column\", missing_count, 100.0 * missing_count / total AS missing_pct FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", count(*) - count(\"{c}\") AS missing_count, count(*) AS total FROM order_lines"
        for c in _COLS
    )
    + ") WHERE missing_count > 0 ORDER BY missing_count DESC, \"column\""
)


def _surplus(name: str, cols: str) -> str:
    return f"SELECT '{name}' AS \"check\", CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM order_lines)) AS BIGINT) AS duplicate_count FROM order_lines"


DUPLICATE_COUNTS = "\nUNION ALL\n".join(
    [
        _surplus("full_row", REPORT),
        _surplus("order_sku", "order_id, sku"),
        _surplus("order_asin", "order_id, asin"),
        _surplus("order_sku_date", 'order_id, sku, "date"'),
    ]
)
DUPLICATE_ROWS = (
    f"SELECT {REPORT}, key_rows FROM (SELECT {REPORT}, count(*) OVER (PARTITION BY order_id, sku) AS key_rows "
    'FROM order_lines) WHERE key_rows > 1 ORDER BY order_id NULLS FIRST, sku NULLS FIRST, "index"'
)
DATE_AUDIT = (
    f'SELECT min({_loose_date(chr(34) + "date" + chr(34))}) AS min_date, max({_loose_date(chr(34) + "date" + chr(34))}) AS max_date, '
    f'count(*) FILTER (WHERE {_loose_date(chr(34) + "date" + chr(34))} IS NULL) AS failed FROM order_lines'
)


def _kind(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN 'null' "
        f"WHEN regexp_matches({col}, '^\\s*[+-]?[0-9]+\\s*$') THEN 'integer' "
        f"WHEN regexp_matches({col}, {_NUM_RE}) THEN 'decimal' "
        f"WHEN regexp_matches(lower({col}), '^\\s*(true|false)\\s*$') THEN 'boolean' ELSE 'text' END"
    )


VALUE_TYPE_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {_kind(c)} AS value_type, count(*) AS \"rows\" FROM order_lines GROUP BY 1, 2"
    for c in ("ship_postal_code", "qty", "amount")
)


def _describe(c: str) -> str:
    return (
        f"SELECT '{c}' AS \"column\", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, "
        "quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max "
        f"FROM (SELECT {_num(c)} AS x FROM order_lines)"
    )


DESCRIBE_NUMERIC = _describe("qty") + "\nUNION ALL\n" + _describe("amount")
MISSING_AMOUNT_BY_STATUS = (
    "SELECT status, count(*) AS \"rows\" FROM order_lines WHERE amount IS NULL OR amount = 'NaN' "
    "GROUP BY 1 ORDER BY 2 DESC"
)
DISTINCT_DATES = (
    'SELECT "date", CAST(row_number() OVER (ORDER BY "date" COLLATE "C") AS INTEGER) AS rank FROM ('
    'SELECT DISTINCT "date" FROM order_lines WHERE "date" IS NOT NULL ORDER BY "date" COLLATE "C" LIMIT 10)'
)

_STANDARD = ", ".join(f"'{c}'" for c in _COLS)
_HEADER = (
    "list_transform(string_split(header, ','), "
    "lambda x: regexp_replace(regexp_replace(lower(trim(x)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'))"
)
HEADER_DRIFT_CHECK = (
    f"SELECT file_id, file_name, {_HEADER} AS columns, {_HEADER} = [{_STANDARD}] AS standard_order, "
    f"(len({_HEADER}) = 22 AND list_sort({_HEADER}) = list_sort([{_STANDARD}])) AS same_names FROM landing_files"
)

_RECON = """rec AS (
  SELECT d.file_id, d.file_name, d.landed_at, coalesce(c.n, 0) AS "rows",
    row_number() OVER (PARTITION BY d.file_name ORDER BY d.landed_at, d.file_id) = 1 AS ingested
  FROM landing_files d
  LEFT JOIN (SELECT landing_file, landed_at, count(*) AS n FROM order_lines GROUP BY 1, 2) c
    ON c.landing_file = d.file_name AND c.landed_at = d.landed_at
)"""
INGEST_RECONCILIATION = (
    f"WITH {_RECON} SELECT file_id, file_name, landed_at, CAST(\"rows\" AS BIGINT) AS \"rows\", ingested, "
    "CAST(CASE WHEN ingested THEN \"rows\" ELSE 0 END AS BIGINT) AS bronze_rows FROM rec"
)
ROWS_PER_SOURCE_FILE = (
    f"WITH {_RECON} SELECT file_name, CAST(sum(CASE WHEN ingested THEN \"rows\" ELSE 0 END) AS BIGINT) AS \"rows\" "
    "FROM rec GROUP BY 1"
)
INGEST_BY_RUN = f"""WITH {_RECON},
runs AS (SELECT run_id, started_at, lag(started_at) OVER (ORDER BY run_id) AS prev FROM ingest_runs),
tagged AS (
  SELECT r.run_id, rec.* FROM rec JOIN runs r
    ON rec.landed_at <= r.started_at AND (r.prev IS NULL OR rec.landed_at > r.prev)
)
SELECT r.run_id,
  CAST(count(t.file_id) FILTER (WHERE t.ingested) AS BIGINT) AS new_files,
  CAST(coalesce(sum(CASE WHEN t.ingested THEN t."rows" ELSE 0 END), 0) AS BIGINT) AS new_rows,
  CAST(count(t.file_id) FILTER (WHERE NOT t.ingested) AS BIGINT) AS skipped_deliveries
FROM ingest_runs r LEFT JOIN tagged t ON t.run_id = r.run_id GROUP BY r.run_id"""
LATE_LINE_LAG = (
    f"WITH {_BRONZE} SELECT CAST(CAST(timezone('UTC', landed_at) AS DATE) - {_strict_date(chr(34) + 'date' + chr(34))} AS INTEGER) AS lag_days, "
    f"count(*) AS \"rows\" FROM bronze WHERE {_strict_date(chr(34) + 'date' + chr(34))} IS NOT NULL GROUP BY 1"
)


def _bad(col: str, parsed: str) -> str:
    return f"({col} IS NOT NULL AND {parsed} IS NULL)"


_REASONS = (
    "list_filter([" + ", ".join(
        f"CASE WHEN {_bad(c, p)} THEN '{n}' END"
        for c, p, n in (
            ('"date"', _strict_date('"date"'), "date"),
            ("qty", _num("qty"), "qty"),
            ("amount", _num("amount"), "amount"),
            ("ship_postal_code", _num("ship_postal_code"), "ship_postal_code"),
        )
    ) + "], lambda x: x IS NOT NULL)"
)
QUARANTINE_MALFORMED = (
    f"WITH {_BRONZE} SELECT \"index\", landing_file AS source_file, {_REASONS} AS reasons FROM bronze "
    f"WHERE len({_REASONS}) > 0"
)
ACCEPT_WELLFORMED = (
    f"WITH {_BRONZE}, ok AS (SELECT * FROM bronze WHERE len({_REASONS}) = 0),\n"
    + _TYPED.replace("FROM bronze", "FROM ok")
    + '\nSELECT "index", order_id, sku, "date", qty, amount, ship_postal_code, source_file FROM typed'
)


def _as_of(run: int) -> str:
    return (
        f"WITH r AS (SELECT max(run_id) AS run_id FROM ingest_runs WHERE run_id <= {run}),\n"
        "cut AS (SELECT started_at FROM ingest_runs WHERE run_id = (SELECT run_id FROM r)),\n"
        + _BRONZE.replace(
            "ON o.landing_file = e.f AND o.landed_at = e.t",
            "ON o.landing_file = e.f AND o.landed_at = e.t AND e.t <= (SELECT started_at FROM cut)",
        )
        + f",\n{_TYPED},\n{_SILVER}\n"
    )


SNAPSHOT_AS_OF = _as_of(30) + "SELECT * FROM silver"
DAILY_REVENUE_AS_OF = _as_of(30) + f'SELECT "date", {_GOLD} FROM silver GROUP BY 1'

GOLD_PUBLISH = (
    WITH_SILVER
    + "SELECT 'daily_revenue' AS gold_table, count(DISTINCT coalesce(CAST(\"date\" AS VARCHAR), '<null>')) AS rows_written, "
    "count(DISTINCT coalesce(CAST(\"date\" AS VARCHAR), '<null>')) AS rows_read FROM silver\n"
    "UNION ALL SELECT 'category_revenue', count(DISTINCT coalesce(category, '<null>')), "
    "count(DISTINCT coalesce(category, '<null>')) FROM silver\n"
    "UNION ALL SELECT 'status_fulfillment', count(*), count(*) FROM (SELECT DISTINCT status, fulfilment FROM silver)"
)
END_TO_END_RUN = (
    WITH_SILVER
    + "SELECT 'landing' AS layer, CAST(count(*) AS BIGINT) AS \"rows\" FROM order_lines\n"
    "UNION ALL SELECT 'bronze', count(*) FROM bronze\n"
    "UNION ALL SELECT 'silver', count(*) FROM silver\n"
    "UNION ALL SELECT 'silver_removed', (SELECT count(*) FROM bronze) - (SELECT count(*) FROM silver)\n"
    "UNION ALL SELECT 'daily_revenue', count(*) FROM (SELECT DISTINCT \"date\" FROM silver)\n"
    "UNION ALL SELECT 'category_revenue', count(*) FROM (SELECT DISTINCT category FROM silver)\n"
    "UNION ALL SELECT 'status_fulfillment', count(*) FROM (SELECT DISTINCT status, fulfilment FROM silver)"
)
EXPORT_BY_DAY = (
    "SELECT regexp_replace(\"date\", '[- /]', '_', 'g') AS day_key, count(*) AS \"rows\" FROM order_lines GROUP BY 1"
)
READ_REPORT_CSV = f"SELECT {REPORT} FROM order_lines"
BRONZE_RESUME = f"""WITH {_BRONZE},
runs AS (SELECT run_id, started_at, lag(started_at) OVER (ORDER BY run_id) AS prev FROM ingest_runs)
SELECT b."index", b.order_id, b.sku, b.landing_file AS source_file, r.run_id
FROM bronze b JOIN runs r ON b.landed_at <= r.started_at AND (r.prev IS NULL OR b.landed_at > r.prev)"""

LAYER_RECONCILIATION = (
    WITH_SILVER
    + "SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS \"rows\" FROM bronze\n"
    "UNION ALL SELECT 'silver', count(*) FROM silver\n"
    "UNION ALL SELECT 'silver_removed', (SELECT count(*) FROM bronze) - (SELECT count(*) FROM silver)"
)
CATEGORY_VARIANTS = """WITH c AS (
  SELECT lower(trim(category)) AS category_key, category, count(*) AS "rows"
  FROM order_lines WHERE category IS NOT NULL GROUP BY 1, 2
)
SELECT category_key, category, "rows" FROM c
WHERE category_key IN (SELECT category_key FROM c GROUP BY 1 HAVING count(*) > 1)
ORDER BY category_key, "rows" DESC, category"""
STATE_VARIANTS = CATEGORY_VARIANTS.replace("category", "ship_state")
REVENUE_BY_LANDING_DAY = (
    f"WITH {_BRONZE},\n{_TYPED},\n"
    "latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, sku ORDER BY \"index\") AS rn "
    "FROM typed) WHERE rn = 1)\n"
    "SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_day, count(*) AS lines, "
    f"{_REV} AS total_revenue, "
    "count(*) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) - \"date\" > 1) AS late_lines "
    "FROM latest GROUP BY 1 ORDER BY 1"
)
PRODUCT_ABC = (
    f"WITH {_BRONZE},\n{_TYPED},\n{_SILVER},\n"
    "sums AS (SELECT sku, CAST(sum(CAST(amount AS DECIMAL(24,6))) AS DECIMAL(30,6)) AS s FROM silver GROUP BY 1),\n"
    "ranked AS (SELECT sku, s, row_number() OVER w AS n, CAST(sum(s) OVER w AS DECIMAL(30,6)) AS upto, "
    "CAST(sum(s) OVER () AS DECIMAL(30,6)) AS t FROM sums "
    "WINDOW w AS (ORDER BY s DESC, sku ASC NULLS LAST ROWS UNBOUNDED PRECEDING))\n"
    "SELECT sku, CAST(round(s, 2) AS DOUBLE) AS total_revenue, n AS revenue_rank, "
    "CASE WHEN t <> 0 THEN CAST(upto AS DOUBLE) / CAST(t AS DOUBLE) END AS cumulative_share, "
    "CASE WHEN upto - s < 0.8 * t THEN 'A' WHEN upto - s < 0.95 * t THEN 'B' ELSE 'C' END AS abc_class FROM ranked"
)
ORDER_LINE_HISTORY = f"""WITH {_BRONZE},
versions AS (
  SELECT DISTINCT order_id, sku, landed_at, "index", coalesce(status, 'Unknown') AS status
  FROM bronze WHERE order_id IS NOT NULL AND sku IS NOT NULL
),
steps AS (
  SELECT *, lag(status) OVER (PARTITION BY order_id, sku ORDER BY landed_at, "index") AS earlier FROM versions
),
starts AS (
  SELECT *, row_number() OVER w AS period, lead(landed_at) OVER w AS valid_to FROM steps
  WHERE status IS DISTINCT FROM earlier WINDOW w AS (PARTITION BY order_id, sku ORDER BY landed_at, "index")
)
SELECT order_id, sku, CAST(period AS INTEGER) AS period, status, landed_at AS valid_from, valid_to,
  valid_to IS NULL AS is_current FROM starts"""
BOUGHT_TOGETHER = f"""WITH {_BRONZE},
items AS (SELECT DISTINCT order_id, sku FROM bronze WHERE order_id IS NOT NULL AND sku IS NOT NULL),
sold AS (SELECT sku, count(*) AS orders FROM items GROUP BY 1),
pairs AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku < b.sku GROUP BY 1, 2
)
SELECT sku_a, sku_b, p.orders, a.orders AS orders_a, b.orders AS orders_b,
  CAST(p.orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM items) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs p JOIN sold a ON a.sku = sku_a JOIN sold b ON b.sku = sku_b"""
RUN_AUDIT = """WITH audit AS (
  SELECT run_id, trigger, started_at, CASE WHEN r.ended_at >= started_at THEN r.ended_at END AS ended_at,
    coalesce(r.outcome, 'unknown') AS outcome
  FROM ingest_runs LEFT JOIN run_results r USING (run_id)
)
SELECT run_id, trigger, started_at, ended_at, outcome, epoch(ended_at) - epoch(started_at) AS duration_s,
  CASE WHEN ended_at IS NOT NULL THEN (
    SELECT count(*) FROM audit o WHERE o.run_id <> a.run_id AND o.started_at < a.ended_at AND a.started_at < o.ended_at
  ) END AS overlapping_runs,
  CASE WHEN outcome <> 'succeeded' THEN (
    SELECT arg_min(o.run_id, (o.started_at, o.run_id)) FROM audit o WHERE o.outcome = 'succeeded' AND o.started_at > a.started_at
  ) END AS recovered_by
FROM audit a"""
