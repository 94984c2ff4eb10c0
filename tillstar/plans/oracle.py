"""Reference SQL for the reports, written for DuckDB over the raw tables.

Each statement restates a job's result in plain single-machine SQL, with the
raw source tables registered as views under their own names. The tests run
them next to the Spark jobs and compare the results row for row. The
cleaning rules are spelled out again here, independently of the Spark code,
so a mistake in either shows up as a difference.
"""

from __future__ import annotations

from tillstar.functions import rules


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


NA = _in(rules.NA_TOKENS)


def num(x: str) -> str:
    """Text to double; anything but a plain decimal number is null."""
    return (
        f"(CASE WHEN regexp_full_match({x}, {_q(rules.NUMBER_PATTERN)}) "
        f"THEN TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END)"
    )


def full(x: str, pattern: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, {_q(pattern)}) THEN {x} END)"


def na(x: str) -> str:
    return f"(CASE WHEN {x} IN {NA} THEN NULL ELSE {x} END)"


def null_text(x: str) -> str:
    return f"(CASE WHEN {x} = 'NULL' THEN NULL ELSE {x} END)"


def ymd(x: str) -> str:
    p = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    parts = ", ".join(f"TRY_CAST(regexp_extract({x}, {_q(p)}, {i}) AS INTEGER)" for i in (1, 2, 3))
    return (
        f"(CASE WHEN regexp_full_match({x}, {_q(p)}) AND TRY_CAST(regexp_extract({x}, {_q(p)}, 1) AS INTEGER) >= 1 "
        f"THEN try(make_date({parts})) END)"
    )


def digits(x: str) -> str:
    return f"regexp_replace({x}, '[^\\p{{Nd}}]', '', 'g')"


def card(x: str) -> str:
    d = digits(x)
    return f"(CASE WHEN length({d}) BETWEEN 12 AND 19 THEN {d} END)"


def whole(x: str) -> str:
    n = num(x)
    return f"(CASE WHEN {n} = floor({n}) THEN CAST({n} AS INTEGER) END)"


def whole_in(x: str, lo: int, hi: int) -> str:
    n = num(x)
    return f"(CASE WHEN {n} = floor({n}) AND {n} BETWEEN {lo} AND {hi} THEN {x} END)"


def hms(x: str) -> str:
    p = "([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
    h, m, s = (f"TRY_CAST(regexp_extract({x}, {_q(p)}, {i}) AS INTEGER)" for i in (1, 2, 3))
    return (
        f"(CASE WHEN regexp_full_match({x}, {_q(p)}) AND {h} <= 23 AND {m} <= 59 AND {s} <= 59 "
        f"THEN printf('%02d:%02d:%02d', {h}, {m}, {s}) END)"
    )


def r_even(x: str, places: int) -> str:
    scale = 10**places
    return f"(round_even(({x}) * {scale}.0, 0) / {scale}.0)"


def weight_kg(w: str) -> str:
    cut = f"(CASE WHEN strpos({w}, 'g') > 0 THEN left({w}, strpos({w}, 'g')) ELSE {w} END)"
    n = f"length({cut})"
    tokens = f"string_split(trim({cut}, 'g'), ' ')"
    kg = (
        f"(CASE WHEN suffix({cut}, 'kg') THEN {num(f'left({cut}, {n} - 2)')} "
        f"WHEN contains({cut}, 'x') AND suffix({cut}, 'g') "
        f"THEN 0.001::DOUBLE * {num(f'{tokens}[1]')} * {num(f'{tokens}[-1]')} "
        f"WHEN suffix({cut}, 'g') THEN 0.001::DOUBLE * {num(f'left({cut}, {n} - 1)')} "
        f"WHEN suffix({cut}, 'ml') THEN 0.001::DOUBLE * {num(f'left({cut}, {n} - 2)')} "
        f"WHEN suffix({cut}, 'oz') THEN {rules.OUNCE_KG}::DOUBLE * {num(f'left({cut}, {n} - 2)')} END)"
    )
    return r_even(kg, 2)


def weight_class(w: str) -> str:
    return (
        f"(CASE WHEN {w} < 2 THEN 'Light' WHEN {w} < 40.5 THEN 'Mid_Sized' "
        f"WHEN {w} < 140.5 THEN 'Heavy' WHEN {w} IS NOT NULL THEN 'Truck_Required' END)"
    )


def instant(y: str, m: str, d: str, t: str) -> str:
    h, mi, s = (f"TRY_CAST(substr({t}, {p}, 2) AS INTEGER)" for p in (1, 4, 7))
    return f"try(make_timestamp({whole(y)}, {whole(m)}, {whole(d)}, {h}, {mi}, {s}))"


def sale_day(y: str, m: str, d: str) -> str:
    return f"try(make_date({whole(y)}, {whole(m)}, {whole(d)}))"


UUID = rules.UUID_PATTERN
CSV_FIELD = '("(?:[^"]|"")*"|[^,]*),'


def unquote(x: str) -> str:
    inner = f"replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"')"
    return f"(CASE WHEN {x} LIKE '\"%\"' AND length({x}) >= 2 THEN {inner} ELSE {x} END)"


# ---------------------------------------------------------------- cleaned tables

CLEAN_USERS_SQL = f"""
users_read AS (
  SELECT "index", {", ".join(f"{null_text(c)} AS {c}" for c in (
      "first_name", "last_name", "date_of_birth", "company", "email_address", "address",
      "country", "country_code", "phone_number", "join_date", "user_uuid"))}
  FROM legacy_users
),
users_kept AS (
  SELECT "index",
    CASE WHEN regexp_matches(first_name, '[^a-zA-Z-]') THEN NULL ELSE first_name END AS first_name,
    CASE WHEN regexp_matches(last_name, '[^a-zA-Z-]') THEN NULL ELSE last_name END AS last_name,
    {ymd("date_of_birth")} AS date_of_birth,
    company, email_address, address,
    CASE WHEN country IN {_in(rules.COUNTRIES)} THEN country END AS country,
    CASE WHEN (CASE WHEN country_code = 'GGB' THEN 'GB' ELSE country_code END) IN {_in(rules.COUNTRY_CODES)}
         THEN (CASE WHEN country_code = 'GGB' THEN 'GB' ELSE country_code END) END AS country_code,
    ltrim(right({digits("phone_number")}, 10), '0') AS phone_number,
    {ymd("join_date")} AS join_date,
    {full("user_uuid", UUID)} AS user_uuid
  FROM users_read
  WHERE "index" IN (SELECT min("index") FROM users_read GROUP BY email_address)
),
users_indexed AS (SELECT * FROM users_kept WHERE user_uuid IS NOT NULL),
users AS (
  SELECT first_name, last_name, date_of_birth, company, email_address, address, country,
         country_code, phone_number, join_date, user_uuid
  FROM users_indexed
)"""

CLEAN_CARDS_SQL = f"""
card_lines AS (
  SELECT file_name, line_no, line,
         regexp_replace(line, '"[^"]*"', '', 'g') AS _unquoted,
         regexp_extract_all(line || ',', {_q(CSV_FIELD)}, 1) AS _f
  FROM card_details_lines WHERE line_no > 2
),
card_records AS (
  SELECT {", ".join(f"{na(unquote(f'_f[{i}]'))} AS {c}" for i, c in (
      (2, "card_number"), (3, "expiry_date"), (4, "card_provider"), (5, "date_payment_confirmed")))}
  FROM card_lines
  WHERE line <> '' AND length(_unquoted) - length(replace(_unquoted, ',', '')) + 1 <= 5
),
cards_all AS (
  SELECT * FROM (
    SELECT {card("card_number")} AS card_number,
      CASE WHEN regexp_full_match(expiry_date, '([0-9]{{1,2}})/([0-9]{{2}})')
            AND TRY_CAST(regexp_extract(expiry_date, '([0-9]{{1,2}})/', 1) AS INTEGER) BETWEEN 1 AND 12
           THEN make_date(
             CASE WHEN TRY_CAST(regexp_extract(expiry_date, '/([0-9]{{2}})', 1) AS INTEGER) >= 69
                  THEN 1900 ELSE 2000 END + TRY_CAST(regexp_extract(expiry_date, '/([0-9]{{2}})', 1) AS INTEGER),
             TRY_CAST(regexp_extract(expiry_date, '([0-9]{{1,2}})/', 1) AS INTEGER), 1) END AS expiry_date,
      card_provider,
      {ymd("date_payment_confirmed")} AS date_payment_confirmed
    FROM card_records WHERE card_provider IN {_in(rules.CARD_PROVIDER_LENGTHS)}
  ) WHERE card_number IS NOT NULL
),
cards AS (SELECT DISTINCT * FROM cards_all)"""

_STORE_FIELDS = [
    "address", "longitude", "lat", "locality", "store_code", "staff_numbers", "opening_date",
    "store_type", "latitude", "country_code", "continent",
]

CLEAN_STORES_SQL = f"""
store_records AS (
  SELECT {", ".join(f"{na(f'json_extract_string(_b, {_q(chr(36) + chr(46) + f)})')} AS {f}" for f in _STORE_FIELDS)}
  FROM (SELECT CASE WHEN json_valid(body) THEN body END AS _b FROM store_responses WHERE status_code = 200)
),
stores_all AS (
  SELECT * FROM (
    SELECT
      CASE WHEN regexp_full_match(address, '\\s*\\S+\\s*') THEN NULL ELSE address END AS address,
      {r_even(num("longitude"), 1)} AS longitude,
      CASE WHEN regexp_matches(locality, '\\p{{Nd}}') THEN NULL ELSE locality END AS locality,
      {full("store_code", rules.STORE_CODE_PATTERN)} AS store_code,
      CAST(trunc({r_even(num("staff_numbers"), 1)}) AS BIGINT) AS staff_numbers,
      {ymd("opening_date")} AS opening_date,
      CASE WHEN store_type IN {_in(rules.STORE_TYPES)} THEN store_type END AS store_type,
      {r_even(num("latitude"), 1)} AS latitude,
      CASE WHEN country_code IN {_in(rules.COUNTRY_CODES)} THEN country_code END AS country_code,
      CASE WHEN continent IN ('Europe', 'America') THEN continent
           WHEN contains(continent, 'Europe') THEN 'Europe'
           WHEN contains(continent, 'America') THEN 'America' END AS continent
    FROM store_records
  ) WHERE staff_numbers IS NOT NULL AND store_code IS NOT NULL AND store_type IS NOT NULL
),
stores AS (SELECT DISTINCT * FROM stores_all)"""

_PRODUCT_TEXT = ["product_name", "product_price", "weight", "category", "ean", "date_added", "uuid", "removed", "product_code"]

CLEAN_PRODUCTS_SQL = f"""
products_read AS (SELECT {", ".join(f"{na(c)} AS {c}" for c in _PRODUCT_TEXT)} FROM product_catalog),
products_all AS (
  SELECT * FROM (
    SELECT product_name,
      TRY_CAST({r_even(num("trim(product_price, '£')"), 2)} AS DECIMAL(12,2)) AS product_price,
      {weight_kg("weight")} AS weight,
      CASE WHEN category IN {_in(rules.CATEGORIES)} THEN category END AS category,
      {full("ean", rules.EAN_PATTERN)} AS ean,
      {ymd("date_added")} AS date_added,
      {full("uuid", UUID)} AS uuid,
      CASE WHEN removed = 'Still_avaliable' THEN 'Still_available' WHEN removed = 'Removed' THEN 'Removed' END AS removed,
      {full("product_code", rules.PRODUCT_CODE_PATTERN)} AS product_code
    FROM products_read
  ) WHERE product_code IS NOT NULL
),
products AS (SELECT DISTINCT * FROM products_all)"""

ORDER_ROW_SQL = f"""
    {full("date_uuid", UUID)} AS date_uuid,
    {full("user_uuid", UUID)} AS user_uuid,
    {card("card_number")} AS card_number,
    {full("store_code", rules.STORE_CODE_PATTERN)} AS store_code,
    {full("product_code", rules.ORDER_PRODUCT_CODE_PATTERN)} AS product_code,
    TRY_CAST(trunc({num("product_quantity")}) AS BIGINT) AS product_quantity"""

CLEAN_ORDERS_SQL = f"""
orders_all AS (SELECT {ORDER_ROW_SQL} FROM orders_table),
orders AS (SELECT DISTINCT * FROM orders_all)"""

CLEAN_DATES_SQL = f"""
dates_all AS (
  SELECT * FROM (
    SELECT {hms(null_text('"timestamp"'))} AS "timestamp",
      {whole_in("month", 1, 12)} AS month,
      {whole_in("year", 1980, 2022)} AS year,
      {whole_in("day", 1, 31)} AS day,
      CASE WHEN time_period IN {_in(rules.TIME_PERIODS)} THEN time_period END AS time_period,
      {full("date_uuid", UUID)} AS date_uuid
    FROM date_details
  ) WHERE date_uuid IS NOT NULL
),
dates AS (SELECT DISTINCT * FROM dates_all)"""

HELPER_VIEWS_SQL = f"""
sales AS (
  SELECT o.*, p.product_price, o.product_quantity * p.product_price AS amount
  FROM orders o JOIN products p USING (product_code)
),
timed AS (
  SELECT date_uuid, year, month, day, "timestamp", time_period,
         {instant("year", "month", "day", '"timestamp"')} AS sale_time,
         {sale_day("year", "month", "day")} AS sale_date,
         {whole("year")} AS y, {whole("month")} AS m
  FROM dates
)"""

CTES = ",".join(
    [CLEAN_USERS_SQL, CLEAN_CARDS_SQL, CLEAN_STORES_SQL, CLEAN_PRODUCTS_SQL, CLEAN_ORDERS_SQL, CLEAN_DATES_SQL, HELPER_VIEWS_SQL]
)

# ---------------------------------------------------------------- reports

_TOTALS = "CAST(sum(amount) AS DECIMAL(38,2)) AS total_sales"
_UNITS = "CAST(sum(product_quantity) AS BIGINT) AS units"
_COUNT = "CAST(count(*) AS BIGINT) AS order_count"


def _by(key: str, units: bool = False) -> str:
    return f"{_TOTALS}, {_UNITS + ', ' if units else ''}{_COUNT}"


REPORT_SQL = {
    "stores_by_country": "SELECT country_code, CAST(count(*) AS BIGINT) AS store_count FROM stores GROUP BY 1",
    "stores_by_locality": "SELECT locality, CAST(count(*) AS BIGINT) AS store_count FROM stores GROUP BY 1",
    "staff_by_country": "SELECT CAST(sum(staff_numbers) AS BIGINT) AS total_staff, country_code FROM stores GROUP BY 2",
    "store_openings_by_year": "SELECT CAST(year(opening_date) AS INTEGER) AS opening_year, CAST(count(*) AS BIGINT) AS store_count FROM stores GROUP BY 1",
    "users_by_country": "SELECT country_code, CAST(count(*) AS BIGINT) AS user_count FROM users GROUP BY 1",
    "product_availability_summary": """
        SELECT category, CASE WHEN removed = 'Still_available' THEN true WHEN removed = 'Removed' THEN false END AS still_available,
               CAST(count(*) AS BIGINT) AS product_count FROM products GROUP BY 1, 2""",
    "sales_by_month": """
        SELECT CAST(round_even(CAST(sum(amount) AS DOUBLE), 0) AS BIGINT) AS total_sales, d.month
        FROM sales s JOIN dates d USING (date_uuid) GROUP BY d.month""",
    "sales_by_year_month": """
        SELECT CAST(round_even(CAST(sum(amount) AS DOUBLE), 0) AS BIGINT) AS total_sales, d.year, d.month
        FROM sales s JOIN dates d USING (date_uuid) GROUP BY d.year, d.month""",
    "best_month_per_year": """
        WITH ym AS (
          SELECT CAST(round_even(CAST(sum(amount) AS DOUBLE), 0) AS BIGINT) AS t, d.year, d.month
          FROM sales s JOIN dates d USING (date_uuid) GROUP BY d.year, d.month)
        SELECT t AS max_total_sales_month, year, month FROM ym
        WHERE t = (SELECT max(t) FROM ym y2 WHERE y2.year IS NOT DISTINCT FROM ym.year)""",
    "orders_by_channel": """
        SELECT CAST(count(*) AS BIGINT) AS order_count,
               CASE WHEN o.store_code LIKE 'WEB%' THEN 'Online' ELSE 'Offline' END AS location
        FROM orders o JOIN stores s USING (store_code) GROUP BY 2""",
    "volume_by_channel": """
        SELECT CASE WHEN store_code IS NULL THEN NULL WHEN store_code LIKE 'WEB%' THEN 'Web' ELSE 'Offline' END AS location,
               CAST(sum(product_quantity) AS BIGINT) AS product_quantity_count, CAST(count(*) AS BIGINT) AS number_of_sales
        FROM orders GROUP BY 1""",
    "sales_share_by_store_type": """
        WITH t AS (SELECT st.store_type, sum(amount) AS s FROM sales JOIN stores st USING (store_code) GROUP BY 1)
        SELECT store_type, CAST(round_even(CAST(s AS DOUBLE), 0) AS BIGINT) AS total_sales,
               CAST(round(CAST(100 * s AS DECIMAL(38,10)) / NULLIF((SELECT sum(s) FROM t), 0), 2) AS DECIMAL(10,2)) AS percentage
        FROM t""",
    "country_sales_by_store_type": """
        SELECT CAST(round(sum(amount), 0) AS BIGINT) AS total_sales, st.store_type, st.country_code
        FROM sales JOIN stores st USING (store_code) WHERE st.country_code = 'DE' GROUP BY 2, 3""",
    "country_orders_by_store_type": """
        SELECT CAST(count(*) AS BIGINT) AS total_sales, st.store_type, st.country_code
        FROM orders o JOIN products p USING (product_code) JOIN stores st USING (store_code)
        WHERE st.country_code = 'DE' GROUP BY 2, 3""",
    "country_sales_by_year": f"""
        SELECT st.country_code, d.year, {_by("x")} FROM sales JOIN stores st USING (store_code)
        JOIN dates d USING (date_uuid) GROUP BY 1, 2""",
    "revenue_by_store": f"""
        SELECT store_code, st.store_type, st.country_code, {_by("x", True)}
        FROM sales JOIN stores st USING (store_code) GROUP BY 1, 2, 3""",
    "store_revenue_rank_in_country": f"""
        WITH r AS (SELECT store_code, st.store_type, st.country_code, {_TOTALS}
                   FROM sales JOIN stores st USING (store_code) GROUP BY 1, 2, 3)
        SELECT country_code, store_code, store_type, total_sales,
               CAST(rank() OVER (PARTITION BY country_code ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS revenue_rank
        FROM r""",
    "store_revenue_per_staff": f"""
        SELECT store_code, st.store_type, st.country_code, st.staff_numbers, {_TOTALS},
               CASE WHEN st.staff_numbers <> 0 THEN CAST(sum(amount) AS DOUBLE) / st.staff_numbers END AS revenue_per_staff
        FROM sales JOIN stores st USING (store_code) GROUP BY 1, 2, 3, 4""",
    "cross_border_sales": """
        SELECT u.country_code AS user_country_code, st.country_code AS store_country_code, CAST(count(*) AS BIGINT) AS order_count
        FROM orders o JOIN users u USING (user_uuid) JOIN stores st USING (store_code) GROUP BY 1, 2""",
    "sales_by_category": f"SELECT category, {_by('x', True)} FROM sales s JOIN products p USING (product_code) GROUP BY 1",
    "sales_by_weight_class": f"""
        SELECT {weight_class("p.weight")} AS weight_class, {_by("x", True)}
        FROM sales s JOIN products p USING (product_code) GROUP BY 1""",
    "revenue_by_user": f"SELECT user_uuid, {_by('x', True)} FROM sales GROUP BY 1",
    "top_products_by_revenue": f"""
        WITH t AS (SELECT product_code, {_TOTALS} FROM sales GROUP BY 1 HAVING sum(amount) IS NOT NULL),
        r AS (SELECT product_code, total_sales, CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank FROM t)
        SELECT * FROM r WHERE sales_rank <= 10""",
    "quantity_histogram": "SELECT product_quantity, CAST(count(*) AS BIGINT) AS order_count FROM orders GROUP BY 1",
    "card_provider_usage": """
        SELECT c.card_provider, CAST(count(*) AS BIGINT) AS order_count, CAST(sum(o.product_quantity) AS BIGINT) AS units
        FROM orders o JOIN cards c USING (card_number) GROUP BY 1""",
    "daily_sales": f"SELECT t.sale_date, {_by('x')} FROM sales JOIN timed t USING (date_uuid) WHERE t.sale_date IS NOT NULL GROUP BY 1",
    "sales_by_weekday": f"""
        SELECT CAST(isodow(t.sale_date) AS INTEGER) AS weekday, {_by("x")}
        FROM sales JOIN timed t USING (date_uuid) WHERE t.sale_date IS NOT NULL GROUP BY 1""",
    "sales_by_time_period": f"SELECT d.time_period, {_by('x')} FROM sales JOIN dates d USING (date_uuid) GROUP BY 1",
    "hourly_sales_profile": f"""
        SELECT TRY_CAST(substr(d."timestamp", 1, 2) AS INTEGER) AS hour, {_by("x", True)}
        FROM sales JOIN dates d USING (date_uuid) WHERE d."timestamp" IS NOT NULL GROUP BY 1""",
    "monthly_active_users": """
        SELECT t.y AS year, t.m AS month, CAST(count(DISTINCT o.user_uuid) AS BIGINT) AS active_users, CAST(count(*) AS BIGINT) AS order_count
        FROM orders o JOIN timed t USING (date_uuid) WHERE t.y IS NOT NULL AND t.m IS NOT NULL GROUP BY 1, 2""",
    "web_share_by_month": """
        SELECT t.y AS year, t.m AS month,
               CAST(sum(CASE WHEN o.store_code LIKE 'WEB%' THEN 1 ELSE 0 END) AS BIGINT) AS web_orders,
               CAST(count(*) AS BIGINT) AS all_orders,
               sum(CASE WHEN o.store_code LIKE 'WEB%' THEN 1 ELSE 0 END) / count(*) AS web_share
        FROM orders o JOIN timed t USING (date_uuid) WHERE t.y IS NOT NULL AND t.m IS NOT NULL GROUP BY 1, 2""",
    "month_over_month_sales": f"""
        WITH mth AS (SELECT t.y AS year, t.m AS month, {_TOTALS} FROM sales JOIN timed t USING (date_uuid)
                     WHERE t.y IS NOT NULL AND t.m IS NOT NULL GROUP BY 1, 2)
        SELECT a.year, a.month, a.total_sales, b.total_sales AS previous_total,
               CASE WHEN b.total_sales <> 0 THEN 100.0 * CAST(a.total_sales - b.total_sales AS DOUBLE) / CAST(b.total_sales AS DOUBLE) END AS change_percent
        FROM mth a LEFT JOIN mth b ON b.year * 12 + b.month + 1 = a.year * 12 + a.month""",
    "running_sales_by_year": f"""
        WITH mth AS (SELECT t.y AS year, t.m AS month, {_TOTALS} FROM sales JOIN timed t USING (date_uuid)
                     WHERE t.y IS NOT NULL AND t.m IS NOT NULL GROUP BY 1, 2)
        SELECT year, month, total_sales,
               CAST(sum(total_sales) OVER (PARTITION BY year ORDER BY month ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS year_to_date
        FROM mth""",
    "user_purchase_span": """
        SELECT o.user_uuid, min(t.sale_time) AS first_sale_time, max(t.sale_time) AS last_sale_time, CAST(count(*) AS BIGINT) AS sale_count
        FROM orders o JOIN timed t USING (date_uuid) WHERE o.user_uuid IS NOT NULL AND t.sale_time IS NOT NULL GROUP BY 1""",
    "avg_purchase_gap_by_user": """
        SELECT o.user_uuid, CAST(count(*) AS BIGINT) AS sale_count,
               CAST(epoch(max(t.sale_time)) - epoch(min(t.sale_time)) AS DOUBLE) / (count(*) - 1) AS avg_gap_seconds
        FROM orders o JOIN timed t USING (date_uuid) WHERE o.user_uuid IS NOT NULL AND t.sale_time IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 2""",
    "monthly_sales_trend_by_store_type": """
        WITH pts AS (
          SELECT st.store_type, t.y, t.m, CAST(sum(amount) AS DOUBLE) AS yv
          FROM sales JOIN stores st USING (store_code) JOIN timed t USING (date_uuid)
          WHERE t.y IS NOT NULL AND t.m IS NOT NULL GROUP BY 1, 2, 3)
        SELECT store_type, CAST(count(*) AS BIGINT) AS months_used,
               regr_slope(yv, CAST(12 * (y - 1992) + m - 1 AS DOUBLE)) AS slope,
               regr_intercept(yv, CAST(12 * (y - 1992) + m - 1 AS DOUBLE)) AS intercept
        FROM pts WHERE yv IS NOT NULL GROUP BY 1""",
    "sale_gaps": """
        WITH s AS (
          SELECT o.date_uuid, o.user_uuid, o.product_code, o.store_code, t.sale_time
          FROM orders o JOIN timed t USING (date_uuid) WHERE t.sale_time IS NOT NULL),
        l AS (SELECT *, lead(sale_time) OVER (ORDER BY sale_time, date_uuid NULLS FIRST, user_uuid NULLS FIRST,
                                               product_code NULLS FIRST, store_code NULLS FIRST) AS next_sale_time FROM s)
        SELECT date_uuid, user_uuid, product_code, store_code, sale_time, next_sale_time,
               CAST(epoch(next_sale_time) - epoch(sale_time) AS BIGINT) AS gap_seconds FROM l""",
    "avg_sale_gap_by_year": """
        WITH s AS (
          SELECT t.sale_time, t.year
          FROM orders o JOIN timed t USING (date_uuid) WHERE t.sale_time IS NOT NULL),
        l AS (SELECT year, epoch(lead(sale_time) OVER (ORDER BY sale_time, year)) - epoch(sale_time) AS gap FROM s)
        SELECT year, avg(gap) AS avg_gap_seconds FROM l WHERE gap IS NOT NULL GROUP BY 1""",
    "avg_sale_gap_by_year_text_order": """
        WITH s AS (
          SELECT t.year, t.month, t.day, t.sale_time
          FROM orders o JOIN timed t USING (date_uuid) WHERE t.sale_time IS NOT NULL),
        l AS (SELECT year, epoch(lead(sale_time) OVER (ORDER BY year, month, day, sale_time))
                     - epoch(sale_time) AS gap FROM s)
        SELECT year, avg(gap) AS avg_gap_seconds FROM l GROUP BY 1""",
    "stream_late_sales": f"""
        WITH r AS (
          SELECT level_0, {full("date_uuid", UUID)} AS date_uuid FROM orders_table),
        s AS (SELECT r.level_0, r.date_uuid, t.sale_time FROM r JOIN timed t USING (date_uuid) WHERE t.sale_time IS NOT NULL),
        h AS (SELECT *, max(sale_time) OVER (ORDER BY level_0 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water_time FROM s)
        SELECT level_0, date_uuid, sale_time, high_water_time,
               CAST(epoch(high_water_time) - epoch(sale_time) AS BIGINT) AS lateness_seconds
        FROM h WHERE epoch(high_water_time) - epoch(sale_time) > 3600""",
    "primary_key_violations": """
        SELECT * FROM (
          SELECT 'dim_users' AS table_name, 'user_uuid' AS column_name, user_uuid AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM users GROUP BY 3
          UNION ALL SELECT 'dim_card_details', 'card_number', card_number, CAST(count(*) AS BIGINT) FROM cards GROUP BY 3
          UNION ALL SELECT 'dim_store_details', 'store_code', store_code, CAST(count(*) AS BIGINT) FROM stores GROUP BY 3
          UNION ALL SELECT 'dim_products', 'product_code', product_code, CAST(count(*) AS BIGINT) FROM products GROUP BY 3
          UNION ALL SELECT 'dim_date_times', 'date_uuid', date_uuid, CAST(count(*) AS BIGINT) FROM dates GROUP BY 3
        ) WHERE key_value IS NULL OR row_count > 1""",
    "orphan_foreign_keys": """
        SELECT 'card_number' AS fk_column, 'dim_card_details' AS parent_table, card_number AS key_value, CAST(count(*) AS BIGINT) AS row_count
          FROM orders WHERE card_number IS NOT NULL AND card_number NOT IN (SELECT card_number FROM cards) GROUP BY 3
        UNION ALL SELECT 'date_uuid', 'dim_date_times', date_uuid, CAST(count(*) AS BIGINT)
          FROM orders WHERE date_uuid IS NOT NULL AND date_uuid NOT IN (SELECT date_uuid FROM dates) GROUP BY 3
        UNION ALL SELECT 'product_code', 'dim_products', product_code, CAST(count(*) AS BIGINT)
          FROM orders WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM products) GROUP BY 3
        UNION ALL SELECT 'store_code', 'dim_store_details', store_code, CAST(count(*) AS BIGINT)
          FROM orders WHERE store_code IS NOT NULL AND store_code NOT IN (SELECT store_code FROM stores) GROUP BY 3
        UNION ALL SELECT 'user_uuid', 'dim_users', user_uuid, CAST(count(*) AS BIGINT)
          FROM orders WHERE user_uuid IS NOT NULL AND user_uuid NOT IN (SELECT user_uuid FROM users) GROUP BY 3""",
    "repeated_email_report": """
        SELECT email_address, CAST(count(*) AS BIGINT) AS row_count, min("index") AS first_index,
               arg_min(user_uuid, "index") AS kept_user_uuid
        FROM users_read GROUP BY 1 HAVING count(*) > 1""",
    "card_length_profile": f"""
        SELECT CAST(length({digits("card_number")}) AS INTEGER) AS digit_count, CAST(count(*) AS BIGINT) AS order_count,
               CASE WHEN card_number IS NOT NULL THEN length({digits("card_number")}) BETWEEN 12 AND 19 END AS in_range
        FROM orders_table GROUP BY 1, 3""",
    "card_length_mismatches": "SELECT card_number, card_provider, CAST(length(card_number) AS INTEGER) AS digit_count FROM cards WHERE NOT ("
    + " OR ".join(
        f"(card_provider = {_q(p)} AND length(card_number) IN ({', '.join(str(n) for n in lengths)}))"
        for p, lengths in rules.CARD_PROVIDER_LENGTHS.items()
    )
    + ")",
    "users_with_row_index": """
        SELECT CAST(row_number() OVER (ORDER BY "index") - 1 AS BIGINT) AS row_index,
               first_name, last_name, date_of_birth, company, email_address, address, country, country_code,
               phone_number, join_date, user_uuid
        FROM users_indexed""",
    "weight_conversion_audit": f"""
        SELECT weight, {weight_kg("weight")} AS weight_kg, CAST(count(*) AS BIGINT) AS product_count
        FROM products_read GROUP BY 1""",
    "sales_fact_wide": f"""
        SELECT o.date_uuid, o.user_uuid, o.card_number, o.store_code, o.product_code, o.product_quantity,
               p.product_price, o.product_quantity * p.product_price AS amount, p.category,
               {weight_class("p.weight")} AS weight_class, st.store_type, st.country_code AS store_country_code,
               c.card_provider, u.country_code AS user_country_code, t.time_period, t.sale_time
        FROM orders o LEFT JOIN products p USING (product_code) LEFT JOIN stores st USING (store_code)
             LEFT JOIN timed t USING (date_uuid) LEFT JOIN cards c USING (card_number) LEFT JOIN users u USING (user_uuid)""",
    "load_users": "SELECT * FROM users",
    "load_card_details": "SELECT * FROM cards",
    "load_store_details": "SELECT * FROM stores",
    "load_products": "SELECT * FROM products",
    "load_orders": "SELECT * FROM orders",
    "load_date_times": "SELECT * FROM dates",
    "capture_store_records": """
        SELECT store_number, """ + ", ".join(
        f"json_extract_string(body, {_q(chr(36) + chr(46) + f)}) AS {f}" for f in ["index"] + _STORE_FIELDS
    ) + """
        FROM (SELECT store_number, arg_max(body, fetched_at) AS body FROM store_responses WHERE status_code = 200 GROUP BY 1)""",
}

_RECORD_LINES = "(SELECT count(*) FROM card_lines WHERE line <> '' AND length(_unquoted) - length(replace(_unquoted, ',', '')) + 1 <= 5)"
_ROWS_IN = {
    "dim_users": "(SELECT count(*) FROM legacy_users)",
    "dim_card_details": _RECORD_LINES,
    "dim_store_details": "(SELECT count(*) FROM store_responses WHERE status_code = 200)",
    "dim_products": "(SELECT count(*) FROM product_catalog)",
    "orders_table": "(SELECT count(*) FROM orders_table)",
    "dim_date_times": "(SELECT count(*) FROM date_details)",
}
_ROWS_OUT = {
    "dim_users": "users", "dim_card_details": "cards", "dim_store_details": "stores",
    "dim_products": "products", "orders_table": "orders", "dim_date_times": "dates",
}
REPORT_SQL["refresh_warehouse"] = "SELECT table_name, rows_in, rows_out, 100.0 * (rows_in - rows_out) / rows_in AS lost_percent FROM (" + " UNION ALL ".join(
    f"SELECT {_q(t)} AS table_name, CAST({_ROWS_IN[t]} AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM {_ROWS_OUT[t]}) AS BIGINT) AS rows_out"
    for t in _ROWS_IN
) + ")"

REPORT_SQL["rejected_rows"] = f"""
    SELECT table_name, reason, CAST(n AS BIGINT) AS row_count FROM (
      SELECT 'dim_users' AS table_name, 'email_repeat' AS reason,
             (SELECT count(*) FROM users_read) - (SELECT count(DISTINCT "index") FROM users_kept) AS n
      UNION ALL SELECT 'dim_users', 'no_user_uuid', (SELECT count(*) FROM users_kept WHERE user_uuid IS NULL)
      UNION ALL SELECT 'dim_card_details', 'bad_line', (SELECT count(*) FROM card_lines) - {_RECORD_LINES}
      UNION ALL SELECT 'dim_card_details', 'unknown_provider',
             (SELECT count(*) FROM card_records WHERE card_provider IS NULL OR card_provider NOT IN {_in(rules.CARD_PROVIDER_LENGTHS)})
      UNION ALL SELECT 'dim_card_details', 'no_card_number',
             (SELECT count(*) FROM card_records WHERE card_provider IN {_in(rules.CARD_PROVIDER_LENGTHS)} AND {card("card_number")} IS NULL)
      UNION ALL SELECT 'dim_card_details', 'duplicate', (SELECT count(*) FROM cards_all) - (SELECT count(*) FROM cards)
      UNION ALL SELECT 'dim_store_details', 'error_response', (SELECT count(*) FROM store_responses WHERE status_code <> 200)
      UNION ALL SELECT 'dim_store_details', 'no_staff_numbers',
             (SELECT count(*) FROM store_records WHERE {num("staff_numbers")} IS NULL)
      UNION ALL SELECT 'dim_store_details', 'no_store_code_or_type',
             (SELECT count(*) FROM store_records WHERE {num("staff_numbers")} IS NOT NULL) - (SELECT count(*) FROM stores_all)
      UNION ALL SELECT 'dim_store_details', 'duplicate', (SELECT count(*) FROM stores_all) - (SELECT count(*) FROM stores)
      UNION ALL SELECT 'dim_products', 'no_product_code', (SELECT count(*) FROM product_catalog) - (SELECT count(*) FROM products_all)
      UNION ALL SELECT 'dim_products', 'duplicate', (SELECT count(*) FROM products_all) - (SELECT count(*) FROM products)
      UNION ALL SELECT 'orders_table', 'duplicate', (SELECT count(*) FROM orders_all) - (SELECT count(*) FROM orders)
      UNION ALL SELECT 'dim_date_times', 'no_date_uuid', (SELECT count(*) FROM date_details) - (SELECT count(*) FROM dates_all)
      UNION ALL SELECT 'dim_date_times', 'duplicate', (SELECT count(*) FROM dates_all) - (SELECT count(*) FROM dates)
    ) WHERE n > 0"""

REPORT_SQL["build_star_schema"] = (
    "SELECT 'primary' AS \"check\", table_name, column_name, key_value, row_count FROM ("
    + REPORT_SQL["primary_key_violations"]
    + ") UNION ALL SELECT 'foreign', 'orders_table', fk_column, key_value, row_count FROM ("
    + REPORT_SQL["orphan_foreign_keys"]
    + ")"
)

REPORT_SQL["products_bought_together"] = """
    WITH bought AS (SELECT DISTINCT user_uuid, product_code FROM orders WHERE user_uuid IS NOT NULL AND product_code IS NOT NULL),
    buyers AS (SELECT product_code, count(*) AS n FROM bought GROUP BY 1),
    everyone AS (SELECT count(DISTINCT user_uuid) AS n FROM bought),
    pairs AS (
      SELECT a.product_code AS product_a, b.product_code AS product_b, CAST(count(*) AS BIGINT) AS customers_both
      FROM bought a JOIN bought b ON a.user_uuid = b.user_uuid AND a.product_code < b.product_code GROUP BY 1, 2)
    SELECT product_a, product_b, customers_both, CAST(a.n AS BIGINT) AS customers_a, CAST(b.n AS BIGINT) AS customers_b,
           CAST(customers_both AS DOUBLE) * everyone.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
    FROM pairs JOIN buyers a ON a.product_code = product_a JOIN buyers b ON b.product_code = product_b, everyone
    WHERE customers_both * 100 >= everyone.n"""

REPORT_SQL["sales_with_store_history"] = """
    WITH records AS (
      SELECT store_code, valid_from, max(change_id) AS change_id FROM store_history
      WHERE store_code IS NOT NULL AND valid_from IS NOT NULL GROUP BY 1, 2),
    spans AS (
      SELECT store_code, valid_from, change_id, lead(valid_from) OVER (PARTITION BY store_code ORDER BY valid_from) AS valid_to
      FROM records)
    SELECT o.date_uuid, o.user_uuid, o.product_code, o.store_code, t.sale_time, s.change_id, h.store_type, h.staff_numbers
    FROM orders o JOIN timed t ON o.date_uuid = t.date_uuid AND t.sale_time IS NOT NULL
         LEFT JOIN spans s ON o.store_code = s.store_code AND t.sale_time >= s.valid_from
              AND (s.valid_to IS NULL OR t.sale_time < s.valid_to)
         LEFT JOIN store_history h ON h.change_id = s.change_id"""

REPORT_SQL["unusual_sales_days"] = """
    WITH daily AS (
      SELECT store_code, sale_date, CAST(count(*) AS BIGINT) AS n FROM orders JOIN timed USING (date_uuid)
      WHERE store_code IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2),
    days AS (
      SELECT store_code, CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date
      FROM daily GROUP BY 1),
    filled AS (SELECT store_code, sale_date, coalesce(n, 0) AS n FROM days LEFT JOIN daily USING (store_code, sale_date)),
    around AS (
      SELECT *, list(n) OVER (PARTITION BY store_code, dayofweek(sale_date) ORDER BY sale_date
                              ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING EXCLUDE CURRENT ROW) AS others
      FROM filled),
    expected AS (SELECT *, list_median(others) AS middle FROM around),
    judged AS (
      SELECT store_code, sale_date, CAST(n AS BIGINT) AS order_count, middle AS expected_count,
             coalesce(abs(n - middle) > 3 * greatest(1, 1.4826 * list_median([abs(x - middle) FOR x IN others])), false) AS is_unusual
      FROM expected)
    SELECT * FROM judged WHERE order_count > 0 OR is_unusual"""

REPORT_SQL["net_sales_after_returns"] = f"""
    WITH goods AS (
      SELECT DISTINCT {full("date_uuid", UUID)} AS date_uuid, {full("product_code", rules.ORDER_PRODUCT_CODE_PATTERN)} AS product_code,
             TRY_CAST(trunc({num("returned_quantity")}) AS BIGINT) AS n, returned_at, reason
      FROM order_returns),
    back AS (SELECT date_uuid, product_code, sum(n) AS n FROM goods WHERE n >= 1 GROUP BY 1, 2),
    sold AS (SELECT date_uuid, product_code, sum(coalesce(product_quantity, 0)) AS n FROM orders GROUP BY 1, 2),
    units AS (
      SELECT sold.product_code, CAST(sum(sold.n) AS BIGINT) AS units_sold,
             CAST(sum(greatest(least(coalesce(back.n, 0), sold.n), 0)) AS BIGINT) AS units_returned
      FROM sold LEFT JOIN back USING (date_uuid, product_code) GROUP BY 1)
    SELECT product_code, product_price, units_sold, units_returned,
           CAST(units_sold * product_price AS DECIMAL(38,2)) AS gross_sales,
           CAST((units_sold - units_returned) * product_price AS DECIMAL(38,2)) AS net_sales
    FROM (SELECT DISTINCT product_code, product_price FROM products) JOIN units USING (product_code)"""

REPORT_SQL["cards_used_far_apart"] = """
    WITH places AS (
      SELECT store_code, min(latitude) AS lat, min(longitude) AS lon FROM stores
      WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY 1 HAVING count(DISTINCT (latitude, longitude)) = 1),
    payments AS (
      SELECT DISTINCT card_number, sale_time, store_code, lat, lon
      FROM orders JOIN places USING (store_code) JOIN timed USING (date_uuid)
      WHERE card_number IS NOT NULL AND sale_time IS NOT NULL),
    pairs AS (
      SELECT a.card_number, a.sale_time AS first_time, a.store_code AS first_store_code, b.sale_time AS second_time,
             b.store_code AS second_store_code,
             2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_km
      FROM payments a JOIN payments b ON a.card_number = b.card_number
           AND (a.sale_time < b.sale_time OR a.sale_time = b.sale_time AND a.store_code < b.store_code))
    SELECT * FROM pairs WHERE distance_km > 900 * date_diff('second', first_time, second_time) / 3600"""

# Jobs whose results equal another statement's.
REPORT_SQL["stream_clean_orders"] = REPORT_SQL["load_orders"]
REPORT_SQL["stream_channel_volume"] = REPORT_SQL["volume_by_channel"]
REPORT_SQL["stream_daily_sales_upsert"] = REPORT_SQL["daily_sales"]
REPORT_SQL["stream_revenue_by_hour"] = f"""
    SELECT date_trunc('hour', t.sale_time) AS hour_start, {_TOTALS}, {_COUNT}
    FROM sales JOIN timed t USING (date_uuid) WHERE t.sale_time IS NOT NULL GROUP BY 1"""


def oracle_statements() -> dict[str, str]:
    """One complete DuckDB statement per job with a fixed answer."""
    out = {}
    for name, body in REPORT_SQL.items():
        text = body.strip()
        if text.upper().startswith("WITH "):
            out[name] = f"WITH {CTES},\n{text[5:]}"
        else:
            out[name] = f"WITH {CTES}\n{text}"
    return out
