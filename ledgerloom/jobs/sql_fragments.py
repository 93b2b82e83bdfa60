"""SQL expressions (DuckDB dialect) stating the parsing rules, used by the SQL
statements that describe what several jobs return."""

from __future__ import annotations


def ts(c: str) -> str:
    """``M/d/yyyy H:mm``, else an ISO-8601 date-time in UTC, else NULL."""
    return (
        f"coalesce(CASE WHEN regexp_matches({c}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}$') "
        f"THEN try_strptime({c}, '%m/%d/%Y %H:%M') END, "
        f"CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}[T ]\\d{{1,2}}:\\d{{2}}') "
        f"THEN try_cast({c} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)"
    )


def date(c: str) -> str:
    """``M/d/yyyy``, else ``YYYY-MM-DD``, else NULL."""
    return (
        f"coalesce(CASE WHEN regexp_matches({c}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') "
        f"THEN try_strptime({c}, '%m/%d/%Y')::DATE END, "
        f"CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime({c}, '%Y-%m-%d')::DATE END)"
    )


def boolean(c: str) -> str:
    w = f"lower(trim({c}))"
    return (f"CASE WHEN {w} IN ('true','t','yes','y','1') THEN true "
            f"WHEN {w} IN ('false','f','no','n','0') THEN false END")


def integer(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^\\s*[+-]?\\d+\\s*$') THEN try_cast({c} AS INTEGER) END"


def dec(c: str, p: int, s: int) -> str:
    return f"try_cast({c} AS DECIMAL({p},{s}))"


def email(c: str) -> str:
    return f"lower(trim({c}, ' '))"


def typed_transactions(src: str = "raw_transactions") -> str:
    """Typed transaction rows (all of them), as a subquery body."""
    return f"""SELECT transaction_id, wallet_id, merchant_id, payment_method_id, device_id,
       {ts('transaction_timestamp')} AS transaction_timestamp,
       {dec('amount', 18, 2)} AS amount, {dec('transaction_fee', 18, 4)} AS transaction_fee,
       {dec('cashback', 18, 4)} AS cashback, {integer('loyalty_points')} AS loyalty_points,
       status, transaction_type, location_city, currency, {boolean('fraud_flag')} AS fraud_flag,
       _ingested_at, source_system, batch_id
FROM {src}"""


TX_TIES = ("transaction_id, wallet_id, merchant_id, payment_method_id, device_id, transaction_timestamp, amount, "
           "transaction_fee, cashback, loyalty_points, status, transaction_type, location_city, currency, fraud_flag, "
           "source_system, batch_id")


def ties(cols: str, key: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in cols.split(",") if c.strip() != key)


def stg_transactions(src: str = "raw_transactions") -> str:
    """One row per transaction id, latest ingested (deterministic tie-break on the other columns)."""
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
      ORDER BY _ingested_at DESC NULLS LAST, {ties(TX_TIES, 'transaction_id')}) AS rn
  FROM ({typed_transactions(src)}) WHERE transaction_id IS NOT NULL) WHERE rn = 1"""


def latest(typed_sql: str, key: str, order: str, cols: list[str]) -> str:
    """One row per non-NULL ``key``: first by ``order``, then the other columns ascending."""
    tie = ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}, {tie}) AS rn
  FROM ({typed_sql}) WHERE {key} IS NOT NULL) WHERE rn = 1"""


def typed_customers(src: str = "raw_customers") -> str:
    return f"""SELECT customer_id, first_name, last_name, gender, {date('date_of_birth')} AS date_of_birth,
       {email('email')} AS email, phone, occupation, income_level, risk_level, kyc_status, city, country,
       {date('registration_date')} AS registration_date, {ts('created_at')} AS created_at,
       {ts('updated_at')} AS updated_at, _ingested_at, source_system, batch_id
FROM {src}"""


CUSTOMER_TIES = ["first_name", "last_name", "gender", "date_of_birth", "email", "phone", "occupation", "income_level",
                 "risk_level", "kyc_status", "city", "country", "registration_date", "created_at", "source_system",
                 "batch_id"]


def stg_customers(src: str = "raw_customers") -> str:
    return latest(typed_customers(src), "customer_id", "updated_at DESC NULLS LAST, _ingested_at DESC NULLS LAST",
                  CUSTOMER_TIES)


def typed_wallets(src: str = "raw_wallets") -> str:
    return f"""SELECT wallet_id, customer_id, wallet_type, wallet_status, currency,
       {dec('current_balance', 18, 2)} AS current_balance, {ts('created_at')} AS created_at,
       {ts('updated_at')} AS updated_at, _ingested_at, source_system, batch_id
FROM {src}"""


WALLET_TIES = ["customer_id", "wallet_type", "wallet_status", "currency", "current_balance", "created_at",
               "source_system", "batch_id"]


def stg_wallets(src: str = "raw_wallets") -> str:
    return latest(typed_wallets(src), "wallet_id", "updated_at DESC NULLS LAST, _ingested_at DESC NULLS LAST",
                  WALLET_TIES)


def typed_merchants(src: str = "raw_merchants") -> str:
    return f"""SELECT merchant_id, merchant_name, merchant_category, city, country,
       {dec('merchant_rating', 3, 2)} AS merchant_rating, {date('joined_date')} AS joined_date,
       _ingested_at, source_system, batch_id
FROM {src}"""


MERCHANT_TIES = ["merchant_name", "merchant_category", "city", "country", "merchant_rating", "joined_date",
                 "source_system", "batch_id"]


def stg_merchants(src: str = "raw_merchants") -> str:
    return latest(typed_merchants(src), "merchant_id", "_ingested_at DESC NULLS LAST", MERCHANT_TIES)


def stg_simple(src: str, key: str, cols: list[str]) -> str:
    typed = f"SELECT {key}, {', '.join(cols)}, _ingested_at, source_system, batch_id FROM {src}"
    return latest(typed, key, "_ingested_at DESC NULLS LAST", [*cols, "source_system", "batch_id"])


def scd_id(key: str, valid_from: str) -> str:
    return f"md5(coalesce({key}, '') || '||' || strftime({valid_from}, '%Y-%m-%d %H:%M:%S.%f'))"


def runs(raw: str) -> str:
    return f"SELECT CAST(_ingested_at AS DATE) AS d, max(_ingested_at) AS r FROM {raw} GROUP BY 1"


def source_per_run(typed_sql: str, raw: str, key: str, order: str, tie_cols: list[str]) -> str:
    """The silver source as of every run: rows ingested on or before the run's day, one per key."""
    tie = ", ".join(f"t.{c} ASC NULLS FIRST" for c in tie_cols)
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT runs.d, runs.r, t.*, row_number() OVER (PARTITION BY runs.d, t.{key} ORDER BY {order}, {tie}) AS rn
  FROM ({runs(raw)}) runs JOIN ({typed_sql}) t ON CAST(t._ingested_at AS DATE) <= runs.d
  WHERE t.{key} IS NOT NULL) WHERE rn = 1"""


def timestamp_snapshot(typed_sql: str, raw: str, key: str, attrs: list[str], tie_cols: list[str]) -> str:
    """Versions opened whenever a run's source update time passes every earlier run's."""
    src = source_per_run(typed_sql, raw, key, "t.updated_at DESC NULLS LAST, t._ingested_at DESC NULLS LAST",
                         tie_cols)
    cols = ", ".join(attrs)
    return f"""WITH src AS ({src}),
opened AS (
  SELECT *, max(updated_at) OVER (PARTITION BY {key} ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS prev
  FROM src WHERE updated_at IS NOT NULL)
SELECT {key}, {cols}, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY {key} ORDER BY updated_at) AS valid_to,
       {scd_id(key, 'updated_at')} AS scd_id
FROM opened WHERE prev IS NULL OR updated_at > prev"""


CUSTOMER_ATTRS = ["first_name", "last_name", "gender", "date_of_birth", "email", "phone", "occupation", "income_level",
                  "risk_level", "kyc_status", "city", "country", "registration_date", "created_at", "updated_at"]
WALLET_ATTRS = ["customer_id", "wallet_type", "wallet_status", "currency", "current_balance", "created_at",
                "updated_at"]
MERCHANT_TRACKED = ["merchant_name", "merchant_category", "city", "country", "merchant_rating"]


def snapshot_customers() -> str:
    return timestamp_snapshot(typed_customers(), "raw_customers", "customer_id", CUSTOMER_ATTRS, CUSTOMER_TIES)


def snapshot_wallets() -> str:
    return timestamp_snapshot(typed_wallets(), "raw_wallets", "wallet_id", WALLET_ATTRS, WALLET_TIES)


def snapshot_merchants(raw: str = "raw_merchants") -> str:
    """Check strategy over cumulative sources: a version whenever tracked values change between runs."""
    src = source_per_run(typed_merchants(raw), raw, "merchant_id", "t._ingested_at DESC NULLS LAST",
                         MERCHANT_TIES)
    changed = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in MERCHANT_TRACKED)
    lags = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in MERCHANT_TRACKED)
    return f"""WITH src AS ({src}),
staged AS (SELECT *, {lags}, row_number() OVER w AS n FROM src WINDOW w AS (PARTITION BY merchant_id ORDER BY d))
SELECT merchant_id, {', '.join(MERCHANT_TRACKED)}, CAST(joined_date AS TIMESTAMP) AS joined_date, r AS valid_from,
       lead(r) OVER (PARTITION BY merchant_id ORDER BY r) AS valid_to, {scd_id('merchant_id', 'r')} AS scd_id
FROM staged WHERE n = 1 OR {changed}"""


def snapshot_merchants_by_file() -> str:
    """Each run's source is that day's file alone; absent merchants close, returning ones reopen."""
    tie = ", ".join(f"{c} ASC NULLS FIRST" for c in MERCHANT_TIES)
    day_src = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, CAST(_ingested_at AS DATE) AS d, row_number() OVER (PARTITION BY CAST(_ingested_at AS DATE), merchant_id
         ORDER BY _ingested_at DESC NULLS LAST, {tie}) AS rn
  FROM ({typed_merchants()}) WHERE merchant_id IS NOT NULL) WHERE rn = 1"""
    changed = " OR ".join(f"g.{c} IS DISTINCT FROM g.prev_{c}" for c in MERCHANT_TRACKED)
    lags = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in MERCHANT_TRACKED)
    return f"""WITH runs AS (SELECT d, r, row_number() OVER (ORDER BY d) AS seq FROM ({runs('raw_merchants')})),
keys AS (SELECT DISTINCT merchant_id FROM raw_merchants WHERE merchant_id IS NOT NULL),
grid AS (
  SELECT k.merchant_id, runs.seq, runs.r, s.merchant_id IS NOT NULL AS present,
         {', '.join('s.' + c for c in MERCHANT_TRACKED)}, s.joined_date
  FROM keys k CROSS JOIN runs LEFT JOIN ({day_src}) s ON s.merchant_id = k.merchant_id AND s.d = runs.d),
g AS (SELECT *, lag(present) OVER w AS prev_present, {lags}
      FROM grid WINDOW w AS (PARTITION BY merchant_id ORDER BY seq)),
marks AS (SELECT *, present AND (coalesce(NOT prev_present, true) OR {changed}) AS starts FROM g)
SELECT s.merchant_id, {', '.join('s.' + c for c in MERCHANT_TRACKED)}, CAST(s.joined_date AS TIMESTAMP) AS joined_date,
       s.r AS valid_from,
       (SELECT min(e.r) FROM marks e WHERE e.merchant_id = s.merchant_id AND e.seq > s.seq
                                       AND (NOT e.present OR e.starts)) AS valid_to,
       {scd_id('s.merchant_id', 's.r')} AS scd_id
FROM marks s WHERE s.starts"""


def backdated(history: str, key: str, extra: str) -> str:
    """First version of each key starts at least(created_at, valid_from); open ends become 9999-12-31."""
    return f"""SELECT {key}, {extra}, scd_id,
       CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY {key}) AND created_at IS NOT NULL
            THEN least(created_at, valid_from) ELSE valid_from END AS valid_from,
       coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to
FROM ({history})"""


def fact(stg_sql: str | None = None, wallets: str | None = None, customers: str | None = None,
         merchants: str | None = None, devices: str | None = None, methods: str | None = None) -> str:
    """The fact by plain range joins: wallet, customer via the wallet's owner, merchant, then type 1 keys."""
    stg_sql = stg_sql or stg_transactions()
    ww = backdated(wallets or snapshot_wallets(), "wallet_id", "customer_id")
    cw = backdated(customers or snapshot_customers(), "customer_id", "1 AS one")
    mh = merchants or snapshot_merchants()
    dv = devices or stg_simple("raw_devices", "device_id", ["device_type", "operating_system"])
    pm = methods or stg_simple("raw_payment_methods", "payment_method_id", ["payment_method", "provider"])
    return f"""SELECT t.transaction_id, w.scd_id AS wallet_sk, c.scd_id AS customer_sk, m.scd_id AS merchant_sk,
       dv.device_id AS device_sk, pm.payment_method_id AS payment_method_sk, t.transaction_timestamp,
       CAST(t.transaction_timestamp AS DATE) AS transaction_date, t.status, t.transaction_type, t.location_city,
       t.currency, t.fraud_flag, t.amount, t.transaction_fee, t.cashback, t.loyalty_points
FROM ({stg_sql}) t
LEFT JOIN ({ww}) w ON w.wallet_id = t.wallet_id AND w.valid_from <= t.transaction_timestamp
                  AND t.transaction_timestamp < w.valid_to
LEFT JOIN ({cw}) c ON c.customer_id = w.customer_id AND c.valid_from <= t.transaction_timestamp
                  AND t.transaction_timestamp < c.valid_to
LEFT JOIN ({mh}) m ON m.merchant_id = t.merchant_id AND m.valid_from <= t.transaction_timestamp
                  AND (m.valid_to IS NULL OR t.transaction_timestamp < m.valid_to)
LEFT JOIN ({dv}) dv ON dv.device_id = t.device_id
LEFT JOIN ({pm}) pm ON pm.payment_method_id = t.payment_method_id"""


def api_rows() -> str:
    """Typed elements of every API page up to its run's stop page (DuckDB JSON functions)."""
    return f"""WITH p AS (
  SELECT run_id, page, page_size, date_from, fetched_at, body,
         json_extract(body, '$.links') AS links, json_extract_string(body, '$.links.next') AS nxt,
         json_extract(body, '$.pagination') AS pag,
         TRY_CAST(json_extract_string(body, '$.pagination.total_pages') AS INTEGER) AS total_pages,
         coalesce(json_array_length(json_extract(body, '$.data')), 0) AS n
  FROM api_pages),
e AS (
  SELECT *, CASE WHEN links IS NOT NULL AND json_type(links) <> 'NULL' THEN nxt IS NULL
                 WHEN pag IS NOT NULL AND json_type(pag) <> 'NULL' THEN page >= total_pages
                 ELSE n < page_size END AS ends
  FROM p),
stop AS (SELECT run_id, min(page) AS s FROM e WHERE ends GROUP BY run_id),
seq AS (SELECT e.* FROM e LEFT JOIN stop USING (run_id) WHERE stop.s IS NULL OR e.page <= stop.s),
items AS (SELECT run_id, date_from, fetched_at, unnest(json_extract(body, '$.data[*]')) AS item FROM seq),
raw AS (
  SELECT run_id, date_from, fetched_at,
         {", ".join(f"json_extract_string(item, '$.{c}') AS {c}" for c in (
             "transaction_id", "wallet_id", "merchant_id", "payment_method_id", "device_id",
             "transaction_timestamp", "amount", "transaction_fee", "cashback", "loyalty_points", "status",
             "transaction_type", "location_city", "currency", "fraud_flag"))}
  FROM items)
SELECT run_id, date_from, fetched_at, transaction_id, wallet_id, merchant_id, payment_method_id, device_id,
       CASE WHEN regexp_matches(transaction_timestamp, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}[T ]\\d{{1,2}}:\\d{{2}}')
            THEN try_cast(transaction_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS transaction_timestamp,
       {dec('amount', 18, 2)} AS amount, {dec('transaction_fee', 18, 4)} AS transaction_fee,
       {dec('cashback', 18, 4)} AS cashback, {integer('loyalty_points')} AS loyalty_points,
       status, transaction_type, location_city, currency, {boolean('fraud_flag')} AS fraud_flag
FROM raw"""
