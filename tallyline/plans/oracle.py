"""SQL statements of the expected results, for the queries whose result plain SQL can state.

Each statement runs over the stored tables registered as views under their own names
(``ledger_entries``, ``ledger_accounts``, ``tag_rules``, ``download_files``,
``download_lines``) and returns the same rows as the Spark job of the same name, in any order.
The test suite compares every job with its statement.
"""

REPORT_TOP_TOTALS = """
SELECT CAST(EXTRACT(YEAR FROM t.transaction_date) AS INTEGER) AS year,
       COALESCE(t.merchant_tag, t.description) AS transaction_description,
       COUNT(*) AS count_transactions,
       CAST(SUM(t.amount) AS DECIMAL(22,2)) AS total_transactions,
       CAST(ABS(SUM(t.amount)) AS DECIMAL(22,2)) AS absolute_total_transactions
FROM ledger_entries t
JOIN ledger_accounts a ON a.account_id = t.account_id
GROUP BY 1, 2
HAVING COUNT(*) > 1
"""

REPORT_BY_ACCOUNT = """
SELECT CAST(EXTRACT(YEAR FROM t.transaction_date) AS INTEGER) AS year,
       a.institution, a.account_name,
       COALESCE(t.merchant_tag, t.description) AS transaction_description,
       COUNT(*) AS count_transactions,
       CAST(SUM(t.amount) AS DECIMAL(22,2)) AS total_transactions
FROM ledger_entries t
JOIN ledger_accounts a ON a.account_id = t.account_id
GROUP BY 1, 2, 3, 4
"""

REPORT_TOP_COUNTS = """
SELECT CAST(EXTRACT(YEAR FROM t.transaction_date) AS INTEGER) AS year,
       COALESCE(t.merchant_tag, t.description) AS transaction_description,
       COUNT(*) AS count_transactions,
       CAST(SUM(t.amount) AS DECIMAL(22,2)) AS total_transactions
FROM ledger_entries t
JOIN ledger_accounts a ON a.account_id = t.account_id
GROUP BY 1, 2
"""

LABEL_TRANSACTIONS = """
SELECT transaction_id,
       CAST(EXTRACT(YEAR FROM transaction_date) AS INTEGER) AS year,
       COALESCE(merchant_tag, description) AS transaction_description
FROM ledger_entries
"""

JOIN_ACCOUNTS = """
SELECT t.transaction_id, t.account_id, t.transaction_date, t.amount, t.description,
       t.merchant_tag, a.institution, a.account_name, a.account_type
FROM ledger_entries t
JOIN ledger_accounts a ON a.account_id = t.account_id
"""

# First matching rule by priority. DuckDB's LIKE has no escape character by default, and
# upper() maps every letter, as the tagging job does.
_MATCHES = """
SELECT e.transaction_id, r.priority, r.tag
FROM ledger_entries e
JOIN tag_rules r
  ON upper(e.description) LIKE r.pattern
 AND (r.sign = 'any' OR (r.sign = 'neg' AND e.amount < 0) OR (r.sign = 'pos' AND e.amount > 0))
"""

TAG_MERCHANTS = f"""
WITH m AS ({_MATCHES}),
first AS (SELECT transaction_id, arg_min(tag, priority) AS merchant_tag FROM m GROUP BY 1)
SELECT e.transaction_id, f.merchant_tag
FROM ledger_entries e LEFT JOIN first f USING (transaction_id)
"""

RULE_HIT_COUNTS = f"""
WITH m AS ({_MATCHES}),
w AS (SELECT transaction_id, min(priority) AS priority FROM m GROUP BY 1),
matched AS (SELECT priority, count(*) AS n FROM m GROUP BY 1),
won AS (SELECT priority, count(*) AS n FROM w GROUP BY 1)
SELECT r.priority, r.tag, r.pattern, r.sign,
       COALESCE(matched.n, 0) AS matched, COALESCE(won.n, 0) AS won
FROM tag_rules r
LEFT JOIN matched USING (priority)
LEFT JOIN won USING (priority)
"""

TAG_CHANGES_AFTER_RETAG = f"""
WITH t AS ({TAG_MERCHANTS})
SELECT e.transaction_id, e.merchant_tag AS old_tag, t.merchant_tag AS new_tag
FROM ledger_entries e JOIN t USING (transaction_id)
WHERE e.merchant_tag IS DISTINCT FROM t.merchant_tag
"""

UNTAGGED_DESCRIPTIONS = f"""
WITH t AS ({TAG_MERCHANTS})
SELECT e.description, COUNT(*) AS count_transactions,
       CAST(SUM(e.amount) AS DECIMAL(22,2)) AS total_amount,
       MIN(e.transaction_date) AS first_date, MAX(e.transaction_date) AS last_date
FROM ledger_entries e JOIN t USING (transaction_id)
WHERE t.merchant_tag IS NULL
GROUP BY e.description
"""

DUPLICATE_LEDGER_ROWS = """
SELECT account_id, transaction_date, amount, COALESCE(description, '') AS description,
       COUNT(*) AS n, MIN(transaction_id) AS min_transaction_id, MAX(transaction_id) AS max_transaction_id
FROM ledger_entries
GROUP BY account_id, transaction_date, amount, COALESCE(description, '')
HAVING COUNT(*) > 1
"""

CHECK_ACCOUNT_REFERENCES = """
SELECT t.transaction_id, t.account_id
FROM ledger_entries t
WHERE NOT EXISTS (SELECT 1 FROM ledger_accounts a WHERE a.account_id = t.account_id)
"""

LEDGER_INTEGRITY_AUDIT = """
SELECT 'duplicate_account_id' AS check_name,
       COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM ledger_accounts WHERE account_id IS NOT NULL
                 GROUP BY account_id HAVING COUNT(*) > 1)), 0) AS violations
UNION ALL
SELECT 'duplicate_transaction_id',
       COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM ledger_entries WHERE transaction_id IS NOT NULL
                 GROUP BY transaction_id HAVING COUNT(*) > 1)), 0)
UNION ALL
SELECT 'null_required',
       (SELECT COUNT(*) FILTER (WHERE account_id IS NULL) + COUNT(*) FILTER (WHERE institution IS NULL)
             + COUNT(*) FILTER (WHERE account_name IS NULL) + COUNT(*) FILTER (WHERE account_type IS NULL)
             + COUNT(*) FILTER (WHERE source_file IS NULL) FROM ledger_accounts)
     + (SELECT COUNT(*) FILTER (WHERE transaction_id IS NULL) + COUNT(*) FILTER (WHERE account_id IS NULL)
             + COUNT(*) FILTER (WHERE transaction_date IS NULL) + COUNT(*) FILTER (WHERE amount IS NULL)
             + COUNT(*) FILTER (WHERE transaction_type IS NULL) FROM ledger_entries)
UNION ALL
SELECT 'orphan_transaction',
       (SELECT COUNT(*) FROM ledger_entries t
        WHERE NOT EXISTS (SELECT 1 FROM ledger_accounts a WHERE a.account_id = t.account_id))
"""

MISSING_DOWNLOAD_FILES = """
SELECT f.source_file, f.load_id, f.account_id, f.institution, f.account_name
FROM download_files f
WHERE NOT EXISTS (SELECT 1 FROM download_lines l WHERE l.source_file = f.source_file)
"""

BUILD_BATCH_ACCOUNTS = """
SELECT f.load_id, f.source_file, f.account_id, f.institution, f.account_name, f.account_type
FROM download_files f
WHERE EXISTS (SELECT 1 FROM download_lines l WHERE l.source_file = f.source_file)
"""

CHECK_UNIQUE_KEYS = """
SELECT 'ledger_accounts.account_id' AS check_name, CAST(account_id AS VARCHAR) AS key_value, COUNT(*) AS n
FROM ledger_accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'ledger_entries.transaction_id', CAST(transaction_id AS VARCHAR), COUNT(*)
FROM ledger_entries WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'download_files.source_file', source_file, COUNT(*)
FROM download_files WHERE source_file IS NOT NULL GROUP BY source_file HAVING COUNT(*) > 1
UNION ALL
SELECT 'run_account', CAST(load_id AS VARCHAR) || '/' || CAST(account_id AS VARCHAR), COUNT(*)
FROM download_files f
WHERE load_id IS NOT NULL AND account_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM download_lines l WHERE l.source_file = f.source_file)
GROUP BY load_id, account_id HAVING COUNT(*) > 1
"""

CHECK_NOT_NULL = """
SELECT 'ledger_accounts' AS table_name, CAST(account_id AS VARCHAR) AS row_key, c AS column_name
FROM (
  SELECT account_id, UNNEST([
    CASE WHEN account_id IS NULL THEN 'account_id' END,
    CASE WHEN institution IS NULL THEN 'institution' END,
    CASE WHEN account_name IS NULL THEN 'account_name' END,
    CASE WHEN account_type IS NULL THEN 'account_type' END,
    CASE WHEN source_file IS NULL THEN 'source_file' END]) AS c
  FROM ledger_accounts) WHERE c IS NOT NULL
UNION ALL
SELECT 'ledger_entries', CAST(transaction_id AS VARCHAR), c
FROM (
  SELECT transaction_id, UNNEST([
    CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
    CASE WHEN account_id IS NULL THEN 'account_id' END,
    CASE WHEN transaction_date IS NULL THEN 'transaction_date' END,
    CASE WHEN amount IS NULL THEN 'amount' END,
    CASE WHEN transaction_type IS NULL THEN 'transaction_type' END]) AS c
  FROM ledger_entries) WHERE c IS NOT NULL
UNION ALL
SELECT 'download_files', source_file, c
FROM (
  SELECT source_file, UNNEST([
    CASE WHEN source_file IS NULL THEN 'source_file' END,
    CASE WHEN load_id IS NULL THEN 'load_id' END,
    CASE WHEN loaded_at IS NULL THEN 'loaded_at' END,
    CASE WHEN account_id IS NULL THEN 'account_id' END,
    CASE WHEN institution IS NULL THEN 'institution' END,
    CASE WHEN account_name IS NULL THEN 'account_name' END,
    CASE WHEN account_type IS NULL THEN 'account_type' END,
    CASE WHEN skip_before_header IS NULL THEN 'skip_before_header' END]) AS c
  FROM download_files) WHERE c IS NOT NULL
"""

_PAYEE = "trim(regexp_replace(upper(description), '[0-9]', '', 'g'), ' ')"

FIND_DOUBLE_CHARGES = f"""
WITH charges AS (
  SELECT transaction_id AS id, account_id, transaction_date AS day, amount, {_PAYEE} AS payee
  FROM ledger_entries WHERE amount < 0)
SELECT b.id AS transaction_id, b.account_id, b.day AS transaction_date, b.amount,
       FIRST(a.id ORDER BY a.day DESC, a.id) AS earlier_transaction_id,
       MIN(b.day - a.day) AS days_apart,
       COUNT(*) AS n_earlier
FROM charges b JOIN charges a
  ON a.account_id = b.account_id AND a.amount = b.amount AND a.payee = b.payee AND a.payee <> ''
 AND a.day >= b.day - 5 AND (a.day < b.day OR a.day = b.day AND a.id < b.id)
GROUP BY ALL
"""

FIND_UNUSUAL_CHARGES = """
WITH charges AS (
  SELECT transaction_id, account_id, transaction_date, COALESCE(merchant_tag, description) AS label, amount
  FROM ledger_entries WHERE amount < 0)
SELECT b.transaction_id, b.account_id, b.transaction_date, b.label, b.amount,
       QUANTILE_DISC(-a.amount, 0.5) AS typical_amount, COUNT(*) AS n_earlier
FROM charges b JOIN charges a
  ON a.account_id = b.account_id AND a.label = b.label
 AND a.transaction_date BETWEEN b.transaction_date - 90 AND b.transaction_date - 1
GROUP BY ALL
HAVING COUNT(*) >= 5 AND -b.amount > 3 * QUANTILE_DISC(-a.amount, 0.5)
"""

FIND_RECURRING_PAYMENTS = f"""
WITH days AS (
  SELECT account_id, {_PAYEE} AS payee, IF(amount > 0, 'in', 'out') AS direction, transaction_date AS day,
         SUM(amount) AS total
  FROM ledger_entries WHERE amount <> 0 AND {_PAYEE} <> '' GROUP BY ALL),
steps AS (
  SELECT *, LAG(day) OVER w AS start,
         CASE WHEN day - LAG(day) OVER w BETWEEN 6 AND 8 THEN 'week'
              WHEN day - LAG(day) OVER w BETWEEN 13 AND 15 THEN 'two weeks'
              WHEN day - LAG(day) OVER w BETWEEN 25 AND 34 THEN 'month'
              WHEN day - LAG(day) OVER w BETWEEN 358 AND 373 THEN 'year' END AS period
  FROM days WINDOW w AS (PARTITION BY account_id, payee, direction ORDER BY day)),
runs AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id, payee, direction ORDER BY day)
          - ROW_NUMBER() OVER (PARTITION BY account_id, payee, direction, period ORDER BY day) AS run
  FROM steps),
series AS (
  SELECT account_id, payee, direction, period, MIN(start) AS first_date, MAX(day) AS last_date
  FROM runs WHERE period IS NOT NULL GROUP BY account_id, payee, direction, period, run HAVING COUNT(*) >= 2)
SELECT s.account_id, s.payee, s.direction, s.period, s.first_date, s.last_date, COUNT(*) AS n_payments,
       CAST(SUM(d.total) AS DECIMAL(22,2)) AS total,
       s.last_date + CASE s.period WHEN 'week' THEN 8 WHEN 'two weeks' THEN 15 WHEN 'month' THEN 34 ELSE 373 END AS due_by
FROM series s JOIN days d
  ON d.account_id = s.account_id AND d.payee = s.payee AND d.direction = s.direction
 AND d.day BETWEEN s.first_date AND s.last_date
GROUP BY ALL
"""

ORACLE_SQL = {
    "find_double_charges": FIND_DOUBLE_CHARGES,
    "find_unusual_charges": FIND_UNUSUAL_CHARGES,
    "find_recurring_payments": FIND_RECURRING_PAYMENTS,
    "check_unique_keys": CHECK_UNIQUE_KEYS,
    "check_not_null": CHECK_NOT_NULL,
    "report_top_totals": REPORT_TOP_TOTALS,
    "report_by_account": REPORT_BY_ACCOUNT,
    "report_top_counts": REPORT_TOP_COUNTS,
    "label_transactions": LABEL_TRANSACTIONS,
    "join_accounts": JOIN_ACCOUNTS,
    "tag_merchants": TAG_MERCHANTS,
    "rule_hit_counts": RULE_HIT_COUNTS,
    "tag_changes_after_retag": TAG_CHANGES_AFTER_RETAG,
    "untagged_descriptions": UNTAGGED_DESCRIPTIONS,
    "duplicate_ledger_rows": DUPLICATE_LEDGER_ROWS,
    "check_account_references": CHECK_ACCOUNT_REFERENCES,
    "ledger_integrity_audit": LEDGER_INTEGRITY_AUDIT,
    "missing_download_files": MISSING_DOWNLOAD_FILES,
    "build_batch_accounts": BUILD_BATCH_ACCOUNTS,
}
