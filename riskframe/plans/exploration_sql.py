"""Expected-result SQL (DuckDB dialect) for the exploration jobs."""

from riskframe.plans.features_sql import FILL_UNKNOWN, TRAIN_TX, TRAIN_USERS


def _rolling_select(windows: list[int]) -> str:
    parts = []
    for d in windows:
        inside = f"b.ts > a.ts - INTERVAL {d} DAY"
        parts.append(
            f"CASE WHEN a.id_user IS NULL OR a.ts IS NULL THEN NULL ELSE "
            f"count(b.amount) FILTER (WHERE {inside}) END AS cnt_{d}d"
        )
        parts.append(
            f"sum(b.amount) FILTER (WHERE {inside}) / nullif(count(b.amount) FILTER (WHERE {inside}), 0) AS avg_{d}d"
        )
    return ",\n  ".join(parts)


ROLLED = f"""rolled AS (
  SELECT a.tx_seq, any_value(a.id_user) AS id_user, any_value(a.ts) AS ts, any_value(a.amount) AS amount,
  {_rolling_select([1, 7, 30])}
  FROM tx a LEFT JOIN tx b ON a.id_user = b.id_user AND b.ts <= a.ts
    AND b.ts > a.ts - INTERVAL 30 DAY AND (b.ts < a.ts OR b.tx_seq <= a.tx_seq)
  GROUP BY a.tx_seq, a.id_user, a.ts),
prev AS (
  SELECT tx_seq,
    lag(avg_1d) OVER (PARTITION BY id_user ORDER BY ts, tx_seq) AS avg_prev_1d,
    lag(avg_7d) OVER (PARTITION BY id_user ORDER BY ts, tx_seq) AS avg_prev_7d
  FROM rolled WHERE id_user IS NOT NULL AND ts IS NOT NULL)"""

ROLLING_MEAN = f"""WITH {TRAIN_TX}, {ROLLED}
SELECT tx_seq, avg_1d AS avg_1d, avg_7d AS avg_7d, avg_30d AS avg_30d FROM rolled"""

ROLLING_COUNT = f"""WITH {TRAIN_TX}, {ROLLED}
SELECT tx_seq, cnt_1d, cnt_7d, cnt_30d FROM rolled"""

PREVIOUS_ROLLING_MEAN = f"""WITH {TRAIN_TX}, {ROLLED}
SELECT r.tx_seq, p.avg_prev_1d AS avg_prev_1d, p.avg_prev_7d AS avg_prev_7d
FROM rolled r LEFT JOIN prev p USING (tx_seq)"""

ROLLING_AMOUNT_TABLE = f"""WITH {TRAIN_TX}, {ROLLED}
SELECT r.tx_seq, r.id_user, r.ts AS timestamp_tr, r.amount AS amount,
  r.avg_1d AS avg_1d, r.avg_7d AS avg_7d, r.avg_30d AS avg_30d,
  r.cnt_1d, r.cnt_7d, r.cnt_30d,
  p.avg_prev_1d AS avg_prev_1d, p.avg_prev_7d AS avg_prev_7d
FROM rolled r LEFT JOIN prev p USING (tx_seq)"""

SORT_BY_USER_TIME = f"""WITH {TRAIN_TX}
SELECT tx_seq, id_user, ts AS timestamp_tr,
  row_number() OVER (PARTITION BY id_user ORDER BY ts NULLS LAST, tx_seq) AS pos
FROM tx ORDER BY id_user NULLS LAST, ts NULLS LAST, tx_seq"""

PARSE_TIMESTAMP = f"""WITH {TRAIN_TX}
SELECT tx_seq, ts AS timestamp_tr FROM tx"""

QUARANTINE_BAD_TIMES = f"""WITH {TRAIN_TX}
SELECT tx_seq, id_user, time_text AS timestamp_tr FROM tx WHERE time_text IS NOT NULL AND ts IS NULL"""

LOAD_TRANSACTIONS = f"""WITH {TRAIN_TX}
SELECT tx_seq, id_user, ts AS timestamp_tr, amount, status, transaction_type, error_group, currency,
  card_brand, card_type, card_country, card_holder, card_mask_hash, payment_country FROM tx"""

LOAD_USERS = """SELECT id_user,
  CASE WHEN regexp_full_match(timestamp_reg,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
    THEN timezone('UTC', TRY_CAST(CASE
      WHEN length(timestamp_reg) = 10 THEN timestamp_reg || ' 00:00:00+00:00'
      WHEN regexp_matches(timestamp_reg, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN timestamp_reg
      ELSE timestamp_reg || '+00:00' END AS TIMESTAMPTZ)) END AS timestamp_reg,
  email, gender, reg_country, traffic_type, is_fraud, lower(regexp_extract(email, '[^@]*$')) AS domain
FROM train_users"""

ENRICH_TRANSACTIONS = """SELECT t.*, u.timestamp_reg, u.email, u.gender, u.reg_country, u.traffic_type, u.is_fraud
FROM train_transactions t LEFT JOIN train_users u ON t.id_user = u.id_user"""

GEO_MISMATCH_FLAGS = f"""WITH {TRAIN_USERS}
SELECT t.tx_seq,
  coalesce(t.card_country <> u.reg_country, true) AS mismatch_card_reg,
  coalesce(t.payment_country <> u.reg_country, true) AS mismatch_pay_reg,
  coalesce(t.card_country <> t.payment_country, true) AS mismatch_card_pay
FROM train_transactions t LEFT JOIN u USING (id_user)"""

ORPHAN_TRANSACTIONS = """SELECT tx_seq, id_user, CASE WHEN id_user IS NULL THEN 'null_id' ELSE 'unknown_user' END AS reason
FROM train_transactions t
WHERE id_user IS NULL OR NOT EXISTS (SELECT 1 FROM train_users u WHERE u.id_user = t.id_user)"""

_SEGMENTS = """segments AS (
  SELECT coalesce(t.card_country <> u.reg_country, true) AS mismatch_card_reg,
    coalesce(t.payment_country <> u.reg_country, true) AS mismatch_pay_reg,
    coalesce(t.card_country <> t.payment_country, true) AS mismatch_card_pay,
    count(*) AS cnt, avg(u.is_fraud) AS fraud_rate
  FROM train_transactions t LEFT JOIN train_users u ON t.id_user = u.id_user
  GROUP BY 1, 2, 3)"""

GEO_FRAUD_SEGMENTS = f"""WITH {_SEGMENTS}
SELECT mismatch_card_reg, mismatch_pay_reg, mismatch_card_pay, cnt, fraud_rate AS fraud_rate FROM segments"""

TOP_GEO_SEGMENTS = f"""WITH {_SEGMENTS}
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, mismatch_card_reg, mismatch_pay_reg, mismatch_card_pay) AS INTEGER) AS rank,
  mismatch_card_reg, mismatch_pay_reg, mismatch_card_pay, cnt, fraud_rate AS fraud_rate
FROM segments ORDER BY rank LIMIT 10"""

_CROSSTAB = """cells AS (
  SELECT 'gender' AS feature, gender AS category, is_fraud FROM train_users WHERE gender IS NOT NULL
  UNION ALL SELECT 'reg_country', reg_country, is_fraud FROM train_users WHERE reg_country IS NOT NULL
  UNION ALL SELECT 'traffic_type', traffic_type, is_fraud FROM train_users WHERE traffic_type IS NOT NULL),
ct AS (
  SELECT feature, category, count(*) FILTER (WHERE is_fraud = 0) AS n_0, count(*) FILTER (WHERE is_fraud = 1) AS n_1
  FROM cells GROUP BY feature, category)"""

CROSSTAB = f"""WITH {_CROSSTAB}
SELECT feature, category, n_0, n_1 FROM ct"""

CHI_SQUARE = f"""WITH {_CROSSTAB},
labels AS (SELECT DISTINCT feature, is_fraud FROM cells),
cats AS (SELECT feature, category, n_0 + n_1 AS row_total FROM ct),
cols AS (SELECT feature, is_fraud, count(*) AS col_total FROM cells GROUP BY feature, is_fraud),
sizes AS (SELECT feature, count(*) AS n, count(DISTINCT category) AS r, count(DISTINCT is_fraud) AS c
  FROM cells GROUP BY feature),
grid AS (
  SELECT s.feature, s.n, s.r, (s.r - 1) * (s.c - 1) AS dof,
    coalesce(CASE l.is_fraud WHEN 0 THEN ct.n_0 ELSE ct.n_1 END, 0) AS observed,
    cats.row_total * cols.col_total / s.n AS expected
  FROM sizes s JOIN cats ON cats.feature = s.feature JOIN labels l ON l.feature = s.feature
  JOIN cols ON cols.feature = s.feature AND cols.is_fraud = l.is_fraud
  LEFT JOIN ct ON ct.feature = s.feature AND ct.category = cats.category)
SELECT feature, any_value(n) AS n, any_value(r) AS n_categories, any_value(dof) AS dof,
  CASE WHEN any_value(dof) = 0 THEN 0 ELSE sum(pow(CASE WHEN dof = 1 THEN greatest(abs(observed - expected) - 0.5, 0) ELSE abs(observed - expected) END, 2) / expected) END AS chi2
FROM grid GROUP BY feature"""

SEGMENT_CUBE = f"""SELECT gender, reg_country, traffic_type, domain, count(*) AS users,
  count(*) FILTER (WHERE is_fraud = 1) AS fraud_users, count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM ({FILL_UNKNOWN}) JOIN (SELECT DISTINCT id_user, is_fraud FROM train_users) USING (id_user)
GROUP BY CUBE (gender, reg_country, traffic_type, domain)"""

DECLINE_SURGES = f"""WITH {TRAIN_TX},
n AS (SELECT payment_country, ts::DATE AS day, count(*) AS attempts, count(*) FILTER (WHERE status = 'fail') AS failed
  FROM tx WHERE payment_country IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
days AS (SELECT payment_country, unnest(generate_series((SELECT min(day) FROM n), (SELECT max(day) FROM n), INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT DISTINCT payment_country FROM n)),
filled AS (SELECT payment_country, day, coalesce(attempts, 0) AS attempts, coalesce(failed, 0) AS failed
  FROM days LEFT JOIN n USING (payment_country, day)),
b AS (SELECT *, avg(failed) OVER w AS baseline_mean, stddev_pop(failed) OVER w AS baseline_std, count(*) OVER w AS n
  FROM filled WINDOW w AS (PARTITION BY payment_country ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT payment_country, day, attempts, failed, baseline_mean, baseline_std FROM b
WHERE n = 28 AND failed >= 5 AND failed > baseline_mean + 3 * baseline_std"""

FRAUD_PATTERNS = """WITH u AS (SELECT id_user, max(is_fraud) AS fraud, max(reg_country) AS reg_country,
    max(traffic_type) AS traffic_type FROM train_users GROUP BY id_user),
i AS (SELECT DISTINCT u.id_user, fraud, item FROM u JOIN (
    SELECT id_user, 'reg_country=' || reg_country AS item FROM u
    UNION ALL SELECT id_user, 'traffic_type=' || traffic_type FROM u
    UNION ALL SELECT id_user, 'card_country=' || card_country FROM train_transactions
    UNION ALL SELECT id_user, 'card_brand=' || card_brand FROM train_transactions
    UNION ALL SELECT id_user, 'error_group=' || error_group FROM train_transactions) x USING (id_user)
  WHERE item IS NOT NULL),
least AS (SELECT greatest(5, 0.05 * sum(fraud)) AS n, sum(fraud) / count(*) AS rate FROM u),
f AS (SELECT * FROM i WHERE item IN (SELECT item FROM i GROUP BY item HAVING sum(fraud) >= (SELECT n FROM least))),
sets AS (SELECT id_user, fraud, [item] AS items FROM f
  UNION ALL SELECT a.id_user, a.fraud, [a.item, b.item] FROM f a JOIN f b ON a.id_user = b.id_user AND a.item < b.item
  UNION ALL SELECT a.id_user, a.fraud, [a.item, b.item, c.item] FROM f a JOIN f b ON a.id_user = b.id_user AND a.item < b.item
    JOIN f c ON c.id_user = b.id_user AND b.item < c.item)
SELECT items, count(*) AS users, sum(fraud)::BIGINT AS fraud_users,
  sum(fraud) / count(*) AS fraud_rate, sum(fraud) / count(*) / (SELECT rate FROM least) AS lift
FROM sets GROUP BY items HAVING sum(fraud) >= (SELECT n FROM least)"""
