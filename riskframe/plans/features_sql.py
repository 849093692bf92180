"""Expected-result SQL (DuckDB dialect) stating what the feature-family jobs return.

Each constant is a complete query over the input tables registered as views
under their own names. Tests run them in DuckDB and compare with the Spark
jobs. They are written independently of the Spark code: window ``lag`` for
gaps, ``row_number`` for modes, plain joins for the mismatch rates.
"""


def parsed_attempts(table: str) -> str:
    """CTE ``tx``: attempts with ``ts`` parsed strictly and NaN amounts as null."""
    return f"""tx AS (
  SELECT tx_seq, id_user, timestamp_tr AS time_text,
    CASE WHEN regexp_full_match(timestamp_tr,
        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?')
      THEN timezone('UTC', TRY_CAST(CASE
        WHEN length(timestamp_tr) = 10 THEN timestamp_tr || ' 00:00:00+00:00'
        WHEN regexp_matches(timestamp_tr, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN timestamp_tr
        ELSE timestamp_tr || '+00:00' END AS TIMESTAMPTZ)) END AS ts,
    CASE WHEN NOT isnan(amount) THEN amount END AS amount,
    status, transaction_type, error_group, currency, card_brand, card_type,
    card_country, card_holder, card_mask_hash, payment_country
  FROM {table})"""


def parsed_users(table: str, labelled: bool = True) -> str:
    """CTE ``u``: one row per user with the parsed registration time."""
    label = ", max(is_fraud) AS is_fraud" if labelled else ""
    return f"""u AS (
  SELECT id_user,
    max(CASE WHEN regexp_full_match(timestamp_reg,
        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?')
      THEN timezone('UTC', TRY_CAST(CASE
        WHEN length(timestamp_reg) = 10 THEN timestamp_reg || ' 00:00:00+00:00'
        WHEN regexp_matches(timestamp_reg, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN timestamp_reg
        ELSE timestamp_reg || '+00:00' END AS TIMESTAMPTZ)) END) AS ts_reg,
    max(email) AS email, max(gender) AS gender, max(reg_country) AS reg_country,
    max(traffic_type) AS traffic_type{label}
  FROM {table} GROUP BY id_user)"""


TRAIN_TX = parsed_attempts("train_transactions")
TRAIN_USERS = parsed_users("train_users")


def attempt_stats(tx: str = "tx", users: str = "u") -> str:
    """CTE ``stats``: every per-user attempt feature, one row per attempt user."""
    return f"""stats AS (
  SELECT a.*, coalesce(m.matched, 0) AS matched, g.min_gap,
    hm.card_holder AS main_card_holder, cm.card_country AS card_country_mode
  FROM (
    SELECT id_user, count(*) AS tx_count, count(error_group) AS error_any_count,
      sum(CASE WHEN status = 'fail' THEN 1 ELSE 0 END) / count(*) AS fail_status_coefficient,
      sum(CASE WHEN error_group = 'fraud' THEN 1 ELSE 0 END) / count(*) AS fraud_error_rate,
      CAST(sum(CASE WHEN error_group = 'fraud' THEN 1 ELSE 0 END) AS BIGINT) AS fraud_error_count,
      sum(CASE WHEN error_group = 'antifraud' THEN 1 ELSE 0 END) / count(*) AS error_antifraud_rate,
      sum(CASE WHEN error_group = '3ds error' THEN 1 ELSE 0 END) / count(*) AS error_3ds_error_rate,
      sum(CASE WHEN error_group = 'card problem' THEN 1 ELSE 0 END) / count(*) AS error_card_problem_rate,
      sum(CASE WHEN card_country = payment_country THEN 0 ELSE 1 END) / count(*) AS country_CP_missmatch_coef,
      count(DISTINCT card_mask_hash) AS unique_cards_per_user,
      count(DISTINCT error_group) AS unique_error_types,
      count(DISTINCT card_country) AS unique_card_countries,
      count(DISTINCT card_holder) AS unique_card_holders,
      count(DISTINCT card_brand) AS unique_card_brands,
      count(DISTINCT card_type) AS unique_card_types,
      avg(amount) AS amount_mean, coalesce(stddev_samp(amount), 0) AS amount_std,
      max(amount) AS amount_max, min(amount) AS amount_min, median(amount) AS amount_median,
      coalesce(sum(amount), 0) AS amount_sum, max(amount) - min(amount) AS amount_range,
      sum(CASE WHEN transaction_type = 'card_init' THEN 1 ELSE 0 END) / count(*) AS tx_type_card_init_rate,
      min(ts) AS first_ts
    FROM {tx} WHERE id_user IS NOT NULL GROUP BY id_user) a
  LEFT JOIN (
    SELECT t.id_user, count(*) AS matched FROM {tx} t JOIN {users} USING (id_user)
    WHERE t.card_country = {users}.reg_country GROUP BY t.id_user) m USING (id_user)
  LEFT JOIN (
    SELECT id_user, min(epoch_us(ts) - epoch_us(prev)) / 1e6 AS min_gap FROM (
      SELECT id_user, ts, lag(ts) OVER (PARTITION BY id_user ORDER BY ts) AS prev
      FROM {tx} WHERE id_user IS NOT NULL AND ts IS NOT NULL) GROUP BY id_user) g USING (id_user)
  LEFT JOIN (
    SELECT id_user, card_holder FROM (
      SELECT id_user, card_holder, row_number() OVER (
        PARTITION BY id_user ORDER BY count(*) DESC, card_holder) AS rk
      FROM {tx} WHERE id_user IS NOT NULL AND card_holder IS NOT NULL
      GROUP BY id_user, card_holder) WHERE rk = 1) hm USING (id_user)
  LEFT JOIN (
    SELECT id_user, card_country FROM (
      SELECT id_user, card_country, row_number() OVER (
        PARTITION BY id_user ORDER BY count(*) DESC, card_country) AS rk
      FROM {tx} WHERE id_user IS NOT NULL AND card_country IS NOT NULL
      GROUP BY id_user, card_country) WHERE rk = 1) cm USING (id_user))"""


TX_COUNT = f"""WITH {TRAIN_TX}
SELECT id_user, count(*) AS tx_count FROM tx WHERE id_user IS NOT NULL GROUP BY id_user"""

ERROR_COUNTS = f"""WITH {TRAIN_TX}
SELECT id_user, count(error_group) AS error_any_count,
  CAST(count(*) FILTER (WHERE error_group = 'fraud') AS BIGINT) AS fraud_error_count
FROM tx WHERE id_user IS NOT NULL GROUP BY id_user"""

FAIL_RATE = f"""WITH {TRAIN_TX}
SELECT id_user, count(*) FILTER (WHERE status = 'fail') / count(*) AS fail_status_coefficient
FROM tx WHERE id_user IS NOT NULL GROUP BY id_user"""

ERROR_GROUP_RATES = f"""WITH {TRAIN_TX}
SELECT id_user,
  count(*) FILTER (WHERE error_group = 'fraud') / count(*) AS fraud_error_rate,
  count(*) FILTER (WHERE error_group = 'antifraud') / count(*) AS error_antifraud_rate,
  count(*) FILTER (WHERE error_group = '3ds error') / count(*) AS error_3ds_error_rate,
  count(*) FILTER (WHERE error_group = 'card problem') / count(*) AS error_card_problem_rate
FROM tx WHERE id_user IS NOT NULL GROUP BY id_user"""

CARD_INIT_RATE = f"""WITH {TRAIN_TX}
SELECT id_user, count(*) FILTER (WHERE transaction_type = 'card_init') / count(*) AS tx_type_card_init_rate
FROM tx WHERE id_user IS NOT NULL GROUP BY id_user"""

COUNTRY_MISMATCH_RATES = f"""WITH {TRAIN_TX}, {TRAIN_USERS}
SELECT t.id_user,
  avg(CASE WHEN t.card_country = t.payment_country THEN 0 ELSE 1 END) AS country_CP_missmatch_coef,
  avg(CASE WHEN t.card_country = u.reg_country THEN 0 ELSE 1 END) AS country_CReg_missmatch
FROM tx t LEFT JOIN u USING (id_user) WHERE t.id_user IS NOT NULL GROUP BY t.id_user"""

DISTINCT_COUNTS = f"""WITH {TRAIN_TX}
SELECT id_user,
  count(DISTINCT card_mask_hash) AS unique_cards_per_user,
  count(DISTINCT error_group) AS unique_error_types,
  count(DISTINCT card_country) AS unique_card_countries,
  count(DISTINCT card_holder) AS unique_card_holders,
  count(DISTINCT card_brand) AS unique_card_brands,
  count(DISTINCT card_type) AS unique_card_types
FROM tx WHERE id_user IS NOT NULL GROUP BY id_user"""

AMOUNT_STATS = f"""WITH {TRAIN_TX}
SELECT id_user, avg(amount) AS amount_mean, coalesce(stddev_samp(amount), 0) AS amount_std,
  max(amount) AS amount_max, min(amount) AS amount_min,
  median(amount) AS amount_median, coalesce(sum(amount), 0) AS amount_sum,
  max(amount) - min(amount) AS amount_range
FROM tx WHERE id_user IS NOT NULL GROUP BY id_user"""

MAIN_CARD_HOLDER = f"""WITH {TRAIN_TX},
ranked AS (
  SELECT id_user, card_holder, row_number() OVER (
    PARTITION BY id_user ORDER BY count(*) DESC, card_holder) AS rk
  FROM tx WHERE id_user IS NOT NULL AND card_holder IS NOT NULL GROUP BY id_user, card_holder)
SELECT i.id_user, coalesce(r.card_holder, '') AS main_card_holder
FROM (SELECT DISTINCT id_user FROM tx WHERE id_user IS NOT NULL) i
LEFT JOIN ranked r ON r.id_user = i.id_user AND r.rk = 1"""

MAIN_CARD_COUNTRY = f"""WITH {TRAIN_TX},
ranked AS (
  SELECT id_user, card_country, row_number() OVER (
    PARTITION BY id_user ORDER BY count(*) DESC, card_country) AS rk
  FROM tx WHERE id_user IS NOT NULL AND card_country IS NOT NULL GROUP BY id_user, card_country)
SELECT i.id_user, r.card_country AS card_country_mode
FROM (SELECT DISTINCT id_user FROM tx WHERE id_user IS NOT NULL) i
LEFT JOIN ranked r ON r.id_user = i.id_user AND r.rk = 1"""

MIN_TX_GAP = f"""WITH {TRAIN_TX},
gaps AS (
  SELECT id_user, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY id_user ORDER BY ts)) AS gap
  FROM tx WHERE id_user IS NOT NULL AND ts IS NOT NULL)
SELECT i.id_user, coalesce(min(g.gap) / 1e6, 0) AS min_time_between_tx
FROM (SELECT DISTINCT id_user FROM tx WHERE id_user IS NOT NULL) i LEFT JOIN gaps g USING (id_user)
GROUP BY i.id_user"""

TIME_TO_FIRST_TX = f"""WITH {TRAIN_TX}, {TRAIN_USERS}
SELECT u.id_user,
  coalesce((epoch_us(min(t.ts)) - epoch_us(any_value(u.ts_reg))) / 1e6, 0) AS time_to_first_transaction
FROM u LEFT JOIN tx t USING (id_user) GROUP BY u.id_user"""

USER_RATIO_FEATURES = f"""WITH {TRAIN_TX},
s AS (
  SELECT id_user, count(*) AS n, count(error_group) AS e, count(DISTINCT card_country) AS cc,
    count(DISTINCT card_holder) AS h, count(DISTINCT card_mask_hash) AS cards
  FROM tx WHERE id_user IS NOT NULL GROUP BY id_user)
SELECT id_user, e / (n + 1e-6) AS errors_per_tx, cc / (n + 1e-6) AS countries_per_tx,
  h / (n + 1e-6) AS holders_per_tx, h / (cards + 1e-6) AS holders_per_card,
  e * cards AS errors_x_cards, h * cards AS holders_x_cards
FROM s"""


def profile_select(prefix: str = "") -> str:
    """Select list of the 32 zero-filled attempt features from ``stats`` ``s``
    joined to users ``u`` (for the registration time)."""

    def z(e: str) -> str:
        return f"coalesce({e}, 0)"

    cols = [
        ("tx_count", z("s.tx_count"), False),
        ("error_any_count", z("s.error_any_count"), False),
        ("fail_status_coefficient", z("s.fail_status_coefficient"), True),
        ("fraud_error_rate", z("s.fraud_error_rate"), True),
        ("fraud_error_count", z("s.fraud_error_count"), False),
        ("error_antifraud_rate", z("s.error_antifraud_rate"), True),
        ("error_3ds_error_rate", z("s.error_3ds_error_rate"), True),
        ("error_card_problem_rate", z("s.error_card_problem_rate"), True),
        ("country_CP_missmatch_coef", z("s.country_CP_missmatch_coef"), True),
        ("country_CReg_missmatch", z("1 - s.matched / s.tx_count"), True),
        ("unique_cards_per_user", z("s.unique_cards_per_user"), False),
        ("unique_error_types", z("s.unique_error_types"), False),
        ("unique_card_countries", z("s.unique_card_countries"), False),
        ("unique_card_holders", z("s.unique_card_holders"), False),
        ("unique_card_brands", z("s.unique_card_brands"), False),
        ("unique_card_types", z("s.unique_card_types"), False),
        ("amount_mean", z("s.amount_mean"), True),
        ("amount_std", z("s.amount_std"), True),
        ("amount_max", z("s.amount_max"), True),
        ("amount_min", z("s.amount_min"), True),
        ("amount_median", z("s.amount_median"), True),
        ("amount_sum", z("s.amount_sum"), True),
        ("amount_range", z("s.amount_range"), True),
        ("tx_type_card_init_rate", z("s.tx_type_card_init_rate"), True),
        ("time_to_first_transaction", z("(epoch_us(s.first_ts) - epoch_us(u.ts_reg)) / 1e6"), True),
        ("min_time_between_tx", z("s.min_gap"), True),
        ("errors_per_tx", z("s.error_any_count / (s.tx_count + 1e-6)"), True),
        ("countries_per_tx", z("s.unique_card_countries / (s.tx_count + 1e-6)"), True),
        ("holders_per_tx", z("s.unique_card_holders / (s.tx_count + 1e-6)"), True),
        ("holders_per_card", z("s.unique_card_holders / (s.unique_cards_per_user + 1e-6)"), True),
        ("errors_x_cards", z("s.error_any_count * s.unique_cards_per_user"), False),
        ("holders_x_cards", z("s.unique_card_holders * s.unique_cards_per_user"), False),
    ]
    return ",\n  ".join(
        f"{prefix}{e if dbl else 'CAST(' + e + ' AS BIGINT)'} AS {n}" for n, e, dbl in cols
    )


USER_TX_FEATURES = f"""WITH {TRAIN_TX}, {TRAIN_USERS}, {attempt_stats()},
ids AS (SELECT id_user FROM stats UNION SELECT id_user FROM u)
SELECT ids.id_user,
  {profile_select()}
FROM ids LEFT JOIN stats s USING (id_user) LEFT JOIN u USING (id_user)"""

FILL_UNKNOWN = """SELECT id_user, coalesce(max(gender), 'unknown') AS gender,
  coalesce(max(reg_country), 'unknown') AS reg_country,
  coalesce(max(traffic_type), 'unknown') AS traffic_type,
  coalesce(lower(regexp_extract(max(email), '[^@]*$')), 'unknown') AS domain
FROM train_users GROUP BY id_user"""

GENDER_FLAGS = """SELECT id_user,
  CAST(coalesce(lower(max(gender)) = 'male', false) AS INTEGER) AS is_male,
  CAST(coalesce(lower(max(gender)) = 'female', false) AS INTEGER) AS is_female
FROM train_users GROUP BY id_user"""

EMAIL_DOMAIN = """SELECT id_user, max(email) AS email, lower(regexp_extract(max(email), '[^@]*$')) AS domain
FROM train_users GROUP BY id_user"""

EMAIL_LOCAL_PART = """SELECT id_user, coalesce(lower(split_part(max(email), '@', 1)), '') AS email_name
FROM train_users GROUP BY id_user"""

NORMALIZE_NAME = """SELECT card_holder, coalesce(array_to_string(list_filter(
    string_split(regexp_replace(lower(card_holder), '[^\\p{L} ]', ' ', 'g'), ' '),
    lambda t: length(t) > 1), ' '), '') AS holder_clean
FROM (SELECT DISTINCT card_holder FROM train_transactions)"""

# Unicode white space as Python's str.split sees it for the holder names.
_SPACES = "[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0085}]+"

NAME_IN_EMAIL = f"""WITH {TRAIN_TX},
ranked AS (
  SELECT id_user, card_holder, row_number() OVER (
    PARTITION BY id_user ORDER BY count(*) DESC, card_holder) AS rk
  FROM tx WHERE id_user IS NOT NULL AND card_holder IS NOT NULL GROUP BY id_user, card_holder),
users AS (SELECT id_user, coalesce(lower(split_part(max(email), '@', 1)), '') AS local FROM train_users GROUP BY id_user)
SELECT users.id_user, CAST(coalesce(len(list_filter(
    regexp_split_to_array(coalesce(r.card_holder, ''), '{_SPACES}'),
    lambda t: length(t) >= 3 AND contains(users.local, t))) > 0, false) AS INTEGER) AS name_in_email
FROM users LEFT JOIN ranked r ON r.id_user = users.id_user AND r.rk = 1"""

REGISTRATION_CALENDAR = f"""WITH {TRAIN_USERS}
SELECT id_user, CAST(hour(ts_reg) AS INTEGER) AS reg_hour, CAST(isodow(ts_reg) - 1 AS INTEGER) AS reg_dayofweek,
  CAST(coalesce(hour(ts_reg) < 6, false) AS INTEGER) AS reg_is_night,
  CAST(coalesce(isodow(ts_reg) >= 6, false) AS INTEGER) AS reg_is_weekend
FROM u"""


def feature_frame(users_table: str, tx_table: str, labelled: bool) -> str:
    """CTEs ``base_<split>``: one row per user row with features before encoding."""
    split = "train" if labelled else "test"
    label = "r.is_fraud," if labelled else ""
    return f"""tx_{split} AS ({parsed_attempts(tx_table)[len("tx AS ("):-1]}),
u_{split} AS ({parsed_users(users_table, labelled)[len("u AS ("):-1]}),
stats_{split} AS ({attempt_stats(f"tx_{split}", f"u_{split}")[len("stats AS ("):-1]}),
base_{split} AS (
  SELECT r.id_user, {label}
    {profile_select()},
    CAST(coalesce(len(list_filter(regexp_split_to_array(coalesce(s.main_card_holder, ''), '{_SPACES}'),
      lambda t: length(t) >= 3 AND contains(coalesce(lower(split_part(r.email, '@', 1)), ''), t))) > 0, false)
      AS INTEGER) AS name_in_email,
    CAST(coalesce(lower(r.gender) = 'male', false) AS INTEGER) AS is_male,
    CAST(coalesce(lower(r.gender) = 'female', false) AS INTEGER) AS is_female,
    s.card_country_mode,
    coalesce(r.reg_country, 'unknown') AS reg_country_cat,
    coalesce(r.traffic_type, 'unknown') AS traffic_type_cat,
    coalesce(lower(regexp_extract(r.email, '[^@]*$')), 'unknown') AS domain_cat
  FROM {users_table} r LEFT JOIN stats_{split} s USING (id_user) LEFT JOIN u_{split} u USING (id_user))"""


ENCODINGS = """enc AS (
  SELECT 'card_country_mode_te' AS feature, card_country_mode AS category, avg(is_fraud) AS mean, count(*) AS n
    FROM base_train WHERE card_country_mode IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'reg_country_te', reg_country_cat, avg(is_fraud), count(*) FROM base_train GROUP BY 2
  UNION ALL SELECT 'traffic_type_te', traffic_type_cat, avg(is_fraud), count(*) FROM base_train GROUP BY 2
  UNION ALL SELECT 'domain_te', domain_cat, avg(is_fraud), count(*) FROM base_train GROUP BY 2
  UNION ALL SELECT '_global_mean', NULL, avg(is_fraud), count(*) FROM base_train),
prior AS (SELECT mean FROM enc WHERE feature = '_global_mean')"""


def encoded(split: str) -> str:
    """Select list of the four encoded columns for ``b`` = ``base_<split>``."""
    parts = []
    for name, cat in [
        ("card_country_mode_te", "card_country_mode"),
        ("reg_country_te", "reg_country_cat"),
        ("traffic_type_te", "traffic_type_cat"),
        ("domain_te", "domain_cat"),
    ]:
        parts.append(
            f"coalesce((SELECT mean FROM enc WHERE feature = '{name}' AND category = b.{cat}), (SELECT mean FROM prior)) AS {name}"
        )
    return ",\n  ".join(parts)


_FEATURES = [
    "errors_x_cards", "holders_x_cards", "unique_card_holders", "unique_error_types",
    "unique_cards_per_user", "tx_count", "fail_status_coefficient", "countries_per_tx",
    "min_time_between_tx", "amount_sum", "unique_card_brands", "unique_card_types",
    "country_CP_missmatch_coef", "error_antifraud_rate", "errors_per_tx", "country_CReg_missmatch",
    "fraud_error_count", "holders_per_card", "fraud_error_rate", "tx_type_card_init_rate",
    "error_3ds_error_rate", "holders_per_tx", "amount_range", "error_card_problem_rate",
    "amount_std", "time_to_first_transaction", "name_in_email", "is_male", "is_female",
]

TRAIN_BASE = feature_frame("train_users", "train_transactions", True)

TARGET_ENCODE_FIT = f"""WITH {TRAIN_BASE}, {ENCODINGS}
SELECT feature, category, mean AS mean, n FROM enc"""

TARGET_ENCODE_APPLY = f"""WITH {TRAIN_BASE}, {feature_frame("test_users", "test_transactions", False)}, {ENCODINGS}
SELECT DISTINCT b.id_user, {encoded("test")}
FROM base_test b"""

TRAIN_FEATURES = f"""WITH {TRAIN_BASE}, {ENCODINGS}
SELECT b.id_user, b.is_fraud, {", ".join("b." + c for c in _FEATURES)},
  {encoded("train")}
FROM base_train b"""

TEST_FEATURES = f"""WITH {TRAIN_BASE}, {feature_frame("test_users", "test_transactions", False)}, {ENCODINGS}
SELECT b.id_user, {", ".join("b." + c for c in _FEATURES)},
  {encoded("test")}
FROM base_test b"""
