"""Expected-result SQL (DuckDB dialect) for the profiling and data-quality jobs."""

_TX_COLUMNS = [
    "tx_seq", "id_user", "timestamp_tr", "amount", "status", "transaction_type", "error_group",
    "currency", "card_brand", "card_type", "card_country", "card_holder", "card_mask_hash",
    "payment_country",
]
_TX_TYPES = {"tx_seq": "bigint", "id_user": "bigint", "amount": "double"}
_USER_COLUMNS = ["id_user", "timestamp_reg", "email", "gender", "reg_country", "traffic_type", "is_fraud"]
_USER_TYPES = {"id_user": "bigint", "is_fraud": "int"}


def _present(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END" if c == "amount" else c


def _union(parts: list[str]) -> str:
    return "\nUNION ALL ".join(parts)


SCHEMA_SUMMARY = _union(
    [
        f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column, '{_TX_TYPES.get(c, 'string')}' AS dtype, "
        f"count({_present(c)}) AS non_null FROM train_transactions"
        for i, c in enumerate(_TX_COLUMNS)
    ]
)

TABLE_REPORT = _union(
    [
        f"SELECT '{c}' AS column, '{_USER_TYPES.get(c, 'string')}' AS dtype, count(*) - count({c}) AS n_missing, "
        f"count(*) AS rows, CAST(7 AS INTEGER) AS cols, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM train_users)) AS duplicates FROM train_users"
        for c in _USER_COLUMNS
    ]
)

COLUMN_REPORT = _union(
    [
        f"SELECT '{c}' AS feature, '{_USER_TYPES.get(c, 'string')}' AS dtype, "
        f"round_even(100.0 * (count(*) - count({c})) / count(*), 2) AS missing_pct, "
        f"count(DISTINCT {c}) AS n_unique FROM train_users"
        for c in _USER_COLUMNS
    ]
)

VALIDATE_KEYS = _union(
    [
        f"SELECT '{t}' AS table_name, 'id_user' AS key_column, count(*) - count(id_user) AS n_null, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT id_user FROM {t})) AS n_repeated_keys, "
        f"count(*) AS rows FROM {t}"
        for t in ["train_users", "test_users"]
    ]
)

_NO_SEQ = ", ".join(c for c in _TX_COLUMNS if c != "tx_seq")

DUPLICATE_COUNT = _union(
    [
        f"SELECT '{t}' AS table_name, count(*) AS rows, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {t})) AS duplicates FROM {t}"
        for t, cols in [
            ("train_users", "*"),
            ("test_users", "*"),
            ("train_transactions", _NO_SEQ),
            ("test_transactions", _NO_SEQ),
        ]
    ]
)


def _profile(table: str, columns: list[str], types: dict[str, str]) -> list[str]:
    key = ", ".join(c for c in columns if c != "tx_seq")
    return [
        f"SELECT '{table}' AS table_name, CAST({i + 1} AS INTEGER) AS position, '{c}' AS column, "
        f"'{types.get(c, 'string')}' AS dtype, count({_present(c)}) AS non_null, "
        f"count(*) - count({_present(c)}) AS n_missing, count(*) AS rows, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})) AS duplicates FROM {table}"
        for i, c in enumerate(columns)
    ]


PROFILE_INPUTS = _union(
    _profile("train_users", _USER_COLUMNS, _USER_TYPES)
    + _profile("test_users", _USER_COLUMNS[:-1], _USER_TYPES)
    + _profile("train_transactions", _TX_COLUMNS, _TX_TYPES)
    + _profile("test_transactions", _TX_COLUMNS, _TX_TYPES)
)

TOP_MISSING_COLUMNS = f"""SELECT CAST(row_number() OVER (ORDER BY n_missing DESC, "column") AS INTEGER) AS rank, "column", n_missing
FROM ({_union([f"SELECT '{c}' AS column, count(*) - count({_present(c)}) AS n_missing FROM train_transactions" for c in _TX_COLUMNS])})
ORDER BY rank LIMIT 20"""

PREVIEW_HEAD = "SELECT * FROM train_transactions ORDER BY tx_seq LIMIT 5"

DEDUP_TRANSACTIONS = f"""SELECT min(tx_seq) AS tx_seq, {_NO_SEQ} FROM train_transactions GROUP BY ALL"""

DEDUP_USERS = "SELECT DISTINCT * FROM train_users"
