"""Expected-result SQL (DuckDB dialect) for the output jobs."""

from riskframe.plans.features_sql import TARGET_ENCODE_FIT, TRAIN_FEATURES

# What the CSV sink reads back is the training feature table itself.
CSV_SINK = TRAIN_FEATURES

# What the encoder export reads back is the fitted encoding table.
ENCODER_EXPORT = TARGET_ENCODE_FIT

_NAMES = [
    "errors_x_cards", "holders_x_cards", "unique_card_holders", "unique_error_types",
    "unique_cards_per_user", "tx_count", "fail_status_coefficient", "countries_per_tx",
    "min_time_between_tx", "amount_sum", "unique_card_brands", "unique_card_types",
    "country_CP_missmatch_coef", "error_antifraud_rate", "errors_per_tx", "country_CReg_missmatch",
    "fraud_error_count", "holders_per_card", "fraud_error_rate", "tx_type_card_init_rate",
    "error_3ds_error_rate", "holders_per_tx", "amount_range", "error_card_problem_rate", "amount_std",
    "time_to_first_transaction", "name_in_email", "is_male", "is_female", "card_country_mode_te",
    "reg_country_te", "traffic_type_te", "domain_te",
]

FEATURE_MANIFEST = "\nUNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{n}' AS feature" for i, n in enumerate(_NAMES)
)
