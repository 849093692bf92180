"""Declared schemas of the raw inputs and names of the outputs.

Inputs are bound by column name, never by position, and nothing is inferred.
Times arrive as text and stay text until ``functions.timestamps`` parses them.
"""

from pyspark.sql import types as T

USER_COLUMNS = ["id_user", "timestamp_reg", "email", "gender", "reg_country", "traffic_type"]

LABELLED_USERS = T.StructType(
    [
        T.StructField("id_user", T.LongType()),
        T.StructField("timestamp_reg", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("reg_country", T.StringType()),
        T.StructField("traffic_type", T.StringType()),
        T.StructField("is_fraud", T.IntegerType()),
    ]
)

UNLABELLED_USERS = T.StructType([f for f in LABELLED_USERS.fields if f.name != "is_fraud"])

TRANSACTIONS = T.StructType(
    [
        T.StructField("tx_seq", T.LongType()),
        T.StructField("id_user", T.LongType()),
        T.StructField("timestamp_tr", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("error_group", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("card_brand", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("card_country", T.StringType()),
        T.StructField("card_holder", T.StringType()),
        T.StructField("card_mask_hash", T.StringType()),
        T.StructField("payment_country", T.StringType()),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]

# Parsed attempt table: the same columns with the time as a timestamp.
PARSED_TRANSACTIONS = T.StructType(
    [
        T.StructField(f.name, T.TimestampType()) if f.name == "timestamp_tr" else f
        for f in TRANSACTIONS.fields
    ]
)

# The 33 model features in table order. The misspelt mismatch names are the
# established column names of the feature table and are kept as they are.
FEATURE_COLUMNS = [
    "errors_x_cards",
    "holders_x_cards",
    "unique_card_holders",
    "unique_error_types",
    "unique_cards_per_user",
    "tx_count",
    "fail_status_coefficient",
    "countries_per_tx",
    "min_time_between_tx",
    "amount_sum",
    "unique_card_brands",
    "unique_card_types",
    "country_CP_missmatch_coef",
    "error_antifraud_rate",
    "errors_per_tx",
    "country_CReg_missmatch",
    "fraud_error_count",
    "holders_per_card",
    "fraud_error_rate",
    "tx_type_card_init_rate",
    "error_3ds_error_rate",
    "holders_per_tx",
    "amount_range",
    "error_card_problem_rate",
    "amount_std",
    "time_to_first_transaction",
    "name_in_email",
    "is_male",
    "is_female",
    "card_country_mode_te",
    "reg_country_te",
    "traffic_type_te",
    "domain_te",
]

# The 32 per-user attempt features, in the order user_tx_features returns them.
USER_TX_FEATURE_COLUMNS = [
    "tx_count",
    "error_any_count",
    "fail_status_coefficient",
    "fraud_error_rate",
    "fraud_error_count",
    "error_antifraud_rate",
    "error_3ds_error_rate",
    "error_card_problem_rate",
    "country_CP_missmatch_coef",
    "country_CReg_missmatch",
    "unique_cards_per_user",
    "unique_error_types",
    "unique_card_countries",
    "unique_card_holders",
    "unique_card_brands",
    "unique_card_types",
    "amount_mean",
    "amount_std",
    "amount_max",
    "amount_min",
    "amount_median",
    "amount_sum",
    "amount_range",
    "tx_type_card_init_rate",
    "time_to_first_transaction",
    "min_time_between_tx",
    "errors_per_tx",
    "countries_per_tx",
    "holders_per_tx",
    "holders_per_card",
    "errors_x_cards",
    "holders_x_cards",
]

# Encoded user attributes: output column -> source column.
ENCODED_COLUMNS = {
    "card_country_mode_te": "card_country_mode",
    "reg_country_te": "reg_country",
    "traffic_type_te": "traffic_type",
    "domain_te": "domain",
}
GLOBAL_MEAN = "_global_mean"
