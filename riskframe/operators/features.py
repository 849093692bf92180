"""The per-user feature table: attempt profile, user columns, target encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe import schemas
from riskframe.functions import email_local_part, gender_flag, holder_in_local_part
from riskframe.operators.encoding import TargetEncoding, apply_target_encoding, fit_target_encoding
from riskframe.operators.users import attempt_features, fill_unknown, filled_profile, main_values
from riskframe.session import materialize


def feature_base(users: DataFrame, tx: DataFrame) -> DataFrame:
    """One row per user row (repeats kept) with every input of the features.

    ``users`` and ``tx`` are loaded tables of one split.
    """
    base = filled_profile(users.join(attempt_features(users, tx), "id_user", "left"))
    base = base.withColumns(
        {
            "is_male": gender_flag("gender", "male"),
            "is_female": gender_flag("gender", "female"),
            "name_in_email": holder_in_local_part(
                F.coalesce(F.col("main_card_holder"), F.lit("")), email_local_part("email")
            ),
        }
    )
    return fill_unknown(base)


def encoding_frame(users: DataFrame, tx: DataFrame, label: str | None = "is_fraud") -> DataFrame:
    """What the target encodings are fitted on: one row per user row with the
    label and the four encoded categories.

    Only the card-country mode needs the attempts, so fitting never has to
    build the full feature table.
    """
    modes = main_values(tx).select("id_user", "card_country_mode")
    keys = ["id_user"] + ([label] if label else [])
    frame = users.select(*keys, "reg_country", "traffic_type", "domain", "gender")
    return fill_unknown(frame.join(modes, "id_user", "left"))


def fit_encoding(users: DataFrame, tx: DataFrame, label: str = "is_fraud") -> TargetEncoding:
    """Fit the target encodings on a labelled split."""
    return fit_target_encoding(encoding_frame(users, tx, label), label)


def build_feature_table(
    users: DataFrame,
    tx: DataFrame,
    encoding: TargetEncoding | None = None,
    label: str | None = "is_fraud",
) -> tuple[DataFrame, TargetEncoding]:
    """Id, optional label and the 33 features, plus the encoding used.

    Without ``encoding`` the encodings are fitted on these users (labelled
    data), from the same table that they are then applied to. With one, as for
    a test split, they are only applied.
    """
    base = feature_base(users, tx)
    if encoding is None:
        if label is None:
            raise ValueError("fitting encodings needs a label column")
        base = materialize(base, "feature-base")
        encoding = fit_target_encoding(base, label)
    return encode_features(base, encoding, label), encoding


def encode_features(base: DataFrame, encoding: TargetEncoding, label: str | None = "is_fraud") -> DataFrame:
    """Apply ``encoding`` to a :func:`feature_base` frame and keep the output columns."""
    encoded = apply_target_encoding(base, encoding)
    keys = ["id_user"] + ([label] if label else [])
    return coerce_numeric(encoded.select(*keys, *schemas.FEATURE_COLUMNS), keep=keys)


def coerce_numeric(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Force every column but ``keep`` to a number and fill missing values with 0.

    Numeric columns keep their type (NaN counts as missing); other columns
    become doubles, and text that is not a number becomes 0.
    """
    keep = keep or []
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in keep:
            cols.append(c)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.coalesce(F.when(~F.isnan(c), c), F.lit(0).cast(field.dataType)).alias(field.name))
        elif isinstance(field.dataType, T.NumericType):
            cols.append(F.coalesce(c, F.lit(0).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.coalesce(c.cast("string").try_cast("double"), F.lit(0.0)).alias(field.name))
    return df.select(*cols)
