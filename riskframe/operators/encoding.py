"""Plain target encoding: the training label mean per category.

The fitted state is a small long table ``(feature, category, mean, n)`` plus a
``_global_mean`` row that serves as the prior for unseen or missing
categories. Applying it is one left join per encoded column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe import schemas
from riskframe.session import materialize

ENCODER_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)


@dataclass
class TargetEncoding:
    """Fitted encodings: the long table, the prior and the encoded columns."""

    table: DataFrame
    prior: float
    columns: dict[str, str]

    @classmethod
    def from_table(cls, table: DataFrame, columns: dict[str, str] | None = None) -> "TargetEncoding":
        """Rebuild an encoding from a stored table (for example one read back)."""
        table = materialize(table.select(*ENCODER_SCHEMA.fieldNames()), "encodings")
        overall = table.where(F.col("feature") == schemas.GLOBAL_MEAN).select("mean").first()
        prior = float(overall["mean"]) if overall and overall["mean"] is not None else 0.0
        return cls(table, prior, dict(columns or schemas.ENCODED_COLUMNS))


def fit_target_encoding(
    frame: DataFrame,
    label: str = "is_fraud",
    columns: dict[str, str] | None = None,
) -> TargetEncoding:
    """Fit on ``frame``: every row counts, repeated rows included.

    ``columns`` maps the output name to the source column. Null categories are
    left out of their feature; the prior is the label mean over all rows.
    """
    columns = dict(columns or schemas.ENCODED_COLUMNS)
    cats = frame.select(label, *[F.col(src).alias(out) for out, src in columns.items()])
    long = cats.unpivot(label, list(columns), "feature", "category")
    per_category = (
        long.where(F.col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(F.avg(label).alias("mean"), F.count(F.lit(1)).alias("n"))
    )
    prior = frame.agg(
        F.lit(schemas.GLOBAL_MEAN).alias("feature"),
        F.lit(None).cast("string").alias("category"),
        F.avg(label).cast("double").alias("mean"),
        F.count(F.lit(1)).alias("n"),
    )
    return TargetEncoding.from_table(per_category.unionByName(prior), columns)


def apply_target_encoding(frame: DataFrame, encoding: TargetEncoding) -> DataFrame:
    """Add one ``*_te`` column per encoded feature, falling back to the prior.

    Each feature joins its own slice of the encoder table. Spark broadcasts a slice
    whose bytes are below its threshold and shuffles a larger one.
    """
    out = frame
    for name, src in encoding.columns.items():
        key, mean = f"_{name}_key", f"_{name}_mean"
        lookup = encoding.table.where(F.col("feature") == name).select(
            F.col("category").alias(key), F.col("mean").alias(mean)
        )
        out = out.join(lookup, out[src] == lookup[key], "left")
        out = out.withColumn(name, F.coalesce(F.col(mean), F.lit(encoding.prior))).drop(key, mean)
    return out
