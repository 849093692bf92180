"""Hand-worked values on the small fixture."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskframe import schemas
from riskframe.functions import email_domain, email_local_part, normalize_name, parse_timestamp
from riskframe.operators import model, quality, stats
from riskframe.operators.features import build_feature_table
from riskframe.operators.ranks import totals_below
from riskframe.operators.users import registration_calendar
from riskframe.operators.windows import min_gap, previous_values, rolling_amounts
from riskframe.sources import load_users
from tests import fixture

E = 1e-6


def by_user(rows):
    return {r["id_user"]: r for r in rows}


@pytest.fixture(scope="module")
def tables(spark):
    train, encoding = build_feature_table(fixture.users(spark), fixture.transactions(spark))
    test_users = load_users(fixture.raw_test_users(spark))
    test, _ = build_feature_table(test_users, fixture.transactions(spark), encoding, label=None)
    return by_user(train.collect()), by_user(test.collect()), train.columns, test.columns


EXPECTED = {
    # feature: values for users 1, 2, 3, 4
    "errors_x_cards": [4, 0, 1, 0],
    "holders_x_cards": [4, 1, 0, 0],
    "unique_card_holders": [2, 1, 0, 0],
    "unique_error_types": [2, 0, 1, 0],
    "unique_cards_per_user": [2, 1, 1, 0],
    "tx_count": [3, 1, 1, 0],
    "fail_status_coefficient": [2 / 3, 0, 1, 0],
    "countries_per_tx": [2 / (3 + E), 1 / (1 + E), 1 / (1 + E), 0],
    "min_time_between_tx": [0, 0, 0, 0],
    "amount_sum": [90, 5, 0, 0],
    "unique_card_brands": [1, 1, 1, 0],
    "unique_card_types": [2, 1, 1, 0],
    "country_CP_missmatch_coef": [2 / 3, 0, 0, 0],
    "error_antifraud_rate": [0, 0, 1, 0],
    "errors_per_tx": [2 / (3 + E), 0, 1 / (1 + E), 0],
    "country_CReg_missmatch": [2 / 3, 0, 1, 0],
    "fraud_error_count": [1, 0, 0, 0],
    "holders_per_card": [2 / (2 + E), 1 / (1 + E), 0, 0],
    "fraud_error_rate": [1 / 3, 0, 0, 0],
    "tx_type_card_init_rate": [2 / 3, 0, 1, 0],
    "error_3ds_error_rate": [1 / 3, 0, 0, 0],
    "holders_per_tx": [2 / (3 + E), 1 / (1 + E), 0, 0],
    "amount_range": [50, 0, 0, 0],
    "error_card_problem_rate": [0, 0, 0, 0],
    "amount_std": [math.sqrt(700), 0, 0, 0],
    "time_to_first_transaction": [60, -0.5, 0, 0],
    "name_in_email": [1, 0, 0, 0],
    "is_male": [0, 1, 0, 0],
    "is_female": [1, 0, 0, 1],
    "card_country_mode_te": [0.5, 0, 0.5, 0.25],
    "reg_country_te": [0.5, 0.5, 0, 0],
    "traffic_type_te": [0.5, 0, 0.5, 0],
    "domain_te": [0.5, 0.5, 0, 0],
}
EXPECTED_TEST_USER = {"card_country_mode_te": 0.25, "reg_country_te": 0.5, "traffic_type_te": 0.25, "domain_te": 0.25}


def test_feature_table_columns(tables):
    _, _, train_cols, test_cols = tables
    assert train_cols == ["id_user", "is_fraud", *schemas.FEATURE_COLUMNS]
    assert test_cols == ["id_user", *schemas.FEATURE_COLUMNS]


@pytest.mark.parametrize("feature", list(EXPECTED))
def test_feature_values(tables, feature):
    train, _, _, _ = tables
    assert sorted(train) == [1, 2, 3, 4]
    for uid, want in zip([1, 2, 3, 4], EXPECTED[feature]):
        assert train[uid][feature] == pytest.approx(want, abs=1e-9), (feature, uid)


def test_unseen_categories_get_the_prior(tables):
    _, test, _, _ = tables
    for name, want in EXPECTED_TEST_USER.items():
        assert test[5][name] == pytest.approx(want)


def test_rolling_frames(spark):
    rolled = rolling_amounts(fixture.transactions(spark))
    prev = previous_values(rolled, {"avg_1d": "avg_prev_1d"}).collect()
    got = {r["tx_seq"]: (r["cnt_1d"], r["avg_1d"], r["cnt_7d"], r["avg_7d"], r["avg_prev_1d"]) for r in prev}
    assert got == {
        1: (1, 10.0, 1, 10.0, None),
        2: (2, 15.0, 2, 15.0, 10.0),
        3: (1, 60.0, 3, 30.0, 15.0),
        4: (1, 5.0, 1, 5.0, None),
        5: (0, None, 0, None, None),
        6: (1, 7.0, 1, 7.0, None),
    }


def test_rolling_nulls_for_rows_without_user_or_time(spark):
    rows = fixture.TRANSACTIONS + [
        (7, None, "2025-01-04 03:00:00", 1.0, "fail", "card_init", None, "USD", None, None, None, None, None, None),
        (8, 1, "not a time", 1.0, "fail", "card_init", None, "USD", None, None, None, None, None, None),
    ]
    got = {r["tx_seq"]: r for r in rolling_amounts(fixture.transactions(spark, rows)).collect()}
    for seq in (7, 8):
        assert got[seq]["cnt_1d"] is None and got[seq]["avg_30d"] is None
    assert got[2]["cnt_1d"] == 2


def test_min_gap_across_a_day(spark):
    rows = [r for r in fixture.TRANSACTIONS if r[0] != 2]
    got = by_user(min_gap(fixture.transactions(spark, rows)).collect())
    assert got[1]["min_time_between_tx"] == pytest.approx(86400.0)


def test_registration_calendar(spark):
    got = by_user(registration_calendar(fixture.users(spark)).collect())
    rows = {u: tuple(got[u][c] for c in ["reg_hour", "reg_dayofweek", "reg_is_night", "reg_is_weekend"]) for u in got}
    assert rows == {1: (2, 5, 1, 1), 2: (6, 0, 0, 0), 3: (None, None, 0, 0), 4: (5, 1, 1, 0)}


def test_email_parts(spark):
    df = spark.createDataFrame([("a@b@C.com",), ("noat",), (None,)], "email string")
    got = df.select(email_domain("email").alias("d"), email_local_part("email").alias("l")).collect()
    assert [(r.d, r.l) for r in got] == [("c.com", "a"), ("noat", "noat"), (None, "")]


def test_normalize_name(spark):
    df = spark.createDataFrame([("J. O'Neil-Ray 3rd",), (None,), ("  Łukasz DE  la  x",)], "n string")
    got = [r.c for r in df.select(normalize_name("n").alias("c")).collect()]
    assert got == ["neil ray rd", "", "łukasz de la"]


def test_parse_timestamp_grammar(spark):
    texts = [
        ("2024-05-03 12:34:56.123456+00:00", "2024-05-03 12:34:56.123456"),
        ("2024-05-03T12:34:56.123Z", "2024-05-03 12:34:56.123"),
        ("2024-05-03 07:34:56-05:00", "2024-05-03 12:34:56"),
        ("2024-05-03 18:04:56+05:30", "2024-05-03 12:34:56"),
        ("2024-05-03 12:34:56", "2024-05-03 12:34:56"),
        ("2024-05-03", "2024-05-03 00:00:00"),
        ("2024-02-30 10:00:00", None),
        ("2024-13-01", None),
        (" 2024-05-03", None),
        ("2024-05-03 12:34:56.1234567", None),
        ("unknown", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    parsed = df.select(F.date_format(parse_timestamp("t"), "yyyy-MM-dd HH:mm:ss[.SSSSSS]").alias("p")).collect()
    got = [r.p for r in parsed]
    for (text, want), value in zip(texts, got):
        if want is None:
            assert value is None, text
        else:
            assert value.rstrip("0").rstrip(".") == want.rstrip("0").rstrip(".") or value.startswith(want), text


def test_chi_square_with_yates(spark):
    rows = [("a", 0)] * 10 + [("a", 1)] * 20 + [("b", 0)] * 30 + [("b", 1)] * 15
    users = spark.createDataFrame(rows, "gender string, is_fraud int")
    got = stats.chi_square(stats.crosstab(users, ["gender"])).collect()[0]
    assert got["dof"] == 1
    assert got["chi2"] == pytest.approx(6.752232, abs=1e-6)
    assert got["p_value"] == pytest.approx(0.009363, abs=1e-6)


def test_chi_square_without_correction(spark):
    rows = [("a", 0)] * 10 + [("a", 1)] * 20 + [("b", 0)] * 30 + [("b", 1)] * 15 + [("c", 0)] * 5
    users = spark.createDataFrame(rows, "gender string, is_fraud int")
    got = stats.chi_square(stats.crosstab(users, ["gender"])).collect()[0]
    # Pearson statistic of the 3x2 table, worked out by hand.
    obs = [[10, 20], [30, 15], [5, 0]]
    n = 80
    cols = [45, 35]
    chi2 = sum((o - sum(r) * c / n) ** 2 / (sum(r) * c / n) for r in obs for o, c in zip(r, cols))
    assert got["dof"] == 2 and got["chi2"] == pytest.approx(chi2)
    assert got["p_value"] == pytest.approx(math.exp(-chi2 / 2))


def test_chi_square_single_label(spark):
    users = spark.createDataFrame([("a", 0), ("b", 0)], "gender string, is_fraud int")
    got = stats.chi_square(stats.crosstab(users, ["gender"])).collect()[0]
    assert (got["dof"], got["chi2"], got["p_value"]) == (0, 0.0, 1.0)


def test_duplicate_count_counts_copies(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    assert quality.duplicate_count(df, "t").collect()[0]["duplicates"] == 1


def test_dedup_keeps_first_delivery(spark):
    rows = [(1, "x", float("nan")), (2, "x", float("nan")), (3, None, 1.0), (4, None, 1.0), (5, "y", 1.0)]
    df = spark.createDataFrame(rows, "tx_seq long, s string, amount double")
    kept = sorted(r.tx_seq for r in quality.dedup_rows(df, keep_first_by="tx_seq").collect())
    assert kept == [1, 3, 5]


def test_roc_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, is_fraud int")
    got = model.roc_auc(df, "s").collect()[0]
    assert (got["n_pos"], got["n_neg"]) == (2, 2)
    assert got["auc"] == pytest.approx(0.875)


def test_roc_auc_needs_both_labels(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0)], "s double, is_fraud int")
    assert model.roc_auc(df, "s").collect()[0]["auc"] is None


def test_f1_of_the_fraud_class(spark):
    rows = [(1, 1)] * 20 + [(1, 0)] * 10 + [(0, 1)] * 15 + [(0, 0)] * 30
    df = spark.createDataFrame(rows, "prediction int, is_fraud int")
    got = model.f1_score(df, "prediction").collect()[0]
    assert (got["tp"], got["fp"], got["fn"], got["tn"]) == (20, 10, 15, 30)
    assert got["f1"] == pytest.approx(0.615385, abs=1e-6)


def test_exact_median_matches_brute_force(spark):
    import random
    import statistics

    from riskframe.operators.aggregates import exact_median

    rng = random.Random(1)
    # Invented amounts: negatives, zeros, ties, large values and a lone user.
    choices = [-5.5, -1.0, 0.0, 0.3, 1.0, 2.0, 7.25, 100.0, 1e6]
    rows = [(u, rng.choice(choices + [rng.uniform(-50, 50)])) for u in range(25) for _ in range(rng.randint(1, 40))]
    rows.append((99, 3.0))
    got = {r.id_user: r.amount_median for r in exact_median(spark.createDataFrame(rows, "id_user long, amount double")).collect()}
    values: dict[int, list[float]] = {}
    for u, a in rows:
        values.setdefault(u, []).append(a)
    assert got == pytest.approx({u: statistics.median(v) for u, v in values.items()})


def test_coerce_numeric_fills_and_converts(spark):
    from riskframe.operators.features import coerce_numeric

    rows = [(1, "2.5", None, float("nan"), "x"), (2, "abc", 3, 1.5, None)]
    df = spark.createDataFrame(rows, "id_user long, t string, n int, d double, keepme string")
    got = coerce_numeric(df, keep=["id_user", "keepme"]).orderBy("id_user").collect()
    assert [tuple(r) for r in got] == [(1, 2.5, 0, 0.0, "x"), (2, 0.0, 3, 1.5, None)]
    assert dict(coerce_numeric(df, keep=["keepme"]).dtypes)["n"] == "int"


def test_roc_auc_matches_pair_counting(spark):
    import random

    rng = random.Random(7)
    # Invented scores with many ties and a spread of values.
    rows = [(round(rng.random(), rng.choice([1, 2, 6])), rng.randint(0, 1)) for _ in range(400)]
    got = model.roc_auc(spark.createDataFrame(rows, "s double, is_fraud int"), "s").first()
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert (got["n_pos"], got["n_neg"]) == (len(pos), len(neg))
    assert got["auc"] == pytest.approx(won / (len(pos) * len(neg)))


def test_totals_below_with_many_buckets(spark):
    rows = [(g, v, (7 * v + g) % 5) for g in (0, 1) for v in range(150)]
    df = spark.createDataFrame(rows, "g int, v int, n int")
    got = totals_below(df, "g", "v", ["n"], buckets=16).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.below_n == sum(n for g, v, n in rows if g == r.g and v < r.v)
        assert r.all_n == sum(n for g, _, n in rows if g == r.g)
