"""Customer entity resolution on hand-made codes; closure model on held-out months."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F

from loanbook.plans import customers, models
from loanbook.sources.readers import TableFolder


def test_spellings_of_one_customer_form_one_entity(spark):
    # Customer codes below are made up for the test.
    rows = [
        (1, " ORVAFLT", " 1"),
        (2, "orvaflt", "1"),
        (3, "ORVAFLT HOLDINGS (PTY) LTD", "001"),
        (4, "ÖRVAFLT", "1 "),
        (5, "ORVAFLX", "1"),
        (6, "ORVAFLT", "2"),
        (7, None, "1"),
        (1, " ORVAFLT", " 1"),
    ]
    raw = spark.createDataFrame(rows, "acnod121 bigint, clcad121 string, clcnd121 string")
    out = {(r.clcad121, r.clcnd121): r for r in customers.resolve_customers(raw).collect()}
    same = [out[(" ORVAFLT", " 1")], out[("orvaflt", "1")], out[("ORVAFLT HOLDINGS (PTY) LTD", "001")],
            out[("ÖRVAFLT", "1 ")]]
    assert len({r.entity_key for r in same}) == 1
    assert all(r.entity_codes == 4 and r.entity_accounts == 4 and r.entity_rows == 5 for r in same)
    assert out[("ORVAFLX", "1")].entity_key != same[0].entity_key
    assert out[("ORVAFLT", "2")].entity_key != same[0].entity_key
    assert out[(" ORVAFLT", " 1")].code_rows == 2
    assert len(out) == 6


def test_whole_names_count_and_missing_names_stay_apart(spark):
    # Customer codes below are made up for the test.
    names = ["VAN DER MERWE", "van der  merwe", "VAN WYK", "VAN DER WALT", "", "  ", "NOT SPECIFIED", "Not specified"]
    raw = spark.createDataFrame([(i, n, "1") for i, n in enumerate(names)], "acnod121 bigint, clcad121 string, clcnd121 string")
    keys = {r.clcad121: r.entity_key for r in customers.resolve_customers(raw).collect()}
    assert keys["VAN DER MERWE"] == keys["van der  merwe"]
    assert len(set(keys.values())) == len(names) - 1


def test_missing_dates_are_features_of_their_own(spark):
    folder = data_dir("sf0.001")
    t = TableFolder(folder)
    ages = models.account_snapshots(t.raw_accounts(spark), t.supplement(spark)).agg(F.min("age_months"), F.max("months_to_expiry"), F.min("open_date_known")).first()
    assert ages[0] > -1000 and ages[1] < 10000 and ages[2] == 0


def test_accent_table_pairs_up():
    assert len(customers.ACCENTED) == len(customers.UNACCENTED)


def test_closure_model_beats_chance_on_held_out_months(spark):
    t = TableFolder(data_dir("sf0.01"))
    auc = models.holdout_auc(t.raw_accounts(spark), t.supplement(spark))
    assert auc > 0.6, auc


def test_closure_scores_cover_active_accounts_of_last_date(spark):
    folder = data_dir("sf0.001")
    scores = models.closure_propensity_model(spark, folder)
    raw = TableFolder(folder).raw_accounts(spark)
    assert scores.filter((F.col("closure_probability") < 0) | (F.col("closure_probability") > 1)).count() == 0
    last = raw.agg(F.max("enceladus_info_date")).first()[0]
    active = raw.filter((F.col("enceladus_info_date") == last) & F.col("acstd121").isin(1, 9)
                        & F.col("acnod121").isNotNull()).select("acnod121").distinct().count()
    assert scores.select("acnod121").distinct().count() <= active
    assert scores.count() == scores.select("acnod121").distinct().count()
