"""Test column expressions against expected values computed in plain Python."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from cartweave.functions import catalog, money, shoppers, text, times
from tests.support.results import frame


def evaluate(spark, values, ddl, expression):
    return [row[0] for row in frame(spark, values, ddl).select(expression).collect()]


def exact_share(amount, part, total):
    if total == 0:
        return None
    share = Fraction(amount) * Fraction(part) / Fraction(total) * 10_000
    units = int(abs(share) + Fraction(1, 2))
    return Decimal(f"{units if share >= 0 else -units}E-4")


def test_prorate_is_exact_at_every_magnitude_and_sign(spark):
    rng = random.Random(1)

    def random_amount():
        return Decimal(rng.randint(-(bound := 10 ** rng.randint(0, 12)), bound)).scaleb(
            -4
        )

    rounding_ties = [("0.0001", "1", "2"), ("-0.0001", "1", "2"), ("0.0001", "1", "-2")]
    just_below_tie = [("0.0001", "49999999.9999", "100000000")]
    cases = [tuple(map(Decimal, case)) for case in rounding_ties + just_below_tie]
    cases += [(random_amount(), random_amount(), random_amount()) for _ in range(3000)]
    ddl = "a decimal(28,4), p decimal(28,4), w decimal(28,4)"
    shares = evaluate(
        spark, cases, ddl, money.prorate(F.col("a"), F.col("p"), F.col("w"))
    )
    assert shares == [exact_share(*case) for case in cases]


def test_positive_special_price_overrides_list_price_even_when_higher(spark):
    prices = [(10, 8), (10, 12), (10, 0), (10, -1), (None, None)]
    ddl = "price decimal(12,4), special_price decimal(12,4)"
    assert evaluate(spark, prices, ddl, catalog.effective_price()) == [8, 12, 10, 10, 0]


def test_assign_cohort_uses_last_character_case_insensitively(spark):
    visitors = [("a7",), ("aF",), ("a0",), ("a7 ",), ("",), (None,)]
    cohorts = evaluate(spark, visitors, "v string", shoppers.assign_cohort("v"))
    assert cohorts == ["control", "control", "treatment", "treatment", None, None]


def test_parse_ids_keeps_only_unsigned_integers(spark):
    cases = {
        "1,2,": [1, 2],
        "1,,x,2": [1, 2],
        " 007 ,7": [7, 7],
        "-1,+2,3.0,4\n,\t5,٦": [],
        f"{'9' * 18},{'9' * 19}": [10**18 - 1],
        "": [],
        None: None,
    }
    parsed = evaluate(spark, zip(cases), "ids string", text.parse_ids("ids"))
    assert parsed == list(cases.values())


def test_replaces_double_spaces_in_single_pass(spark):
    names = [("a  b",), ("a   b",), ("a    b",), ("a\t\tb",), (None,)]
    actual = evaluate(spark, names, "name string", text.replace_double_spaces("name"))
    assert actual == ["a b", "a  b", "a  b", "a\t\tb", None]


def test_contains_ignore_case_treats_wildcards_as_literals(spark):
    names = [("New 100% Pure",), ("1000 pure",)]
    matches = evaluate(
        spark, names, "name string", text.contains_ignore_case("name", "100% PURE")
    )
    assert matches == [True, False]


def test_time_arithmetic_ignores_session_time_zone_dst(spark):
    dst_gap_time = datetime(2017, 3, 12, 2, 30, 15, 999_999)
    midnight = times.timestamp_ntz_lit(datetime(2017, 3, 12))
    result_df = frame(spark, [(dst_gap_time,)], "t timestamp_ntz").select(
        times.hour_start("t"),
        times.seconds_between(midnight, F.col("t")),
        times.business_date("t", timedelta(hours=21, minutes=29)),
        times.week_start(F.to_date("t")),
        times.day_label(F.to_date("t")),
        F.unix_micros(times.as_utc_timestamp("t")),
    )
    assert tuple(result_df.first()) == (
        datetime(2017, 3, 12, 2),
        9015,
        date(2017, 3, 12),
        date(2017, 3, 6),
        "12 Mar 17",
        1_489_285_815_999_999,
    )
