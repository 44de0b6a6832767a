"""Rule verdicts, normalization and pricing on small frames built here (all values made up)."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import make_feed, order
from orderlens.functions.numbers import divide_half_even, parse_decimal, rate_half_up
from orderlens.operators.normalize import normalized_orders
from orderlens.operators.pricing import price_orders
from orderlens.operators.quality import (
    RULES,
    accepted_lines,
    accepted_only,
    accepted_orders,
    first_valid_accepted,
    issue_counts,
    quality_rates,
    rejected_orders,
    tag_lines,
)
from orderlens.operators.normalize import normalize_lines
from orderlens.operators.report import run_summary
from orderlens.operators.summaries import four_summaries


def tag(spark, rows):
    return tag_lines(normalize_lines(make_feed(spark, rows)))


def reasons(spark, rows):
    return {r.line_id: list(r.reasons) for r in tag(spark, rows).select("line_id", "reasons").collect()}


def test_three_orders_give_the_figures_worked_out_by_hand(spark):
    rows = [
        order("A7", product_name=" Oolong ", status="SHIPPED"),  # 4 x 6.35 = 25.40
        order("A8", order_date="2024-11-30", customer_id="K0816", product_id="T-78", product_name="Kettle",
              category="Ware", quantity="1", unit_price="31.10", status="pending"),
        order("A9", order_date="2024-11-02", quantity="2"),  # 2 x 6.35 = 12.70
    ]
    tagged = tag(spark, rows)
    priced = price_orders(accepted_lines(tagged))
    summary = run_summary(tagged, priced, four_summaries(priced), "r1", "s", "e", 1.75, "feed").first()
    assert summary.valid_orders == 3 and summary.rejected_records == 0
    assert summary.gross_revenue == Decimal("69.20")
    assert summary.total_sales_revenue == Decimal("38.10")
    assert summary.recognized_revenue_rate == 0.5506
    assert summary.average_order_value == Decimal("19.05")
    assert summary.unique_customers == 2
    assert summary.best_selling_product == "Oolong"
    assert summary.highest_revenue_customer == "K0815"
    assert summary.monthly_revenue == {"2024-09": Decimal("25.40"), "2024-11": Decimal("12.70")}
    assert summary.order_status_distribution == {"shipped": 1, "pending": 1, "completed": 1}
    assert summary.issue_counts == {}
    assert summary.duration_seconds == 1.75


def test_numbers_stay_exact(spark):
    texts = ["2.0000000000000000001", "2.0000000000000000000", "5e-18", "50e-19", "5e-19", "0e-40", "1.5e3", "5.", ".5", ".", "-.5e1"]
    values = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_decimal(F.col("t")).alias("v")).collect()
    assert [r.v for r in values] == [None, 2, Decimal("5e-18"), Decimal("5e-18"), None, 0, 1500, 5, Decimal("0.5"), None, -5]
    rate = spark.range(1).select(rate_half_up(F.lit(5789511), F.lit(10000019))).first()[0]
    assert rate == 0.5789
    total = 3 * 3002399751580331
    assert spark.range(1).select(divide_half_even(F.lit(total), F.lit(3))).first()[0] == total // 3


def test_accepted_lines_agree_with_the_full_verdicts(spark):
    rows = [order("B1", quantity="x"), order("B1"), order("B2"), order("B2"), order(None), order(None), order("B3", status="lost")]
    lines = normalize_lines(make_feed(spark, rows))
    assert [r.line_id for r in accepted_only(lines).collect()] == [r.line_id for r in accepted_lines(tag_lines(lines)).collect()] == [2]


def test_bad_date_fractional_quantity_and_word_price(spark):
    got = reasons(spark, [order(order_date="mid May", quantity="2.75", unit_price="tbc")])
    assert got[0] == ["invalid_order_date", "invalid_quantity_type", "invalid_unit_price_type"]


def test_exact_copy_breaks_both_duplicate_rules(spark):
    got = reasons(spark, [order("O-1"), order("O-2"), order("O-1")])
    assert got == {0: [], 1: [], 2: ["duplicate_row", "duplicate_order_id"]}


def test_first_line_claims_the_id_even_when_invalid(spark):
    got = reasons(spark, [order("O-1", customer_id=None), order("O-1", quantity="3")])
    assert got[0] == ["missing_customer_id"]
    assert got[1] == ["duplicate_order_id"]


SINGLE_RULE_CASES = [
        ("order_date", "2024-13-07", "invalid_order_date"),
        ("order_date", "2025-02-30", "invalid_order_date"),
        ("order_date", "14/03/2025", "invalid_order_date"),
        ("order_date", "20250314", "invalid_order_date"),
        ("order_date", "2025-03-14 junk", "invalid_order_date"),
        ("order_date", "2025-03-14 25:00:00", "invalid_order_date"),
        ("customer_id", None, "missing_customer_id"),
        ("customer_id", "   ", "missing_customer_id"),
        ("product_id", "n/a", "missing_product_id"),
        ("product_name", "", "missing_product_name"),
        ("category", "NULL", "missing_category"),
        ("country", "NA", "missing_country"),
        ("quantity", "0", "non_positive_quantity"),
        ("quantity", "-1", "non_positive_quantity"),
        ("quantity", "1e19", "invalid_quantity_type"),
        ("quantity", "1d", "invalid_quantity_type"),
        ("quantity", "NaN", "invalid_quantity_type"),
        ("quantity", "two", "invalid_quantity_type"),
        ("unit_price", "-0.01", "negative_unit_price"),
        ("unit_price", "-0.001", "negative_unit_price"),
        ("unit_price", "inf", "invalid_unit_price_type"),
        ("unit_price", "$12.00", "invalid_unit_price_type"),
        ("unit_price", "1,299.00", "invalid_unit_price_type"),
        ("unit_price", "1e400", "invalid_unit_price_type"),
        ("unit_price", "1e17", "invalid_unit_price_type"),
        ("status", "returned", "unsupported_status"),
        ("status", "canceled", "unsupported_status"),
        ("status", None, "unsupported_status"),
        ("order_id", " ", "missing_order_id"),
    ]


def test_each_value_breaks_exactly_its_rule(spark):
    rows = [{**order(f"O-{i}"), field: value} for i, (field, value, _) in enumerate(SINGLE_RULE_CASES)]
    got = reasons(spark, rows)
    for i, (field, value, rule) in enumerate(SINGLE_RULE_CASES):
        assert got[i] == [rule], (field, value, got[i])


def test_negative_fraction_breaks_both_quantity_rules(spark):
    assert reasons(spark, [order(quantity="-1.5")])[0] == ["invalid_quantity_type", "non_positive_quantity"]


ACCEPTED_CASES = [
        ("quantity", "2.0"),
        ("quantity", " 2 "),
        ("unit_price", "0"),
        ("unit_price", "-0.004e0"),
        ("order_date", "2025-03-14 10:22:05"),
        ("order_date", "2025-3-4T1:2:3"),
        ("status", "　Shipped\t"),
        ("country", " NA "),
    ]


def test_edge_values_that_pass(spark):
    rows = [{**order(f"O-{i}"), field: value} for i, (field, value) in enumerate(ACCEPTED_CASES)]
    got = reasons(spark, rows)
    for i, (field, value) in enumerate(ACCEPTED_CASES):
        expected = ["negative_unit_price"] if value == "-0.004e0" else []
        assert got[i] == expected, (field, value, got[i])


def test_normalized_values(spark):
    feed = make_feed(spark, [order(order_id=" SO-1 ", order_date="2025-03-14 10:22:05", quantity="2.0",
                                   unit_price="1.005", status=" Shipped", country=" NA ", sales_channel=" web ",
                                   customer_id="C0007")])
    row = normalized_orders(feed).first()
    assert row.order_id == "SO-1"
    assert row.order_date == datetime.date(2025, 3, 14)
    assert row.quantity == Decimal("2")
    assert row.unit_price == Decimal("1.005")
    assert row.status == "shipped"
    assert row.country == "NA"
    assert row.sales_channel == " web "
    assert row.customer_id == "C0007"


def test_price_rounds_half_up_before_multiplying(spark):
    tagged = tag(spark, [order(quantity="3", unit_price="1.005"), order("O-2", quantity="3", unit_price="0.1")])
    priced = {r.order_id: r for r in price_orders(accepted_lines(tagged)).collect()}
    assert priced["O-1"].unit_price_cents == 101 and priced["O-1"].gross_revenue_cents == 303
    assert priced["O-2"].gross_revenue_cents == 30
    assert priced["O-1"].gross_revenue == Decimal("3.03")


def test_pending_and_cancelled_keep_zero_revenue(spark):
    tagged = tag(spark, [order("O-1", status="pending"), order("O-2", status="cancelled"), order("O-3", status="shipped")])
    priced = {r.order_id: r.sales_revenue_cents for r in price_orders(accepted_lines(tagged)).collect()}
    assert priced == {"O-1": 0, "O-2": 0, "O-3": 2540}


def test_accepted_and_rejected_split_every_line_once(spark):
    rows = [order("O-1"), order("O-1"), order(None), order("O-2", quantity="x"), order("O-3")]
    tagged = tag(spark, rows)
    acc = {r.line_id for r in accepted_orders(tagged).collect()}
    rej = {r.line_id: r.rejection_reasons for r in rejected_orders(tagged).collect()}
    assert acc == {0, 4}
    assert rej == {1: "duplicate_row;duplicate_order_id", 2: "missing_order_id", 3: "invalid_quantity_type"}


def test_issue_counts_omit_unbroken_rules(spark):
    counts = {r.reason: r.lines for r in issue_counts(tag(spark, [order("O-1"), order("O-1", quantity="0")])).collect()}
    assert counts == {"duplicate_order_id": 1, "non_positive_quantity": 1}


def test_all_rejected_is_a_run_with_zero_totals(spark):
    tagged = tag(spark, [order(quantity="0")])
    priced = price_orders(accepted_lines(tagged))
    row = run_summary(tagged, priced, four_summaries(priced), "r", "s", "e", 0.0, "x").first()
    assert row.valid_orders == 0 and row.rejected_records == 1
    assert row.gross_revenue == Decimal("0.00") and row.recognized_revenue_rate == 0.0
    assert row.best_selling_product is None and row.highest_revenue_customer is None
    assert row.monthly_revenue == {} and row.order_status_distribution == {}
    assert row.average_order_value == Decimal("0.00")


def test_first_valid_rule_lets_a_later_valid_line_win(spark):
    lines = normalize_lines(make_feed(spark, [order("O-1", quantity="0"), order("O-1", quantity="4"), order("O-1")]))
    got = [(r.line_id, r.quantity) for r in first_valid_accepted(lines).collect()]
    assert got == [(1, 4)]


def test_rates_round_half_up_on_exact_ties(spark):
    df = spark.createDataFrame([(1, 160), (3, 160), (0, 0), (2, 3)], "n long, d long")
    got = [r.r for r in df.select(rate_half_up(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [0.0063, 0.0188, 0.0, 0.6667]


def test_average_rounds_half_to_even(spark):
    df = spark.createDataFrame([(5, 2), (7, 2), (10, 4), (1, 0)], "t long, c long")
    got = [r.v for r in df.select(divide_half_even(F.col("t"), F.col("c")).alias("v")).collect()]
    assert got == [2, 4, 2, None]


def test_quality_rates(spark):
    row = quality_rates(tag(spark, [order("O-1"), order("O-1"), order("O-2")])).first()
    assert (row.total_records, row.valid_records, row.invalid_records) == (3, 2, 1)
    assert (row.acceptance_rate, row.rejection_rate) == (0.6667, 0.3333)


def test_rule_order_is_fixed():
    assert RULES[0] == "duplicate_row" and RULES[-1] == "unsupported_status" and len(RULES) == 14
