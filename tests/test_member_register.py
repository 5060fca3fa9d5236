"""The clean register, its reports and linked registrations on small made-up rows worked out by hand."""

import datetime as dt
import unicodedata
from decimal import Decimal

from martforge.plans import duplicate_members, member_mart, member_register
from martforge.sources.storage import MartStore
from martforge.sources.tables import read_table
from tests.compare import data_dir, diff
from tests.rows import frame

DAY = dt.date(2020, 5, 1)
SPLIT = unicodedata.normalize("NFD", "Málaga")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_details_that_rows_agree_on_are_kept(spark):
    raw = frame(spark, "shop_members", [
        (1, " Man\t", 30, SPLIT + "\n", DAY), (1, "man", None, "MÁLAGA", DAY), (1, "man", None, "MÁLAGA", DAY),
        (2, "woman", 40, "seoul", DAY), (2, "woman", 50, "busan", DAY), (2, None, 40, "seoul", None),
        (3, " ", None, "", None)])
    register = member_register.clean_register(raw)
    assert rows(register) == [(1, "man", 30, "málaga", DAY, False), (2, "woman", None, None, DAY, True), (3, None, None, None, None, False)]
    assert rows(member_register.rows_for_review(raw, register)) == rows(raw.where("mem_no = 2"))
    assert member_register.clean_register(raw.limit(0)).count() == 0


def test_register_and_review_are_stored(spark):
    root = data_dir("odd")
    register = member_register.run_member_register_clean(spark, root)
    store = MartStore.for_source(spark, root)
    raw = read_table(spark, root, "shop_members")
    assert store.read(member_register.REGISTER_TABLE).count() == register.count() == raw.select("mem_no").distinct().count()
    review = store.read(member_register.REVIEW_TABLE)
    assert 0 < review.count() < raw.count()
    assert review.select("mem_no").distinct().count() == register.where("conflict").count()


def test_year_report_loses_no_order(spark):
    register = frame(spark, "shop_members", [(1, "man", 30, "a", DAY), (2, "man", 30, "a", DAY), (3, None, 30, None, DAY)])
    orders = frame(spark, "shop_orders", [
        (1, 1, DAY, 1, 1, Decimal(10)), (2, 1, DAY, 1, 1, None), (3, 2, DAY, 1, 1, None), (4, None, DAY, 1, 1, Decimal(5)),
        (5, 99, DAY, 1, 1, Decimal(7)), (6, 1, dt.date(2021, 1, 1), 1, 1, Decimal(100))])
    report = member_register.year_report(member_mart.member_mart(register, orders, 2020), orders, 2020)
    assert rows(report) == sorted([("man", "a", 2, 1, 3, Decimal("10.00")), (None, None, 1, 0, 2, Decimal("12.00"))], key=str)


def test_refresh_turns_late_buyers_into_purchasers(spark):
    members = frame(spark, "shop_members", [(1, "man", 30, "a", DAY), (2, "man", 30, "a", DAY), (2, "man", 30, "b", DAY), (3, "man", 30, "a", DAY)])
    early = frame(spark, "shop_orders", [(1, 1, DAY, 1, 1, Decimal(10)), (2, 3, DAY, 1, 1, Decimal(1))])
    late = frame(spark, "shop_orders", [(3, 2, DAY, 1, 1, Decimal(4)), (3, 2, DAY, 1, 1, Decimal(4)), (4, 3, DAY, 1, 1, None), (5, None, DAY, 1, 1, Decimal(9))])
    every = early.union(late)
    updated = member_mart.refresh_member_mart(member_mart.member_mart(members, early), every, late)
    assert {(r.mem_no, r.order_counts, r.purchased, r.refreshed) for r in updated.collect()} == {
        (1, 1, "purchaser", False), (2, 2, "purchaser", True), (3, 2, "purchaser", True)}
    extra, missing = diff(updated.drop("refreshed").collect(), member_mart.member_mart(members, every).collect())
    assert not extra and not missing


def test_registrations_of_one_person_are_linked(spark):
    """Invented people; the first four registrations are one person's."""
    people = [(1, "Mina Castellan", "1980-01-01", "111"), (2, "mina castelan", "1980-01-01", "222"), (3, "Mina Castellan", "1991-02-03", "222"),
              (4, "Mnia Castellan ", "1980-01-01", None), (5, "Mina Castellan", "1970-07-07", "555"), (6, "Otto Brandeis", "1980-01-01", "111"),
              (7, None, "1980-01-01", "111"), (8, "Mina Castellan", None, None), (8, "Mina Castellan", None, None)]
    shared = [(100 + i, "Mina Castellan", None, "000") for i in range(30)]
    table = spark.createDataFrame(people + people[:2] + shared, "mem_no long, name string, birth_date string, phone string").selectExpr(
        "mem_no", "name", "cast(birth_date as date) as birth_date", "phone")
    assert rows(duplicate_members.duplicate_links(table)) == [(2, 1), (3, 2), (4, 1)]
    assert duplicate_members.duplicate_links(table.limit(0)).count() == 0
