"""What staff and customers see of an order: specimens, reports and checks (worked cases)."""

from decimal import Decimal

import pytest

from shedlab.operators import exports, normalize, pricing, results, typed
from shedlab.plans import export_jobs
from shedlab.sources.store import write_store
from tests.helpers import post, ser_calc, ser_panel, store
from tests.test_pricing import catalog

MARKER = "Snake Identifier(User Defined)"
# One specimen with two test lists, so that their first tests share a result key.
CALC_77 = [(MARKER, "A1"), ("Known Genetics", "het X"), ("Pick 3 Tests", "(Pied, Clown) 40"), ("Colour", "red"),
           ("Colour", " blue "), ("colour", "x"), ("Comment", "hi"), ("Add Secondary Test For Same Shed", "(Ghost) 10")]


@pytest.fixture(scope="module")
def shop(spark):
    meta = [
        (1, 77, "_product_id", "4403"), (2, 77, "ccb_calculator", ser_calc(CALC_77)), (3, 77, "_sub_test_result_1_1", "Negative"),
        (4, 79, "_product_id", "1"), (5, 79, "snakes_panel", ser_panel([("S1", "het A", ["Pied", "Clown"], "40"), ("S2", "", [], "0")])),
        (6, 79, "_line_total", "40"), (7, 79, "_sub_test_result_1_0", "Homozygous"),
        (8, 80, "_product_id", "1"), (9, 80, "snakes_panel", ser_panel([("S3", "", ["Pied"], "35")])), (10, 80, "_line_total", "30"),
    ]
    items = [(77, "Old", "line_item", 500), (79, "Panel", "line_item", 501), (80, "Panel", "line_item", 501)]
    return store(spark, posts=[post(500), post(501)], postmeta=[(1, 501, "_customer_user", "9")], items=items, itemmeta=meta)


@pytest.fixture(scope="module")
def shop_folder(shop, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop") / "tables")
    write_store(shop, folder)
    return folder


def test_panel_specimens_are_described_in_three_rows(shop):
    found = pricing.describe_specimens(typed.decoded_line_items(shop)).filter("item_id = 79").collect()
    assert sorted((r.specimen_no, r.name, r.value) for r in found) == [
        (1, "Snake #1 ID", "S1"), (1, "Snake #1 Known Genetics", "het A"), (1, "Snake #1 Selected Tests", "Pied, Clown"),
        (2, "Snake #2 ID", "S2"), (2, "Snake #2 Known Genetics", ""), (2, "Snake #2 Selected Tests", "")]


def test_last_value_of_an_attribute_wins(shop):
    found = normalize.specimen_attributes(normalize.Normalized(shop, materialize=None).grouped).collect()
    assert {(r.item_id, r.specimen_no, r.label): r.value for r in found} == {
        (77, 1, "Known Genetics"): "het X", (77, 1, "Colour"): " blue ", (77, 1, "colour"): "x"}


def test_specimen_meta_shows_items_with_a_first_specimen(spark):
    meta = [(1, 5, "Snake #1 ID", None), (2, 5, "Snake #1 ID", "A"), (3, 5, "My Known Genetics", "x"), (4, 5, "snakes_panel", "x"), (5, 5, None, "x"),
            (6, 6, "Snake #2 ID", "B"), (7, 6, "Selected Tests", "B")]
    found = typed.specimen_display_meta(store(spark, itemmeta=meta).itemmeta)
    assert found.columns == ["meta_id", "order_item_id", "meta_key", "meta_value"]
    assert sorted(map(tuple, found.collect())) == meta[:3]


def test_submissions_with_too_many_tests_are_flagged(spark):
    rows = [(1, 1, "A", None, 10), (2, 1, "A", None, 11), (3, 1, "A", "recessive", 2), (4, 1, "A", "recessive", 3), (5, 3, "A", None, 11)]
    priced = spark.createDataFrame([(*r, Decimal(1)) for r in rows], "submission_id bigint, product_id bigint, specimen_id string, preset string, n int, charged decimal(12,2)")
    found = {r.submission_id: (r.too_many, r.over_recessive) for r in pricing.validate_submissions(priced, catalog(spark)).collect()}
    assert found == {1: (False, False), 2: (True, False), 3: (False, False), 4: (False, True), 5: (False, False)}


def test_totals_that_disagree_are_listed(spark, shop):
    totals = spark.createDataFrame([(79, 40.0), (80, 30.0)], "item_id bigint, stored double")
    items = typed.decoded_line_items(shop)
    found = pricing.reconcile_item_totals(items, catalog(spark), totals)
    assert [tuple(r) for r in found.collect()] == [(80, 1, Decimal(30), Decimal(35), Decimal(35))]
    unknown = pricing.reconcile_item_totals(items, catalog(spark), totals.filter("item_id = 80"))
    assert {r.item_id: r.stored for r in unknown.collect()} == {79: None, 80: Decimal(30)}


def test_report_lists_attributes_sections_and_tests_in_order(spark, shop_folder):
    lines = export_jobs.result_report_lines(spark, shop_folder).orderBy("order_id", "line_no").collect()
    assert [(r.line_type, r.label, r.value) for r in lines if r.order_id == 500] == [
        ("specimen", "Snake ID", "A1"), ("attribute", "Known Genetics", "het X"), ("attribute", "Colour", " blue "), ("attribute", "colour", "x"),
        ("section", "3 Tests (2)", ""), ("test", "Pied", ""), ("test", "Clown", "Negative"), ("section", "Secondary Test (1)", ""), ("test", "Ghost", "")]
    assert [(r.item_id, r.specimen_no, r.label, r.value) for r in lines if r.order_id == 501] == [
        (79, 1, "Snake ID", "S1"), (79, 1, "Known Genetics", "het A"), (79, 1, "Pied", "Homozygous"), (79, 1, "Clown", ""),
        (79, 2, "Snake ID", "S2"), (79, 2, "Known Genetics", ""), (80, 1, "Snake ID", "S3"), (80, 1, "Known Genetics", ""), (80, 1, "Pied", "")]


def test_customers_see_their_tests_with_results(shop):
    views = normalize.Normalized(shop, materialize=None)
    status = results.test_status(views.tests(), results.current_results(shop.itemmeta))
    found = exports.customer_results_view(typed.read_typed_orders(shop), views.specimens(), status).filter("order_id = 501").collect()
    assert sorted((r.customer_id, r.item_id, r.specimen_id, r.test, r.result, r.state) for r in found) == [
        (9, 79, "S1", "Clown", "", "Pending"), (9, 79, "S1", "Pied", "Homozygous", "Complete"), (9, 80, "S3", "Pied", "", "Pending")]
