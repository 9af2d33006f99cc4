"""Normalisation of the three payload generations (worked cases)."""

from decimal import Decimal

from shedlab.operators import normalize as N
from shedlab.operators import typed
from tests.helpers import ser_calc, ser_panel, store

MARKER = "Snake Identifier(User Defined)"

# Calculator rows of item 77: a header, a padded marker, a '0' marker with a
# test under it, a second specimen and a repeated first identifier.
ITEM_77 = [
    ("SNAKES/TESTS", ""),
    (MARKER, " A1 "),
    ("Select Test", "(Albino) 30"),
    (MARKER, "0"),
    ("Select Test", "(Lost) 30"),
    (MARKER, "B2"),
    ("Pick 3 Tests", "(Pied, , Clown) 40"),
    (MARKER, "A1"),
    ("Add Secondary Test For Same Shed", "(Ghost) 10"),
]


def legacy_store(spark, extra_meta=()):
    meta = [
        (1, 77, "_product_id", "4403"),
        (2, 77, "ccb_calculator", ser_calc(ITEM_77)),
        (3, 78, "_product_id", "5593"),
        (4, 78, "ccb_calculator", ser_calc([(MARKER, "Z9"), ("Known Genetics", " het X "), ("Select Test", "(Y) 35")], 5593)),
        (5, 79, "_product_id", "1020"),
        (6, 79, "snakes_panel", ser_panel([("<i>S1</i>", "het%20A", ["Pied", "Clown"], "40"), ("S1", "", [], "0")])),
        (7, 79, "ccb_calculator", ser_calc([(MARKER, "ignored"), ("Select Test", "(Q) 1")])),
        *extra_meta,
    ]
    items = [(77, "Panel", "line_item", 500), (78, "Sexing", "line_item", 500), (79, "Panel", "line_item", 501),
             (80, "Ship", "shipping", 501)]
    return store(spark, items=items, itemmeta=meta)


def test_legacy_grouping_and_worklist_tests(spark):
    norm = N.Normalized(legacy_store(spark), materialize=None)
    grouped = {(r.item_id, r.entry_pos): (r.specimen_no, r.specimen_id) for r in norm.grouped.collect()}
    assert grouped[(77, 1)] == (1, "A1")
    assert (77, 0) not in grouped and (77, 3) not in grouped and (77, 4) not in grouped
    assert grouped[(77, 7)] == (1, "A1") and grouped[(77, 8)] == (1, "A1")
    tests = {
        (r.kind, r.specimen_no, r.slot, r.entry_pos): r.test
        for r in norm.legacy_tests("worklist").filter("item_id = 77").collect()
    }
    assert tests == {("M", 1, 0, 2): "Albino", ("S", 2, 0, 6): "Pied", ("S", 2, 2, 6): "Clown", ("S", 1, 0, 8): "Ghost"}


def test_panel_wins_and_implied_sex_test(spark):
    norm = N.Normalized(legacy_store(spark), materialize=None)
    rows = norm.tests().collect()
    by_item = {}
    for r in rows:
        by_item.setdefault(r.item_id, []).append(r)
    assert {r.format for r in by_item[79]} == {"panel"}
    assert sorted((r.specimen_no, r.slot, r.test) for r in by_item[79]) == [(1, 0, "Pied"), (1, 1, "Clown")]
    assert by_item[79][0].specimen_id == "S1"
    implied = [r for r in by_item[78] if r.test_type == "implied"]
    assert [(r.kind, r.slot, r.test) for r in implied] == [("M", 0, "Colubrid Sex")]
    assert 80 not in by_item
    specs = {(r.item_id, r.specimen_no): (r.specimen_id, r.genetics) for r in norm.specimens().collect()}
    assert specs[(79, 2)] == ("S1", "") and specs[(79, 1)] == ("S1", "hetA")
    assert specs[(78, 1)] == ("Z9", " het X ")


def test_sheet_profile_cleaning(spark):
    rows = [(MARKER, "A"), ("Select Test", "(Albino) ($30.00) 30"), ("Pick 3 Tests", "(Pied, , (Clown)) [$5] 40")]
    s = store(spark, items=[(1, "P", "line_item", 9)], itemmeta=[(1, 1, "ccb_calculator", ser_calc(rows))])
    norm = N.Normalized(s, materialize=None)
    got = sorted((r.kind, r.slot, r.test) for r in norm.legacy_tests("sheet").collect())
    assert got == [("M", 0, "Albino"), ("S", 0, "Pied"), ("S", 2, "Clown")]


FORM = [
    (10, "_gravity_forms_history", "a:0:{}"),
    (11, "Select Test", "(Early) ($5.00)"),
    (12, MARKER, "A1"),
    (13, "Select Test", "(Albino) ($30.00)"),
    (14, "Add More Snakes/Tests.", "Yes"),
    (15, MARKER, "B2"),
    (16, "Add Secondary Test", "(Pied, Clown) ($1,200.00) ($5.50)"),
    (17, MARKER, "A1"),
    (18, "Known Genetics", "het Ghost"),
    (19, "_sub_test_result_1_0", "Negative"),
]


def form_store(spark, extra=()):
    meta = [(mid, 5, key, val) for mid, key, val in FORM] + [(1, 5, "_product_id", "1020"), *extra]
    return store(spark, items=[(5, "Boa", "line_item", 9)], itemmeta=meta)


def test_form_totals_and_upgrade(spark):
    s = form_store(spark)
    items = typed.decoded_line_items(s)
    assert N.form_totals(items, s.itemmeta).first().form_total == Decimal("40.50")
    rows = N.upgrade_form_items(items, s.itemmeta).orderBy("entry_pos").collect()
    assert [(r.label, r.value) for r in rows] == [
        ("SNAKES/TESTS", ""),
        ("Select Test", "(Early) ($5.00)"),
        (MARKER, "A1"),
        ("Select Test", "(Albino) ($30.00)"),
        (MARKER, "A1"),
        ("Known Genetics", "het Ghost"),
        (MARKER, "B2"),
        ("Add Secondary Test For Same Shed", "(Pied, Clown) ($1,200.00) ($5.50)"),
    ]
    assert {r.product_id for r in rows} == {1020} and {r.ccb_total for r in rows} == {Decimal("40.50")}


def test_upgrade_is_idempotent(spark):
    s = form_store(spark, extra=[(99, 5, "ccb_calculator", ser_calc([(MARKER, "A1")], 1020))])
    items = typed.decoded_line_items(s)
    assert N.upgrade_form_items(items, s.itemmeta).count() == 0


def test_visible_item_meta_hides_results(spark):
    s = form_store(spark)
    keys = {r.meta_key for r in typed.visible_item_meta(s.itemmeta).collect()}
    assert "_sub_test_result_1_0" not in keys and "Select Test" in keys
