"""Catalogue parsing, selection and the two price rules (worked cases)."""

from decimal import Decimal

from shedlab.operators import pricing as P

RAW = "product_id bigint, name string, tests_text string, recessives_text string, pricing_text string, threshold int, price decimal(12,2)"
SUBS = "submission_id bigint, product_id bigint, specimen_no int, specimen_id string, genetics string, tests array<string>, preset string"
SIX = "Albino\n  Clown \n\nPied\n0\nGhost\r\nLesser\nMojave"


def catalog(spark):
    raw = spark.createDataFrame(
        [(1, "Panel", SIX, "Albino\nClown", "1=30, 2=40, junk, 5=90, 1=35", 4, Decimal("0")),
         (2, "Kit", "", None, "", None, Decimal("12.00")),
         (3, "One", "Solo", "", "1=30", 1, Decimal("30"))],
        RAW,
    )
    return P.build_catalog(raw)


def test_build_catalog(spark):
    c = {r.product_id: r for r in catalog(spark).collect()}
    assert c[1].tests == ["Albino", "Clown", "Pied", "Ghost", "Lesser", "Mojave"]
    assert [(t.n, t.price) for t in c[1].tiers] == [(1, Decimal("35.00")), (2, Decimal("40.00")), (5, Decimal("90.00"))]
    assert c[1].full_price == Decimal("90.00")
    assert c[2].tests == [] and c[2].recessives == [] and c[2].full_price is None
    flags = {r.product_id: r for r in P.classify_products(catalog(spark)).collect()}
    assert flags[1].panel_enabled and flags[1].has_presets and flags[1].quantity_locked and not flags[1].price_visible
    assert not flags[2].panel_enabled and flags[2].price_visible


def picks(spark, n):
    tests = ["Albino", "Clown", "Pied", "Ghost"][:n]
    return spark.createDataFrame([(n, 1, 1, "A1", "", tests, None)], SUBS)


def test_charged_and_quoted_prices(spark):
    cat = catalog(spark)
    expected = {  # n: charged, quoted, quoted count, per test
        0: ("0.00", "0.00", 0, "0.00"),
        1: ("35.00", "35.00", 1, "35.00"),
        2: ("40.00", "40.00", 2, "20.00"),
        3: ("90.00", "0.00", 3, "0.00"),
        4: ("90.00", "90.00", 6, "15.00"),
    }
    for n, (charged, quoted, count, per) in expected.items():
        sel = P.apply_presets(P.match_tests(picks(spark, n), cat), cat)
        c = P.price_specimens(sel, cat).first()
        q = P.quote_specimens(sel, cat).first()
        assert c.n == n and c.charged == Decimal(charged)
        assert (q.quoted, q.quoted_count, q.per_test) == (Decimal(quoted), count, Decimal(per))


def test_match_ignores_case_and_keeps_catalogue_order(spark):
    cat = catalog(spark)
    subs = spark.createDataFrame([(1, 1, 1, "A", "", ["pied", "ALBINO", "nope", "Pied"], None)], SUBS)
    m = P.match_tests(subs, cat).first()
    assert m.matched == ["Albino", "Pied"] and m.unknown == 1


def test_presets(spark):
    cat = catalog(spark)
    rows = [(1, 1, 1, "A", "", ["pied"], "all"), (2, 1, 1, "A", "", None, "recessive"), (3, 1, 1, "A", "", ["pied"], "none"),
            (4, 3, 1, "A", "", ["other"], None), (5, 1, 1, "A", "", ["pied"], "ALL")]
    sel = {r.submission_id: r.selected for r in P.apply_presets(P.match_tests(spark.createDataFrame(rows, SUBS), cat), cat).collect()}
    assert sel[1] == ["Albino", "Clown", "Pied", "Ghost", "Lesser", "Mojave"]
    assert sel[2] == ["Albino", "Clown"] and sel[3] == [] and sel[4] == ["Solo"] and sel[5] == ["Pied"]


def test_validation_and_line_items(spark):
    cat = catalog(spark)
    rows = [
        (1, 1, 1, " <b>A1</b> ", "het  x", ["Pied"], None),
        (1, 1, 2, "B2", "", ["Clown", "Pied"], None),
        (1, 1, 2, "B2", "", ["Clown", "Pied"], None),  # a double post
        (2, 1, 1, "  ", "", [], None),
    ]
    priced = P.price_specimens(P.apply_presets(P.match_tests(spark.createDataFrame(rows, SUBS), cat), cat), cat)
    v = {r.submission_id: r for r in P.validate_submissions(priced, cat).collect()}
    assert v[1].specimens == 2 and not v[1].rejected and not v[1].blank_id and not v[1].no_total
    assert v[2].rejected and v[2].blank_id and v[2].no_total
    items = P.build_line_items(priced, P.validate_submissions(priced, cat), cat).collect()
    assert len(items) == 1 and items[0].unit_price == Decimal("75.00")
    assert [(s.id, s.genetics, s.tests, s.price) for s in items[0].panel] == [
        ("A1", "het x", ["Pied"], Decimal("35.00")), ("B2", "", ["Clown", "Pied"], Decimal("40.00"))]


def test_cart_lines(spark):
    cart = spark.createDataFrame(
        [("a", 1, 1, Decimal("75.00")), ("b", 2, 3, None), ("c", 2, 0, None), ("d", 99, 1, None)],
        "cart_key string, product_id bigint, quantity int, custom_total_price decimal(12,2)",
    )
    got = {r.cart_key: (r.unit_price, r.subtotal) for r in P.cart_lines(cart, catalog(spark)).collect()}
    assert got == {"a": (Decimal("75.00"), Decimal("75.00")), "b": (Decimal("12.00"), Decimal("36.00"))}


def test_legacy_price_split(spark):
    text = "SNAKES/TESTS<br />Snake Identifier(User Defined) A1<br />Pick 3 Tests A, B, C 60<br />Known Genetics het Z" \
           "<br />Snake Identifier(User Defined) B2<br />Select Test (Pied) 0<br />Snake Identifier(User Defined) A1" \
           "<br />Select Test (Clown) 30"
    df = spark.createDataFrame([("k", text)], "cart_key string, text string")
    rows = P.allocate_legacy_prices(df).orderBy("specimen_no", "line_pos", "item_pos").collect()
    # A repeated identifier replaces its earlier lines but keeps its place.
    assert [(r.specimen_no, r.identifier, r.test, r.share) for r in rows] == [
        (1, "A1", "Clown", 30.0), (2, "B2", "Select Test (Pied) 0", None)]
    single = spark.createDataFrame([("k", "SNAKES/TESTS<br />Snake Identifier(User Defined) A1<br />Pick 3 Tests A, B, C 60")],
                                   "cart_key string, text string")
    assert [(r.test, r.share) for r in P.allocate_legacy_prices(single).orderBy("item_pos").collect()] == [
        ("A", 20.0), ("B", 20.0), ("C", 20.0)]
