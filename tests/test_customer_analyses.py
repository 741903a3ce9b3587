"""Recommendations, delivery promises, city names, review words and test landings on small tables."""

from __future__ import annotations

import random

from marketlake.plans import insights
from marketlake.plans.fixture import cut_fixture, draw_people
from marketlake.plans.star import build_star
from marketlake.plans.wording import complaint_words, standardise_cities
from marketlake.session import new_work_dir
from marketlake.sources.tablestore import TableStore

from rows import customer, item, order, product, raw_tables


def test_recommendations_do_not_depend_on_how_many_products_count_as_many(spark):
    draw = random.Random(5)
    baskets = {f"o{n}": draw.sample(range(12), draw.randint(1, 5)) for n in range(40)}
    raw = raw_tables(
        spark, raw_customers=[customer(f"c{n}", f"person{n % 9}", n) for n in range(40) if n != 7],
        raw_products=[product(f"p{k:02d}", "cat", k) for k in range(12)],
        raw_orders=[order(o, f"c{o[1:]}", "canceled" if o == "o3" else "delivered", "2023-01-01 10:00:00", n) for n, o in enumerate(baskets)],
        raw_order_items=[item(o, k, 1.0, 1.0, 100 * int(o[1:]) + k, product=f"p{p:02d}") for o, ps in baskets.items() for k, p in enumerate(ps)])
    counted = [set(ps) for o, ps in baskets.items() if o != "o3"]
    want = []
    for person in range(9):
        owned = {p for o, ps in baskets.items() if int(o[1:]) % 9 == person and o not in ("o3", "o7") for p in ps}
        scores = {}
        for a in owned:
            holding = [b for b in counted if a in b]
            for c in set().union(*holding) - owned:
                scores[c] = max(scores.get(c, 0), sum(c in b for b in holding) / len(holding))
        best = sorted(scores, key=lambda c: (-scores[c], c))[:3]
        want += [(f"person{person}", rank, f"p{c:02d}", scores[c]) for rank, c in enumerate(best, 1)]
    for many in (1000, 4, 0):
        assert sorted(map(tuple, insights.recommend_products(build_star(raw), k=3, many=many).collect())) == want
    assert insights.recommend_products(build_star(raw_tables(spark))).count() == 0


def test_promises_follow_the_narrowest_way_with_enough_deliveries(spark):
    days = {"SP": range(1, 11), "RJ": [30], "MG": []}  # days that earlier deliveries to each state took
    past = [(state, n, d) for state, all_days in days.items() for n, d in enumerate(all_days)]
    orders = [order(f"{s}{n}", s, "delivered", "2023-01-01 10:00:00", n, delivered=f"2023-01-{1 + d:02d} 09:00:00") for s, n, d in past]
    orders += [order(f"new{s}", s, "shipped", "2023-09-01 00:00:00", 50) for s in days]
    orders += [order("late", "SP", "delivered", "2023-08-31 10:00:00", 60, delivered="2023-10-20 10:00:00"),
               order("lost", "nobody", "shipped", "2023-09-02 00:00:00", 61)]
    raw = raw_tables(spark, raw_customers=[customer(s, s, n, state=s) for n, s in enumerate(days)], raw_orders=orders)
    star = build_star(raw)
    promised = dict(map(tuple, insights.promise_delivery(star, least=10).collect()))
    assert promised == {"newSP": 9, "newRJ": 10, "newMG": 10, "lost": 10}
    assert dict(map(tuple, insights.promise_delivery(star, least=1).collect())) == promised | {"newRJ": 30}
    assert set(dict(map(tuple, insights.promise_delivery(star, cutoff="2022-01-01").collect())).values()) == {None}


def test_spellings_share_a_standard_name(spark):
    cities = ["SÃO PEDRO ", "sao pedro", "são  pedro / SP", "são pedro", "são-pedro", "d'oeste", "doeste"]
    raw = raw_tables(spark, raw_customers=[customer(f"c{n}", "ann", n, city=c) for n, c in enumerate(cities)] + [customer("c9", "ann", 9, city="sao pedro")],
                     raw_sellers=[("s1", 1000, "São Pedro", " sp", 1), ("s2", 1000, "sao pedro", "RJ", 2)])
    named = {(r["state"], r["city"]): (r["n_rows"], r["standard_city"]) for r in standardise_cities(raw).collect()}
    assert named == {("SP", c): (1 + (c == "sao pedro"), "são pedro") for c in cities[:4]} | {("SP", c): (1, c) for c in cities[4:]} | {
        ("SP", "São Pedro"): (1, "são pedro"), ("RJ", "sao pedro"): (1, "sao pedro")}
    assert standardise_cities(raw_tables(spark)).count() == 0


def test_words_count_once_per_review(spark):
    def review(n, score, title, message, seq):
        return (n, "o1", score, title, message, None, None, seq)
    # Reviews made up for the test.
    raw = raw_tables(spark, raw_order_reviews=[
        review("r1", 1, "Não!", "não\nCHEGOU2dias", 1), review("r1", 5, "resent", None, 2), review("r2", 5, None, "chegou", 3),
        review("r3", 4, None, "ótimo-bom", 4), review("r4", 1, None, "123 👍", 5), review("r5", None, "chegou", "", 6)])
    got = {r["word"]: tuple(r)[1:] for r in complaint_words(raw["raw_order_reviews"]).collect()}
    assert got == {"não": (1, 1, 4.0), "chegou": (3, 1, 4 / 3), "dias": (1, 1, 4.0), "ótimo": (1, 0, 0.0), "bom": (1, 0, 0.0)}
    calm = complaint_words(raw["raw_order_reviews"].where("review_id = 'r2'")).collect()
    assert [tuple(r) for r in calm] == [("chegou", 1, 0, None)]


def test_cut_landing_holds_all_that_its_people_need(spark):
    people = [f"person{n}" for n in range(25)]
    rows = dict(
        raw_customers=[customer(f"c{n}", people[n % 25], n, zip_code=n) for n in range(50)] + [customer("c1", people[2], 99, zip_code=77)],
        raw_orders=[order(f"o{n}", f"c{n}", "delivered", "2023-01-01 10:00:00", n) for n in range(50)] + [order("o3", "c3", "shipped", "2023-01-01 10:00:00", 98)],
        raw_order_items=[item(f"o{n}", 1, 1.0, 1.0, n, product=f"p{n % 7}", seller=f"s{n % 5}") for n in range(50)],
        raw_products=[product(f"p{n}", "cat", n) for n in range(7)], raw_sellers=[(f"s{n}", 500 + n, "city", "SP", n) for n in range(5)],
        raw_geolocation=[(n, -23.0, -46.0, "city", "SP") for n in range(600)] * 2, raw_category_translation=[("cat", "cat", 1)])
    store = TableStore(spark, new_work_dir(spark, "fixture"))
    raw = raw_tables(spark, **rows)
    listed = sorted(map(tuple, cut_fixture(raw, store, one_in=10, seed=3).collect()))
    drawn = {r[0] for r in draw_people(raw["raw_customers"], 10, 3).collect()}
    assert len(drawn) == 3 and drawn != {r[0] for r in draw_people(raw["raw_customers"], 10, 4).collect()}

    customers = {r[0] for r in rows["raw_customers"] if r[1] in drawn}
    orders = {r[0] for r in rows["raw_orders"] if r[1] in customers}
    items = [r for r in rows["raw_order_items"] if r[0] in orders]
    want = {"raw_customers": [r for r in rows["raw_customers"] if r[0] in customers], "raw_orders": [r for r in rows["raw_orders"] if r[0] in orders],
            "raw_order_items": items, "raw_products": [r for r in rows["raw_products"] if r[0] in {i[2] for i in items}],
            "raw_sellers": [r for r in rows["raw_sellers"] if r[0] in {i[3] for i in items}], "raw_order_payments": [], "raw_order_reviews": [],
            "raw_category_translation": rows["raw_category_translation"]}
    zips = {r[2] for r in want["raw_customers"]} | {r[1] for r in want["raw_sellers"]}
    assert listed == sorted((t, r[-1]) for t, kept in want.items() for r in kept)
    for table, kept in (want | {"raw_geolocation": [r for r in rows["raw_geolocation"] if r[0] in zips]}).items():
        assert store.read(table).schema == raw[table].schema and sorted(map(str, map(tuple, store.read(table).collect()))) == sorted(map(str, kept)), table

    backwards = raw_tables(spark, **{t: r[::-1] for t, r in rows.items()})
    again = cut_fixture(backwards, TableStore(spark, new_work_dir(spark, "fixture")), one_in=10, seed=3)
    assert sorted(map(tuple, again.collect())) == listed
    assert cut_fixture(raw_tables(spark), TableStore(spark, new_work_dir(spark, "fixture"))).count() == 0
