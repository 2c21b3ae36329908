"""Products bought by the same customers, where some customers buy very many."""

import random

from tillstream.plans.customers import companions


def test_customers_of_many_products_count_like_all_others(spark):
    rng = random.Random(3)
    bought = {(f"c{c}", f"p{p:03}") for c in range(60) for p in rng.sample(range(200), 3)}
    bought |= {(f"w{c}", f"p{p:03}") for c in range(4) for p in rng.sample(range(220), 90)}
    df = spark.createDataFrame([*bought, *bought], "customer_id string, product_id string")
    buyers = {}
    for customer, product in bought:
        buyers.setdefault(product, set()).add(customer)
    want = []
    for p, own in buyers.items():
        found = sorted((-len(own & b) / len(own | b), q, len(own & b)) for q, b in buyers.items() if q != p and own & b)
        want += [(p, n + 1, q, shared, -overlap) for n, (overlap, q, shared) in enumerate(found[:5])]
    for wide in (50, 1000):
        assert sorted(map(tuple, companions(df, wide=wide).collect())) == sorted(want)


def test_pairs_do_not_grow_with_the_square_of_a_customers_products(spark):
    # 40,000 products of one customer are 800 million pairs
    df = spark.range(40_000).selectExpr("'till' AS customer_id", "format_string('p%05d', id) AS product_id")
    found = companions(df)
    assert found.count() == 200_000
    assert [r["companion_id"] for r in found.where("product_id = 'p00002'").orderBy("rank").collect()] == [
        "p00000", "p00001", "p00003", "p00004", "p00005"]
