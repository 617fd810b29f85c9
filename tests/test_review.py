"""The second opinion on matches, on rows built here."""

from pricelens.operators.review import review_matches


def test_verdicts_from_checks_made_once(spark):
    pairs = spark.createDataFrame([
        (1, "Susu Coklat 1 kg", "susu coklat 1000 g"), (2, "Susu Coklat 1 kg", "susu coklat 1 l"),
        (3, "Teh Melati", "teh melati"), (4, "Teh Melati Celup 2 l isi 2", "teh melati celup 2 l"), (5, None, "teh 2 l")],
        "id long, product_name string, name string")
    found = review_matches(pairs)
    assert {r["id"]: (r["size_match"], r["verdict"], r["reasons"]) for r in found.collect()} == {
        1: (True, "same", []), 2: (False, "different", ["size differs"]), 3: (False, "unsure", ["size missing"]),
        4: (True, "different", ["pack differs"]), 5: (False, "unsure", ["size missing"])}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("(.{3})") == 2
