"""Similar names of listings, on rows built here."""

from pricelens.operators import pairs


def test_names_are_compared_once_however_many_ids_carry_them(spark, monkeypatch):
    compared, score = [], pairs.with_normalized_score

    def counted(df, *args):
        compared.append(df.count())
        return score(df, *args)

    monkeypatch.setattr(pairs, "with_normalized_score", counted)
    names = {"kopi bubuk robusta asli lampung": range(0, 12), "kopi bubuk robusta asli lampungs": range(12, 20)}
    rows = [("toko", f"{i:02d}", name) for name, ids in names.items() for i in ids]
    # One id has both names, and one has none that can be compared.
    rows += [("toko", "00", "kopi bubuk robusta asli lampungs"), ("toko", "99", "ab"), ("lain", "00", "kopi bubuk robusta asli lampung")]
    df = spark.createDataFrame(rows, "source string, id string, name string")
    found = [(r["source"], r["left_id"], r["right_id"]) for r in pairs.similar_pairs(df, "id", "name", ["source"]).collect()]
    assert sorted(found) == [("toko", f"{a:02d}", f"{b:02d}") for a in range(20) for b in range(a + 1, 20)]
    assert compared == [4]
