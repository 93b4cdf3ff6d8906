from featherlens.llm.tables import possible_matches


def test_possible_matches_keep_all_wanted_rows_and_hardly_any_others(spark):
    rows = spark.range(100_000).selectExpr("unhex(md5(string(id))) AS key", "id")
    wanted = rows.filter("id % 10 = 3").select("key")
    found = possible_matches(rows, wanted, "key")
    assert found.columns == ["key", "id"]
    assert found.filter("id % 10 = 3").count() == 10_000
    assert found.filter("id % 10 <> 3").count() < 100
    assert possible_matches(rows, wanted.limit(0), "key").count() == 0
