from crimelens.llm.components import connected_components


def test_chains_stars_and_single_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)]
    links = spark.createDataFrame([*chain, *star, (7, 3), (3, 7), (9, 9)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 540)}, 3: 3, 7: 3}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
