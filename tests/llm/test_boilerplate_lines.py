from matchlake.llm.boilerplate_lines import remove_widespread_lines

SCHEMA = "doc_id int, text string, source string, N_Lines string"


def test_only_lines_on_enough_distinct_sites_go(spark):
    rows = []
    for i in range(60):
        lines = [f"own line {i}", "  all rights reserved " if i % 2 else "all rights reserved"]
        lines += ["on ten sites"] * (i < 10) + ["on nine sites"] * (i < 9) + ["", "end"] * (i == 0)
        rows.append((i, "\n".join(lines), f"s{i}", None))
    # The same site a hundred times is one site.
    rows += [(100 + i, "site slogan", "s1", None) for i in range(100)]
    found = {r["doc_id"]: r for r in remove_widespread_lines(spark.createDataFrame(rows, SCHEMA), 10).collect()}
    assert found[0]["text"] == "own line 0\non nine sites\n\nend"
    assert (found[0]["n_lines"], found[0]["n_removed"]) == (6, 2)
    assert found[8]["text"] == "own line 8\non nine sites"
    assert found[59]["text"] == "own line 59"
    assert found[150]["text"] == "site slogan"


def test_counts_match_an_exact_count_around_the_threshold(spark):
    rows = [(s, f"line {n}", f"site {s}", None) for n in range(40, 60) for s in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA)
    removed = remove_widespread_lines(docs, 50).where("n_removed > 0").count()
    assert removed == sum(range(50, 60))


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, "", "a", None), (2, "x\n \nx", None, None), (3, "x", "a", None), (3, "x", "a", None)]
    found = remove_widespread_lines(spark.createDataFrame(rows, SCHEMA), 1).collect()
    assert sorted((r["doc_id"] or 0, r["text"], r["n_lines"], r["n_removed"]) for r in found if r["text"] is not None) == [
        (1, "", 1, 0),
        (2, " ", 3, 2),
        (3, "", 1, 1),
        (3, "", 1, 1),
    ]
    assert [(r["n_lines"], r["n_removed"]) for r in found if r["text"] is None] == [(0, 0)]
    assert remove_widespread_lines(spark.createDataFrame([], SCHEMA), 1).collect() == []


def test_columns_may_have_any_names(spark):
    names = ["doc_id", "text", "source", "group", "id", "key", "f_key", "line", "count", "band"]
    docs = spark.createDataFrame([tuple("abcdefghij"), tuple("abcdefghij")], names)
    assert [r["group"] + r["f_key"] for r in remove_widespread_lines(docs).collect()] == ["dg", "dg"]
