"""Plan shapes: built-in expressions only, pruned scans, filters pushed into Parquet."""

from linkrank.operators import keyed as K
from linkrank.plans import rank_jobs, search_jobs
from linkrank.sources import tables


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_and_search_use_no_python(spark, small_dir):
    for df in (rank_jobs.pagerank(spark, small_dir, 1), search_jobs.search_one_word(spark, small_dir)):
        plan = physical(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rank_lines_scan_is_pruned(spark, small_dir):
    plan = physical(K.rank_table(tables.rank_lines(spark, small_dir)))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan


def test_top_k_per_query_is_limited_before_the_shuffle(spark, small_dir):
    plan = physical(search_jobs.search_top_k(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_terms_travel_in_lists(spark):
    """Bringing the terms of a page together moves a few rows a line, not one for every term."""
    from linkrank.operators import terms as X

    words = " ".join(chr(97 + a) + chr(97 + b) for a in range(20) for b in range(20))
    pages = spark.createDataFrame([(n, f"P{n % 3}", words) for n in range(6)], "line_id long, title string, text string")
    for found, rows in ((X.distinct_postings(pages), 1200), (X.term_frequency(pages), 1200), (X.term_counts(pages), 1200)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Generate explode" in plan.split("Exchange")[0] and found.count() == rows


def test_offsets_leave_python_a_few_lines_at_a_time(spark):
    from linkrank.operators import terms as X

    pages = spark.createDataFrame([(n, "P", "a b a") for n in range(120)], "line_id long, title string, text string").coalesce(1)
    found = X.term_offsets(pages)
    assert "MapInArrow" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.where("line_id > 117").collect())) == [(n, "P", t, o) for n in (118, 119) for t, o in (("a", [0, 4]), ("b", [2]))]


def test_postings_move_once_to_be_indexed_or_ranked(spark):
    from linkrank.operators import search as Q
    from linkrank.operators import terms as X

    pages = spark.createDataFrame([(1, "P", "a b a"), (2, "P", "b c"), (3, "Q", "c"), (4, "R", "")], "line_id long, title string, text string")
    ranks = spark.createDataFrame([("P", 2.0), ("Q", 1.0)], "title string, rank double")
    index = X.inverted_index(X.postings_by_term(pages))
    assert physical(index).count("Exchange") == 1
    assert sorted((r.term, r.titles, r.pages) for r in index.collect()) == [("a", ["P"], 1), ("b", ["P"], 1), ("c", ["P", "Q"], 2)]
    ranked = Q.attach_ranks(X.distinct_postings(pages, parts=True), ranks)
    assert physical(ranked).count("Exchange") == 2 and "Sort" not in physical(ranked)
    assert sorted(map(tuple, ranked.collect())) == [("a", "P", 2.0), ("b", "P", 2.0), ("c", "P", 2.0), ("c", "Q", 1.0)]


def test_postings_are_counted_before_requests_meet_them(spark):
    from linkrank.operators import search as Q

    postings = spark.createDataFrame([("a", "P"), ("a", "Q"), ("b", "P")], "term string, title string")
    requests = spark.createDataFrame([(1, "a", 1), (2, "c", None), (3, None, 5)], "request_id long, query string, k int")
    depth = Q.hit_depth(requests, postings)
    assert "LeftSemi" not in physical(depth)
    assert sorted(map(tuple, depth.collect())) == [(1, "a", 1, 2, 1), (2, "c", 10, 0, 0), (3, None, 5, 0, 0)]
