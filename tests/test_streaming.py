"""Streaming jobs: files land in several rounds and in any order, and a rerun
resumes from its checkpoint; the final result equals the batch job."""

import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkrank.operators import rank as R
from linkrank.operators.graph import LinkGraph
from linkrank.plans import graph_jobs, search_jobs, table_jobs
from linkrank.plans.common import dump_graph
from linkrank.streaming import jobs as S
from tests.sql_compare import _key


def land(spark, source_dir, table, landing, parts, order_desc=False):
    """Split a table into ``parts`` Parquet files in ``landing``, highest line ids first if asked."""
    rows = spark.read.parquet(os.path.join(source_dir, f"{table}.parquet"))
    id_col = F.col(rows.columns[0])
    chunks = rows.withColumn("_chunk", F.ntile(parts).over(Window.orderBy(id_col.desc() if order_desc else id_col)))
    files = []
    for i in range(1, parts + 1):
        path = os.path.join(landing, f"stage{i}")
        chunks.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(path)
        files.append(path)
    return files


def rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=_key)


def run_in_rounds(spark, job, small_dir, table, scratch, order_desc=False):
    """Land a table in three stages; run the job after the first stage and again after all."""
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    files = land(spark, small_dir, table, staged, 3, order_desc)
    state = os.path.join(scratch, "state")

    def move(i):
        for name in os.listdir(files[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(files[i], name), os.path.join(landing, f"{i}-{name}"))

    move(0)
    job(spark, landing, state_dir=state, source_pattern="*.parquet", files_per_batch=1).collect()
    move(1)
    move(2)
    first = rows(job(spark, landing, state_dir=state, source_pattern="*.parquet", files_per_batch=1))
    again = rows(job(spark, landing, state_dir=state, source_pattern="*.parquet", files_per_batch=1))
    assert first == again
    return first


@pytest.mark.parametrize("order_desc", [False, True], ids=["in-order", "reversed"])
def test_stream_link_graph_equals_batch(spark, small_dir, scratch, order_desc):
    streamed = run_in_rounds(spark, S.stream_link_graph, small_dir, "dump_lines", scratch, order_desc)
    assert streamed == rows(graph_jobs.build_link_graph(spark, small_dir, os.path.join(scratch, "edges")))


def test_stream_load_rank_files_equals_batch(spark, small_dir, scratch):
    streamed = run_in_rounds(spark, S.stream_load_rank_files, small_dir, "rank_lines", scratch, True)
    batch = table_jobs.load_rank_table(spark, small_dir, os.path.join(scratch, "table"), replace=True)
    assert [(t, r) for t, r, _ in streamed] == rows(batch)


def test_stream_table_changes_equals_batch(spark, small_dir, scratch):
    streamed = run_in_rounds(spark, S.stream_table_changes, small_dir, "table_changes", scratch, True)
    batch = table_jobs.apply_table_changes(spark, small_dir, os.path.join(scratch, "tables"))
    assert streamed == rows(batch.select("target", "row_key", "value"))


def test_stream_search_requests_answers_once(spark, small_dir, scratch):
    # The stream reads its index and rank lines from the landing folder too.
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for table in ("index_lines", "rank_lines"):
        spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")).write.parquet(os.path.join(landing, f"{table}.parquet"))
    requests = spark.read.parquet(os.path.join(small_dir, "search_requests.parquet"))
    requests.write.parquet(os.path.join(scratch, "a"))
    requests.write.parquet(os.path.join(scratch, "b"))
    state = os.path.join(scratch, "state")
    for part in ("a", "b"):
        for name in os.listdir(os.path.join(scratch, part)):
            if name.endswith(".parquet"):
                os.link(os.path.join(scratch, part, name), os.path.join(landing, f"req-{part}-{name}"))
        answered = S.stream_search_requests(spark, landing, state_dir=state, source_pattern="req-*.parquet")
    assert rows(answered) == rows(search_jobs.search_stored_tables(spark, small_dir))


def test_late_file_with_an_old_time_is_still_read(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    staged = land(spark, small_dir, "rank_lines", os.path.join(scratch, "staged"), 2)
    state = os.path.join(scratch, "state")
    for i, folder in enumerate(staged):
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"{i}-{name}")
                os.link(os.path.join(folder, name), target)
                if i == 1:
                    os.utime(target, (0, 0))  # lands later, but carries a 1970 time
        streamed = S.stream_load_rank_files(spark, landing, state_dir=state, source_pattern="*.parquet")
    batch = table_jobs.load_rank_table(spark, small_dir, os.path.join(scratch, "table"))
    assert [(t, r) for t, r, _ in rows(streamed)] == rows(batch)


def test_pending_links_are_released_once_and_not_kept(spark, scratch):
    from tests.fixtures import dump_frame

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    state = os.path.join(scratch, "state")
    rounds = [
        ["<page><title>A</title><text>[[B]] [[B]]</text></page>"],
        ["<page><title>B</title><text>x</text></page>"],
        ["<page><title>C</title><text>[[A]] [[Z]]</text></page>"],
    ]
    for i, lines in enumerate(rounds):
        frame = dump_frame(spark, lines)
        frame.withColumn("line_id", F.col("line_id") + 10 * i).coalesce(1).write.parquet(os.path.join(scratch, f"r{i}"))
        for name in os.listdir(os.path.join(scratch, f"r{i}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(scratch, f"r{i}", name), os.path.join(landing, f"{i}-{name}"))
        edges = S.stream_link_graph(spark, landing, state_dir=state, source_pattern="*.parquet")
    assert rows(edges) == [("A", "B", 2), ("C", "A", 1)]
    pending = spark.read.parquet(os.path.join(state, "pending"))
    newest = pending.agg(F.max("batch")).first()[0]
    assert [(r.src, r.dst) for r in pending.where(F.col("batch") == newest).collect()] == [("C", "Z")]


def true_ranks(graph):
    """The ranks that one more iteration leaves as they are, by plain iteration over all links."""
    edges = [tuple(r) for r in graph.edges.select("src", "dst", "links").collect()]
    titles = [r["title"] for r in graph.nodes.collect()]
    number = {title: n for n, title in enumerate(titles)}
    src, dst, links = (np.array(c) for c in zip(*[(number[s], number[d], n) for s, d, n in edges], strict=True))
    out = np.bincount(src, links, len(titles))
    ranks = np.ones(len(titles))
    for _ in range(300):
        sent = np.bincount(dst, ranks[src] * links / out[src], len(titles))
        ranks = 0.15 + 0.85 * (sent + ranks[out == 0].sum() / len(titles))
    return dict(zip(titles, ranks, strict=True))


@pytest.mark.parametrize("order_desc", [False, True], ids=["in-order", "reversed"])
def test_incremental_ranks_are_true_in_any_order_and_after_restarts(spark, small_dir, scratch, order_desc):
    found = dict(run_in_rounds(spark, S.incremental_pagerank, small_dir, "dump_lines", scratch, order_desc))
    assert found == pytest.approx(true_ranks(dump_graph(spark, small_dir)), rel=1e-4)


def test_ranks_of_pages_that_link_to_each_other_settle_soon(spark, monkeypatch):
    rounds, step = [], R.step
    monkeypatch.setattr(R, "step", lambda *args: rounds.append(1) or step(*args))
    pairs = [(f"p{i}", f"p{i ^ 1}", 1) for i in range(40)] + [(f"p{i}", f"p{i * 7 % 40}", 1) for i in range(0, 10, 3)]
    edges = spark.createDataFrame(pairs, "src string, dst string, links long").groupBy("src", "dst").agg(F.sum("links").alias("links"))
    graph = LinkGraph(edges.select(F.col("src").alias("title")).distinct(), edges)
    assert dict(R.settled_ranks(graph).collect()) == pytest.approx(true_ranks(graph), rel=1e-4)
    assert len(rounds) <= 40  # plain rounds take about 70
