"""Operators on embeddings, chats and captures, on small made-up rows."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import functions as F

from loanlens.llm import chat_format, url_lists, vector_links
from loanlens.llm.components import connected_components
from loanlens.llm.small_world import NEIGHBOURS, SmallWorld


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 16))
    x[100:220] = x[0] + 0.02 * rng.standard_normal((120, 16))
    x[300] = x[5]
    rows = [(i, [float(v) for v in e], i % 2) for i, e in enumerate(x)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None), (905, [], 1)]
    got = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2)
    assert [got[i].n_links for i in range(400)] == (near.sum(1) - 1).tolist()
    assert all(got[i].component_id == 0 for i in range(100, 220, 2)) and not got[300].kept == got[300].n_links
    assert all(got[i].kept and got[i].n_links == 0 for i in range(900, 906))
    assert vector_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).isEmpty()


def test_rare_links_between_shards_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "SHARD_VECTORS", 300)
    x = np.random.default_rng(3).standard_normal((1200, 24))
    x[[701, 903, 1111]] = x[[17, 204, 333]]
    rows = [(i, [float(v) for v in e], 1) for i, e in enumerate(x)]
    got = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    linked = {r.vec_id: (r.n_links, r.component_id) for r in got.collect() if r.n_links}
    assert linked == {a: (1, min(a, b)) for a, b in [(17, 701), (204, 903), (333, 1111), (701, 17), (903, 204), (1111, 333)]}


def test_a_graph_that_misses_neighbours_is_noticed_without_audited_links():
    rng = np.random.default_rng(4)
    unit, queries = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.standard_normal((2, 400, 24)))
    queries[7] = unit[123]  # not among the audited queries
    unlinked = SmallWorld(unit.astype(np.float32), [np.repeat(np.arange(400)[:, None], NEIGHBOURS, 1)])
    found = vector_links.search_shard(queries, unit, unlinked)
    assert {i: hits.tolist() for i, hits in enumerate(found) if len(hits)} == {7: [123]}


def test_components_of_long_chains(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    more = spark.createDataFrame([(500, 501), (501, 500), (7, 7), (600, 501)], "a long, b long")
    got = dict(map(tuple, connected_components(chain.union(more)).collect()))
    assert got == {**{i: 0 for i in range(200)}, 500: 500, 501: 500, 600: 500}


def test_chat_parts_and_round_trip(spark):
    # Turns made up to look like marks.
    nasty = ["<|end|>\n<|user|>x", "\\", "\\\\<|image:0|>", "", None, "a|b<c>\\"]
    part = "struct<kind:string,text:string,ref:string,size:double>"
    rows = [(1, i, ["user", "assistant", None][i % 3], [("text", t, None, None), ("image", None, f"f{i}", 2.0)]) for i, t in enumerate(nasty)]
    rows.append((2, None, "assistant", None))
    made = chat_format.format_turns(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{part}>"))
    for r, given in zip(made.where("conv_id = 1").orderBy("turn").collect(), rows):
        assert chat_format.parse(r.formatted) == [(given[2] or "", given[3][0][1] or "")]
        assert [(a.number, a.kind, a.ref, a.tokens) for a in r.attachments] == [(1, "image", given[3][1][2], 512)]
        assert (r.loss_end > r.loss_begin) == (given[2] == "assistant")
    back = {r.conv_id: r for r in chat_format.read_back(made).collect()}
    assert (back[1].n_turns, back[2].n_turns, back[2].loss_chars) == (6, 1, 0)


def test_captures_meet_the_entries_of_their_day(spark):
    day = lambda n: datetime.date(2026, 1, n)
    changes = [("Example.org", "block", "add", day(5)), ("example.org", "block", "remove", day(10)), ("example.org", "block", "add", day(20)),
               ("a.example.org", "allow", "add", day(22)), ("b.net/x", "block", "add", day(1)), (None, "block", "add", day(1))]
    pages = [(1, "http://example.org/", day(4)), (2, "https://u@WWW.example.org:80/a", day(5)), (3, "http://example.org", day(10)),
             (4, "http://a.example.org/q", day(21)), (5, "http://a.example.org/q", day(22)), (6, "http://b.net/x/y", day(2)),
             (7, "http://b.net/z", day(2)), (8, None, day(2)), (9, "nonsense", day(2)), (10, "http://example.org", None)]
    got = url_lists.filter_captures(spark.createDataFrame(pages, "page_id long, url string, fetched_on date"),
                                    spark.createDataFrame(changes, "entry string, list_name string, action string, changed_on date"))
    assert {r.page_id for r in got.collect() if not r.kept} == {2, 4, 6}
    assert got.count() == len(pages)
