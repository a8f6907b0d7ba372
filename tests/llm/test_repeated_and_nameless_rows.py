"""Rows that repeat, and rows without a doc_id, in the operators that the corpus pipeline chains."""

from __future__ import annotations

from collections import Counter

import pytest

from loanlens.llm import packing, secret_scan, shingle_join, source_mix

LONG = "one two three four five six seven eight nine ten eleven twelve"
# The password is made up for the test.
SECRET = "my password: hunter2hunter2 is here"


@pytest.fixture
def docs(spark):
    rows = [(1, LONG, "a"), (1, LONG, "a"), (2, LONG, "b"), (3, SECRET, "b"), (3, SECRET, "b"), (None, LONG, None),
            (None, SECRET, "a"), (None, None, "a"), (4, None, "a"), (5, "", "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_groups(docs):
    got = Counter(map(tuple, shingle_join.similar_groups(docs).select("doc_id", "component_id").collect()))
    assert got == {(1, 1): 2, (2, 1): 1, (3, 3): 2, (4, 4): 1, (5, 5): 1, (None, 1): 1, (None, 3): 1, (None, None): 1}
    kept = Counter(r.doc_id for r in shingle_join.first_of_groups(docs).collect())
    assert kept == {1: 1, 3: 1, 4: 1, 5: 1, None: 3}


def test_secrets_are_placed_in_their_own_row(docs):
    found = secret_scan.find_secrets(docs).where("kind = 'assign'").select("doc_id", "begin", "end").collect()
    assert Counter(map(tuple, found)) == {(3, 3, 27): 2, (None, 3, 27): 1}
    hidden = secret_scan.redact_secrets(docs)
    assert hidden.count() == 10 and hidden.where("text LIKE '%hunter2%'").isEmpty()


def test_every_row_is_mixed_and_packed(docs):
    mix = source_mix.mix_sources(docs)
    assert mix.count() == 10
    repeated = Counter(r.doc_id for r in source_mix.repeat_documents(docs, mix).collect())
    assert None in repeated and set(repeated) <= {1, 2, 3, None}
    assert packing.pack_documents(docs, 1).where("start = 0").count() == 10
