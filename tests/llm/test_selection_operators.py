"""Best-fit packing, importance resampling and phrase mining against plain versions, on small made-up rows."""

from __future__ import annotations

import bisect
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanlens.llm import best_fit, importance_resampling, phrases

ODD_TEXTS = [None, "", " \t\n", "é", "A", "…,;!", "x" * 5000, "Two words", "a b " * 3000, "a,b a b.a b", "\x00 \x1f\x7f z9", "İ Ä ß"]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture
def docs(spark):
    """Odd and ordinary rows, many of them repeated, with a column whose name the operators use themselves."""
    rng = np.random.default_rng(5)
    words = ["Red", "sea", "the", "of", "loan", "rate", "a", "b", "über", "9", "sea.", "of,"]
    texts = ODD_TEXTS + [" ".join(rng.choice(words, rng.integers(1, 90))) for _ in range(150)]
    texts += [texts[20]] * 60
    rows = [(i, t, [None, "en", "de"][i % 3], 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, number double").repartition(5), rows


def plain_best_fit(lengths: list[int], capacity: int) -> int:
    rooms: list[int] = []
    n = 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        n += at == len(rooms)
        room = rooms.pop(at) if at < len(rooms) else capacity
        bisect.insort(rooms, room - length)
        rooms = rooms[bisect.bisect_right(rooms, 0):]
    return n


def placed(counts: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int]]]:
    rows = best_fit.plan(counts, capacity)
    bins = defaultdict(list)
    for rank, length in enumerate(sorted((n for n, c in counts.items() for _ in range(c)), reverse=True)):
        first, planned, each, sequence, offset = rows[np.searchsorted(rows[:, 0], rank, "right") - 1].tolist()
        assert planned == length
        bins[sequence + (rank - first) // each].append((offset + (rank - first) % each * length, length))
    return bins


@pytest.mark.parametrize("capacity", [5, 30, 2048])
def test_plans_leave_no_gaps_and_match_plain_best_fit(capacity):
    rng = np.random.default_rng(capacity)
    for _ in range(40):
        lengths = rng.integers(1, capacity + 1, rng.integers(1, 50)).tolist()
        counts = {n: int(rng.integers(1, 30)) for n in lengths}
        bins = placed(counts, capacity)
        for parts in bins.values():
            ends = np.cumsum([0, *(n for _, n in sorted(parts))])
            assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= capacity
        assert len(bins) <= plain_best_fit([n for n, c in counts.items() for _ in range(c)], capacity)
    assert len(best_fit.plan({n: 10**9 + n for n in range(1, capacity + 1)}, capacity)) < 10 * capacity


def test_whole_documents_are_packed(docs):
    table, rows = docs
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = best_fit.fit_pieces(best_fit.cut_documents(table, 0), 2048).toPandas()
    tokenizer = Tokenizer.from_file(path)
    texts = {r[0]: r[1] for r in rows}
    for doc, pieces in got.sort_values("piece").groupby("doc_id"):
        ids = [*tokenizer.encode(texts.pop(doc) or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == ids
        assert pieces.start.tolist() == [0, *np.cumsum(pieces.length)][:-1] and set(pieces.length[1:]) <= {2048}
    assert not texts
    ordered = got.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    assert ordered.groupby("sequence_id").length.sum().max() <= 2048
    assert best_fit.fit_pieces(best_fit.cut_documents(table.limit(0), 0)).isEmpty()


def plain_resampling(rows: list, target: list[str], percent: int, min_words: int) -> list[tuple]:
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(words), [zlib.crc32(x.encode()) % 10000 for x in [*words, *map(" ".join, zip(words, words[1:]))]]

    found = [(r[0], *runs(r[1])) for r in rows]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for text in target for b in runs(text)[1])
    all_s, all_t = s.total() + 10000, t.total() + 10000
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(10000)]
    scored = []
    for doc, n, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        scored.append((doc, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    able = sorted((r for r in scored if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = [*range(1, percent * len(able) // 100 + 1)]
    ranked = [(*r[:4], rank) for r, rank in zip(able, ranks + [None] * len(able))]
    return ranked + [(*r[:4], None) for r in scored if r[4] < min_words]


@pytest.mark.parametrize("percent", [0, 25, 100])
def test_resampling_matches_a_plain_version(spark, docs, percent):
    table, rows = docs
    more = [(None, rows[40][1], "en", 0.0), rows[41], rows[41]]  # no doc_id, and one row three times
    target = ["the red SEA of loan", None, "rate of über 9"]
    got = importance_resampling.resample(table.union(spark.createDataFrame(more, table.schema)),
                                         spark.createDataFrame([(x,) for x in target], "text string"), percent)
    assert Counter(map(tuple, got.collect())) == Counter(plain_resampling(rows + more, target, percent, 20))


def test_resampling_of_empty_tables(spark, docs):
    table, rows = docs
    none = table.limit(0)
    assert importance_resampling.resample(none, none).isEmpty()
    drawn = importance_resampling.drawn_documents(table, none)
    want = {r[0] for r in plain_resampling(rows, [], 25, 20) if r[4]}
    assert {r.doc_id for r in drawn.collect()} == want and drawn.columns == table.columns


def test_cutoff_is_found_among_equal_scores(spark):
    scores = [5] * 400 + [7] * 30 + [-100, 10**9]
    rows = spark.createDataFrame([(s, i) for i, s in enumerate(scores)], "score long, tie long")
    ordered = sorted(((s, i) for i, s in enumerate(scores)), key=lambda r: (-r[0], r[1]))
    assert [importance_resampling.cutoff(rows, k) for k in (1, 31, 200, 432)] == [ordered[k - 1] for k in (1, 31, 200, 432)]


def plain_collocations(rows: list, min_count: int, longest: int, top: int) -> set[tuple]:
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        able = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {q[i:j] for q, a in able.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                 if j - i < len(q) and 100 * a >= 50 * f[q[i:j]]}
        best = []
        for p in able.keys() - inner:
            score, k = min((10**6 * f[p]**2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:top])}
    return out


@pytest.mark.parametrize(("min_count", "longest", "top"), [(10, 3, 2000), (2, 4, 50), (1, 2, 2000)])
def test_phrases_match_a_plain_version(docs, min_count, longest, top):
    table, rows = docs
    got = phrases.collocations(table, min_count, longest, top)
    assert set(map(tuple, got.collect())) == plain_collocations(rows, min_count, longest, top)


def test_no_phrases_in_an_empty_table(docs):
    assert phrases.collocations(docs[0].limit(0)).isEmpty()


def test_a_useless_sample_costs_passes_not_phrases(docs, monkeypatch):
    monkeypatch.setattr(phrases, "SAMPLE_SHARE", 0.0)
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 2000)
    table, rows = docs
    assert set(map(tuple, phrases.collocations(table).collect())) == plain_collocations(rows, 10, 3, 2000)
