"""Joins, searches and draws over all documents or vectors, against plain Python."""

import hashlib
import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from factorlens.llm import cells, components, hard_negatives, near_duplicates, ngram_join, resampling, shingles, texts, toxicity
from tests.llm.conftest import prose
from tests.llm.test_documents import shingles as plain_shingles


def plain_components(documents, size, percent):
    sets = [(i, plain_shingles(text or "", size)) for i, text in documents]
    group = list(range(len(sets)))
    for a, (_, left) in enumerate(sets):
        for b, (_, right) in enumerate(sets[:a]):
            if left and right and 100 * len(left & right) >= percent * len(left | right):
                group = [group[b] if g == group[a] else g for g in group]
    least = {}
    for g, (i, _) in zip(group, sets, strict=True):
        least[g] = min((x for x in (least.get(g), i) if x is not None), default=None)
    return Counter((i, len(own), least[g]) for g, (i, own) in zip(group, sets, strict=True))


def edited_copies(groups, copies, words=150):
    """Made-up chains of copies, each with a few more words changed, so that some pairs are just over and some just under the limit."""
    rng, rows = np.random.default_rng(2), []
    for group in range(groups):
        text = prose(group, words + group).split()
        for copy in range(copies):
            rows.append((1000 + 50 * group + copy, " ".join(text)))
            text = list(text)
            for at in rng.integers(0, len(text), rng.integers(1, 4)):
                text[at] = f"changed{rng.integers(1000)}"
    return rows


@pytest.mark.parametrize(("members", "few"), [(1000, 4), (6, 4), (6, 0)])
def test_ngram_join_equals_brute_force(spark, unnamed, monkeypatch, members, few):
    """Small cells cut large groups into parts, whose strangers then meet all or only those that agree in a part."""
    monkeypatch.setattr(cells, "CELL_MEMBERS", members)
    monkeypatch.setattr(ngram_join, "FEW_CELLS", few)
    short = [(i, " ".join(f"w{k}" for k in range(i % 3, 10 + i % 4))) for i in range(2000, 2012)]
    documents = unnamed.union(spark.createDataFrame(edited_copies(5, 14) + short, "doc_id long, text string"))
    want = plain_components([tuple(r) for r in documents.collect()], 3, 90)
    found = ngram_join.link_similar(documents.selectExpr("*", "1 AS id", "2 AS node", "3 AS component"))
    assert Counter(map(tuple, found.collect())) == want
    assert ngram_join.link_similar(documents.limit(0)).count() == 0


def test_near_duplicates_of_rows_without_ids(spark, unnamed):
    documents = [tuple(r) for r in unnamed.collect()]
    found = near_duplicates.near_duplicate_groups(unnamed).collect()
    assert Counter(tuple(r)[:3] for r in found) == plain_components(documents, 5, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


@pytest.mark.parametrize("at_once", [1 << 18, 50])
def test_components_of_long_paths_take_few_writes(spark, monkeypatch, at_once):
    """A path in mixed order, a hub with the largest id and links that lead to themselves, dealt over many tasks."""
    monkeypatch.setattr(components, "LINKS_AT_ONCE", at_once)
    path = np.random.default_rng(1).permutation(1000).tolist()
    links = [*zip(path, path[1:]), *((5000, i) for i in range(2000, 2300)), (7000, 7000), (8001, 8000), (8001, 8000)]
    writes, stored = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df: writes.append(df) or stored(df))
    found = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(12))
    want = [(i, 0) for i in range(1000)] + [(i, 2000) for i in (*range(2000, 2300), 5000)] + [(8000, 8000), (8001, 8000)]
    assert sorted(map(tuple, found.collect())) == want
    if at_once > len(links):
        assert len(writes) <= 6


def test_sets_move_to_their_first_cells_at_once(spark, unnamed, monkeypatch):
    """Joining the cells to the written sets would shuffle all shingles once more."""
    for module, group in ((near_duplicates, near_duplicates.near_duplicate_groups), (ngram_join, ngram_join.link_similar)):
        given, link_cells = [], module.link_cells
        monkeypatch.setattr(module, "link_cells", lambda rows, sets, linker, given=given, link=link_cells: given.append(rows.columns) or link(rows, sets, linker))
        group(unnamed)
        assert "shingles" in given[0]


def test_scoring_many_texts_takes_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array([prose(i, 2000) for i in range(200)])], ["text"])
    model = toxicity.ToxicityModel(b"ordinary", b"toxic")
    tracemalloc.start()
    for block in texts.text_blocks([batch]):
        model.score(block.column("text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20


def test_texts_with_a_common_passage_are_not_all_compared(spark, monkeypatch):
    """Made-up texts, half of each the same licence: twice the texts make about twice the comparisons."""
    monkeypatch.setattr(cells, "CELL_MEMBERS", 50)
    compared = []
    link_cells = near_duplicates.link_cells

    def counted(rows, sets, linker):
        compared[-1] += rows.count()
        return link_cells(rows, sets, linker)

    monkeypatch.setattr(near_duplicates, "link_cells", counted)
    for n in (300, 600):
        rows = [(i, prose(3, 60) + " " + " ".join(f"own{i}x{k}" for k in range(50))) for i in range(n)] + [(n, prose(3, 60) + " " + " ".join(f"own0x{k}" for k in range(48)))]
        compared.append(0)
        found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
        assert [(r.doc_id, r.component_id) for r in found.where("NOT kept").collect()] == [(n, 0)]
    assert compared[1] < 3 * compared[0]


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_lists_give_every_similar_set(percent):
    """Also after the lists were cut down to some of the sets."""
    rng = np.random.default_rng(percent)
    sets = [np.unique(rng.integers(0, 14, rng.integers(1, 30))) for _ in range(120)]
    lists = ngram_join.InvertedLists(np.concatenate(sets), np.array(list(map(len, sets))))
    wanted = np.ones(len(sets), dtype=bool)
    for share in (1, 0.6, 0.5, 0.3):
        wanted &= rng.random(len(sets)) < share
        lists.keep(wanted, int(wanted.sum()))
        for x, own in enumerate(sets):
            similar = [y for y, other in enumerate(sets) if wanted[y] and 100 * len(np.intersect1d(own, other)) >= percent * len(np.union1d(own, other))]
            assert sorted(lists.similar(x, wanted, percent).tolist()) == similar


def test_parts_of_long_texts_hold_each_run_of_words_once():
    text = "  " + prose(1, 500) + " " + "x" * 300 + "  end \n"
    data = np.frombuffer(text.encode(), np.uint8)
    for limit in (1, 7, 100, 10_000):
        for size in (1, 3, 5):
            runs = Counter()
            for part in texts.text_parts(data, texts.IS_BLANK, size - 1, limit):
                words = part.tobytes().decode().split()
                runs.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
            words = text.split()
            assert runs == Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    assert [part.tobytes() for part in texts.text_parts(np.frombuffer(b"two words", np.uint8), texts.IS_BLANK, 4, 2)] == [b"two words"]


def test_long_texts_give_the_same_shingles_and_features(monkeypatch):
    block = pa.array(["a b", None, "", prose(2, 3000)])
    whole, weighed = shingles.Shingles(block, 4), list(resampling.feature_blocks(block))
    for module in (shingles, resampling):
        monkeypatch.setattr(module, "BLOCK_BYTES", 500)
    monkeypatch.setattr(texts.text_parts, "__defaults__", (0, 500))
    parts, pieces = shingles.Shingles(block, 4), list(resampling.feature_blocks(block))
    assert [x.to_pylist() for x in parts.set_keys()] == [x.to_pylist() for x in whole.set_keys()]
    assert len(pieces) > 10
    for k in (0, 1):
        assert Counter(np.concatenate([x[k] for x in pieces]).tolist()) == Counter(np.concatenate([x[k] for x in weighed]).tolist())


def plain_features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [zlib.crc32(x.encode()) % 10_000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


@pytest.mark.parametrize("sorted_rows", [1 << 16, 3])
def test_resampling_equals_plain_python(spark, awkward, monkeypatch, sorted_rows):
    """With few rows sorted at the end, the cut-off is found by medians."""
    monkeypatch.setattr(resampling, "SORTED", sorted_rows)
    documents = awkward.select("doc_id", "text").union(spark.createDataFrame([(i, prose(i, 15 + i % 9)) for i in range(100, 190)], "doc_id long, text string"))
    target = [(prose(4, 200),), (None,), ("",)]
    rows = [(r.doc_id, *plain_features(r.text)) for r in documents.collect()]
    source, wanted = Counter(b for _, _, own in rows for b in own), Counter(b for (t,) in target for b in plain_features(t)[1])
    s, t, scored = sum(source.values()), sum(wanted.values()), []
    for i, words, own in rows:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000)))) for b in own]
        share = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gains) // len(gains) if gains else 0
        scored.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(share))), len(words)))
    entered = sorted((x for x in scored if x[4] >= 20), key=lambda x: (-x[3], x[0]))
    rank = {x[0]: k for k, x in enumerate(entered[: len(entered) // 4], 1)}
    found = resampling.resample(documents, spark.createDataFrame(target, "text string"))
    assert Counter(map(tuple, found.collect())) == Counter((*x[:4], rank.get(x[0])) for x in scored)
    assert resampling.resample(documents.limit(0), documents.limit(0)).count() == 0


@pytest.mark.parametrize("group", [16_384, 4])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, group):
    """Made-up vectors of few values, so that scores tie, with missing, infinite, short and repeated ones."""
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", group)
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(3)), [float(x) for x in rng.integers(-1, 4, 6) / 4]) for i in range(150)]
    rows += [(200, None, [1.0]), (201, 1, None), (202, 1, [1.0, None]), (203, 1, [math.nan]), (204, 1, [math.inf]), (205, 1, [0.5, 0.25]), (None, 1, [1.0]), (206, 2, []), rows[7], rows[10]]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>").selectExpr("*", "1 AS slot", "2 AS score")
    known = {(i, label, tuple(vector + [0.0] * (6 - len(vector)))) for i, label, vector in rows if i is not None and label is not None and vector is not None and None not in vector and np.isfinite(vector).all()}
    want = set()
    for anchor, label, vector in known:
        if anchor % 10:
            continue
        scored = sorted((-sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(vector, other)), i, own) for i, own, other in known if i != anchor)
        for positive, i, _ in [x for x in scored if x[2] == label][:5]:
            inside = [(score, j) for score, j, own in scored if own != label and -30 * positive <= -100 * score <= -90 * positive]
            want |= {(anchor, i, k, j, -positive, -score) for k, (score, j) in enumerate(inside[:10], 1)}
    found = hard_negatives.mine_negatives(vectors.where("vec_id % 10 = 0"), vectors).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert hard_negatives.mine_negatives(vectors.limit(0), vectors).count() == hard_negatives.mine_negatives(vectors, vectors.limit(0)).count() == 0
