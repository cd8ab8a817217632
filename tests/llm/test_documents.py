"""Every operator over awkward, empty and small documents, against plain Python."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from factorlens.llm import cells, exact_duplicates, language_id, near_duplicates, packing, quality_classifier, quality_rules, sentence_pieces, tables, token_counts, toxicity
from factorlens.llm.components import connected_components
from tests.llm.conftest import prose

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, packing.TOKENIZER)
PIECES = os.path.join(TOKENIZERS, sentence_pieces.MODEL)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 8))
    return len(words), sum(map(len, words)), sum(text.count(x) for x in "#*$%&|<>"), repeated, len(covered)


def test_rule_counts_equal_plain_counts(spark, awkward):
    extra = [(20, "a b c d e f g h " * 9), (21, "x | y\nx | y\n\nz é*"), (22, prose(2, 50)), (23, "well " * 7 + prose(5, 30))]
    documents = awkward.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    texts = {row.doc_id: row.text or "" for row in documents.collect()}
    found = quality_rules.apply_rules(documents).collect()
    assert len(found) == documents.count()
    for row in found:
        counts = plain_counts(texts[row.doc_id])
        assert tuple(row)[1:6] == counts
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)


def test_rule_order_changes_no_verdict(awkward):
    verdicts = [{(r.doc_id, r.kept) for r in quality_rules.apply_rules(awkward, rules).collect()} for rules in (quality_rules.RULES, quality_rules.RULES[::-1])]
    assert verdicts[0] == verdicts[1]
    measured = [("stutters", 5, 1.0), ("repeats_lines", 50, 1.0), ("too_many_symbols", 1, 0.001)]
    assert [r.name for r in quality_rules.order_rules(measured)][:3] == ["too_many_symbols", "repeats_lines", "stutters"]
    assert len(quality_rules.measure_rules(awkward)) == len(quality_rules.RULES)


def test_exact_duplicates(unnamed):
    texts = [(row.doc_id, row.text or "") for row in unnamed.collect()]
    ids, sizes = {}, Counter(text for _, text in texts)
    for doc_id, text in texts:
        ids[text] = max(ids.get(text), doc_id, key=lambda i: i or 0)
    want = Counter((i, ids[t], sizes[t], i == ids[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in texts)
    assert Counter(map(tuple, exact_duplicates.mark_duplicates(unnamed).collect())) == want
    # Texts over the limit are hashed in chunks by many tasks; the result stays the same.
    assert Counter(map(tuple, exact_duplicates.mark_duplicates(unnamed, huge_chars=100).collect())) == want


def test_fingerprints_compose():
    text = prose(4, 400)
    whole, *parts = (tuple(map(int, x)) for x in exact_duplicates.fingerprints(pa.array([text, text[:1001], text[1001:]])))
    assert exact_duplicates.combine(*parts) == whole
    assert exact_duplicates.combine(whole, (0, 0, 0)) == whole


def test_equal_fingerprints_of_different_texts_stay_apart(spark):
    texts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, "b"), (5, "c")], "doc_id long, text string").selectExpr("*", "sha2(text, 256) AS text_sha256")
    colliding = texts.selectExpr("doc_id", "text_sha256", "1L AS length", "7L AS value1", "7L AS value2")
    found = exact_duplicates.same_texts(texts, colliding).collect()
    assert {(r.doc_id, r.keep_id) for r in found if r.doc_id != r.keep_id} == {(1, 3), (2, 4)}


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def plain_groups(texts, size):
    sets, group = {i: shingles(t, size) for i, t in texts.items()}, {}
    for start in sorted(sets):
        waiting = [start] if start not in group else []
        while waiting:
            x = waiting.pop()
            if x not in group:
                group[x] = start
                waiting += [y for y in sets if y not in group and sets[x] and 100 * len(sets[x] & sets[y]) >= 80 * len(sets[x] | sets[y])]
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("cell", "size"), [(1000, 4), (7, 4), (7, 5)])
def test_near_duplicates_equal_brute_force(spark, awkward, monkeypatch, cell, size):
    """Chains of changed copies, some just above and some just under the limit; small cells split large nodes."""
    monkeypatch.setattr(cells, "CELL_MEMBERS", cell)
    rng, rows = np.random.default_rng(1), []
    for group in range(6):
        words = prose(group, 120).split()
        for copy in range(15):
            words = list(words)
            for at in rng.integers(0, len(words), rng.integers(1, 5)):
                words[at] = f"changed{rng.integers(1000)}"
            rows.append((100 + 20 * group + copy, " ".join(words)))
    documents = awkward.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    want = plain_groups({row.doc_id: row.text or "" for row in documents.collect()}, size)
    found = near_duplicates.near_duplicate_groups(documents, words=size).collect()
    assert len(found) == documents.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_cleaning_keeps_texts_that_only_short_shingles_link(spark):
    """Made-up texts of 300 words that differ in 7: similarity 0.83 on four words, 0.79 on five."""
    words = [f"word{i}" for i in range(300)]
    changed = [f"changed{i}" if i % 40 == 20 and i < 280 else word for i, word in enumerate(words)]
    documents = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(documents, words=4).where("kept").count() == 1
    assert corpus_pipeline.drop_near_copies(spark, documents, "").count() == 2


def test_connected_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 3), (3, 5), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 10) for i in range(10, 61)} | {(3, 3), (5, 3)}


def test_packing(unnamed):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = Counter()
    for row in unnamed.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[row.doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    found = packing.pack_documents(unnamed, RANKS).collect()
    assert Counter(tuple(r)[:5] for r in found) == want
    places = defaultdict(list)
    for row in found:
        places[row.sequence_id].append((row.offset, row.length))
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(places) == -(-sum(r.length for r in found) // 2048)


def test_packing_beats_best_fit():
    lengths = np.array([6, 5, 4, 4, 3, 3, 3, 2] * 5 + [1] * 3000)
    sequence, offset = packing.pack_lengths(lengths, 10)
    assert sequence.max() + 1 == -(-lengths.sum() // 10)
    assert max(offset + lengths) == 10
    pieces = packing.Completion([6, 4, 3])
    assert pieces.best_fit(7) == [6] and sorted(pieces.fill(7)) == [3, 4]


def test_short_pieces_fill_sequences():
    """Sequences of 14 pieces and more, which best fit leaves with a gap."""
    lengths = np.random.default_rng(1).integers(100, 156, 3000)
    sequence, offset = packing.pack_lengths(lengths)
    assert sequence.max() + 1 == -(-lengths.sum() // 2048)
    assert max(offset + lengths) <= 2048


def test_every_document_is_decoded_again(spark, awkward, scratch):
    awkward.write.parquet(f"{scratch}/documents.parquet")
    found = sentence_pieces.sampled_pieces(spark, scratch).collect()
    assert len(found) == awkward.count() and all(r.lossless for r in found)


def test_sentence_pieces_round_trip(spark, awkward):
    encoded = sentence_pieces.encode_documents(awkward, PIECES)
    decoded = {r.doc_id: r.text for r in sentence_pieces.decode_documents(encoded, PIECES).collect()}
    assert decoded == {r.doc_id: r.text or "" for r in awkward.collect()}
    first = {r.doc_id: r.ids for r in encoded.collect()}
    assert first == {r.doc_id: r.ids for r in sentence_pieces.encode_documents(awkward.repartition(5), PIECES).collect()}
    other = {r.doc_id: r.ids for r in sentence_pieces.encode_documents(awkward, PIECES, seed=1).collect()}
    assert first[7] != other[7] and first[4] != first[5]


def test_sampled_paths_have_their_share_of_the_weight():
    vocabulary = sentence_pieces.Vocabulary(PIECES)
    word = b" the"
    lattice = sentence_pieces.Lattice(vocabulary, np.frombuffer(word, np.uint8), np.array([0, len(word)]))
    n = 20_000
    ids, counts = lattice.sample(np.zeros(n, np.int64), sentence_pieces.mixed(np.arange(n, dtype=np.uint64)))
    found = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(counts)[:-1]))
    known = {piece: i for i, piece in enumerate(vocabulary.pieces) if piece and len(piece) <= 4 and vocabulary.weights[i] > sentence_pieces.BYTE_WEIGHT}

    def paths(rest):
        return [()] if not rest else [(known[rest[:k]], *more) for k in range(1, len(rest) + 1) if rest[:k] in known for more in paths(rest[k:])]

    weight = {path: np.exp(vocabulary.weights[list(path)].sum()) for path in paths(word)}
    total = sum(weight.values())
    assert set(found) <= set(weight)
    assert all(abs(found[path] / n - w / total) < 0.02 for path, w in weight.items())


def test_token_ledger(spark, awkward, scratch):
    counts = token_counts.count_tokens(awkward, RANKS).cache()
    ledger = token_counts.TokenLedger(spark, scratch)
    assert ledger.totals().count() == 0
    assert ledger.commit("first", token_counts.inserted(counts)) and not ledger.commit("first", token_counts.inserted(counts))
    want = Counter()
    for row in counts.collect():
        want[row.source, row.lang] += row.n_tokens
    assert {(r.source, r.lang): r.tokens for r in ledger.totals().collect()} == dict(want)
    ledger.commit("revision", token_counts.revised(counts.where("doc_id = 4"), counts.where("doc_id = 4").selectExpr("doc_id", "source", "lang", "n_tokens + 5 AS n_tokens", "tokenizer")))
    assert {(r.source, r.lang): r.tokens for r in ledger.totals().collect()}["a", "en"] == want["a", "en"] + 5
    ledger.commit("removal", token_counts.deleted(counts.where("source = 'c'")))
    assert "c" not in {r.source for r in ledger.totals().collect()}


def test_token_totals_cover_every_row(spark, awkward, scratch):
    awkward.write.parquet(f"{scratch}/documents.parquet")
    want = defaultdict(lambda: (0, 0))
    for row in token_counts.count_tokens(awkward, RANKS).collect():
        documents, tokens = want[row.source, row.lang]
        want[row.source, row.lang] = documents + 1, tokens + row.n_tokens
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in token_counts.token_counts(spark, scratch, RANKS).collect()} == want


def test_classifiers_take_awkward_documents(spark, awkward, labels):
    quality = quality_classifier.fit_quality(awkward, labels)
    toxic = toxicity.fit_toxicity(awkward, labels)
    languages = language_id.fit_languages(awkward)
    for scored in (quality_classifier.score_quality(awkward, quality), toxicity.score_toxicity(awkward, toxic), language_id.identify(awkward, languages)):
        found = scored.collect()
        assert len(found) == awkward.count() and all(0 <= r.score <= 1 for r in found)
    unknown = {r.doc_id for r in language_id.identify(awkward, languages).collect() if r.lang_pred == "und"}
    assert unknown == {1, 2, 3, 10}
    assert quality_classifier.keep_quality(awkward, quality, 0.0).count() == toxicity.keep_ordinary(awkward, toxic, 1.1).count() == awkward.count()


def test_empty_tables(spark, awkward, labels):
    none, unlabelled = awkward.limit(0), labels.limit(0)
    assert quality_rules.apply_rules(none, quality_rules.order_rules(quality_rules.measure_rules(none))).count() == 0
    assert exact_duplicates.mark_duplicates(none).count() == near_duplicates.near_duplicate_groups(none).count() == 0
    assert packing.pack_documents(none, RANKS).count() == sentence_pieces.encode_documents(none, PIECES).count() == 0
    for documents in (none, awkward):
        scores = quality_classifier.score_quality(documents, quality_classifier.fit_quality(documents, unlabelled))
        assert scores.count() == toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, unlabelled)).count() == documents.count()
    assert {r.lang_pred for r in language_id.identify(awkward, language_id.fit_languages(none)).collect()} == {"und"}


def test_without_drops_only_what_is_listed(spark):
    documents = spark.range(2000).selectExpr("id AS doc_id", "cast(id AS string) AS text")
    left = tables.without(documents, documents.where("doc_id % 3 = 0").select("doc_id"), "doc_id", words=2)
    assert sorted(r.doc_id for r in left.collect()) == [i for i in range(2000) if i % 3]


def test_cleaning_drops_rows_and_not_ids(spark):
    """Made-up rows that share ids and texts, with columns named like those the filters add."""
    rows = [(5, "a"), (6, "a"), (5, "b"), (None, "a"), (8, "c"), (8, "c"), (9, None), (9, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS Maybe", "3 AS dropped", "4 AS kept")
    left = corpus_pipeline.drop_copies(spark, documents, "")
    assert left.columns == documents.columns
    assert sorted(r.text or "" for r in left.collect()) == ["", "a", "b", "c"]
    near = corpus_pipeline.drop_near_copies(spark, documents, "")
    assert near.columns == documents.columns
    assert sorted(r.text or "" for r in near.collect()) == ["", "", "a", "b", "c"]


def test_pipeline_returns_whole_documents(spark, scratch):
    """Made-up good, bad, toxic and repeated texts; every text that all stages keep is packed once."""
    good = [(i, prose(i, 80)) for i in range(40)]
    bad = [(100 + i, "$$ ## " * 40) for i in range(20)]
    toxic = [(200 + i, prose(i + 50, 40) + " horridword vileword" * 10) for i in range(20)]
    copies = [(300 + i, prose(i, 80)) for i in range(5)] + [(None, prose(7, 80) + " more")]
    documents = spark.createDataFrame(good + bad + toxic + copies, "doc_id long, text string").selectExpr("*", "'en' AS lang", "'s' AS source", "length(text) AS n_chars")
    documents.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, 0) for i, _ in good] + [(i, 0, 0) for i, _ in bad] + [(i, 1, 1) for i, _ in toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = documents
    for (name, stage), most in zip(corpus_pipeline.STAGES[:-1], (66, 46, 41, 40), strict=True):
        docs = tables.stored(stage(spark, docs, scratch))
        assert (name, docs.count(), docs.columns) == (name, most, documents.columns)
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert len({(r.doc_id, r.piece) for r in packed}) == len(packed) == 40


def test_letters_beyond_sixteen_bits():
    """Emoji are no letters, rare scripts are."""
    texts = pa.array(["\U0001F914\U0001F923", "\U00020000", "\U00010330\U00010331", "a", None, "1 2"])
    assert language_id.grams(texts)[2].tolist() == [0, 1, 2, 1, 0, 0]
