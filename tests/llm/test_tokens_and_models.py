"""Token counts, encoding, nearest vectors and models, against other libraries and brute force."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import domain_loss, lexicon, queries, threshold_search, token_counts, toxicity
from ledgerline.llm.byte_bpe import BatchMerger, TokenRuns, by_length

TEXTS = [None, "", " ", "Hello world, it's 12 o'clock", "a  b   c \n\n d\t \n e", "x<|endoftext|> y<|endoftext|>", "ünïcödé 日本語 😀\u0000",
         "a" * 5000, "the quick " * 400, "don't'll  'S ", "Hello world, it's 12 o'clock"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return queries.vocabulary()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' AS n_tokens", "'y' AS token_ids")


def test_counts_equal_the_library(spark, docs, vocabulary, library):
    for r in token_counts.count_tokens(docs, vocabulary, limit=20).collect():
        text = TEXTS[r.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert (r.n_tokens, r.over_limit, r.n_bytes) == (len(ids), len(ids) > 20, len(text.encode()))
        assert len(library.encode(text[:r.fitting_chars], add_special_tokens=False).ids) <= 20


def test_running_counts_answer_every_prefix_and_budget(spark, vocabulary, library):
    texts = ["we'll  see\n they've \n\n 12 naïve 日本 😀!!<|endoftext|> y ", "don't  <|endoftext|>", "qzxj" * 30, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in token_counts.count_tokens(docs, vocabulary, limit=7).collect():
        text = texts[r.doc_id]
        want = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert r.prefix_tokens == want
        assert r.fitting_chars == max(i for i, n in enumerate(want) if n <= 7)


def test_prefix_table_counts_every_prefix(vocabulary):
    counter = token_counts.PrefixCounter(vocabulary)
    for piece in (b" thinking", b"aaaaaaaaaaa", " naïveté".encode(), b" otherwhish"):
        assert counter.prefix_table(piece) == [len(vocabulary.merge(piece[:i])) for i in range(len(piece) + 1)]


def test_pieces_merged_together_equal_those_merged_alone(vocabulary):
    random = np.random.default_rng(3)
    pieces = {" thinking".encode(), b"a", b"a" * 99, b"a" * 300, " naïveté".encode()}
    pieces |= {bytes(random.choice(list(b" aeinrst\xc3\xa9"), n).tolist()) for n in random.integers(1, 30, 2000)}
    pieces, runs = sorted(pieces), TokenRuns(len(pieces))
    BatchMerger(vocabulary).merge(by_length(pa.array(pieces, pa.large_binary()), np.arange(len(pieces))), runs)
    assert [runs.take(np.array([i]))[0].tolist() for i in range(len(pieces))] == [vocabulary.merge(p) for p in pieces]


@pytest.mark.parametrize("words", [0, 3, 1000])
def test_round_trip_with_any_lexicon(spark, docs, vocabulary, library, words):
    encoded = lexicon.encode_texts(docs, vocabulary, lexicon_words=words)
    for r in lexicon.decode_ids(encoded, vocabulary).collect():
        assert r.token_ids == library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.decoded == (TEXTS[r.doc_id] or "")


def test_encoding_and_decoding_in_one_step(spark, docs, vocabulary):
    two_steps = lexicon.decode_ids(lexicon.encode_texts(docs, vocabulary).drop("text"), vocabulary)
    one_step = lexicon.encode_and_decode(docs, vocabulary)
    assert one_step.columns == two_steps.columns and sorted(map(str, one_step.collect())) == sorted(map(str, two_steps.collect()))
    assert lexicon.encode_and_decode(docs.limit(0), vocabulary).collect() == []


def test_frequent_words_fit_the_limit(spark):
    # Words made up for the test; "w9" occurs most often. One text has no spaces at all.
    texts = [" ".join(f"w{i}" for i in range(10) for _ in range(2 ** i)), "x" * 100_000, "x" * 100_000]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert set(lexicon.frequent_words(table, 3)) == {"w9", "w8", "w7"}
    assert set(lexicon.frequent_words(table, 100)) == {f"w{i}" for i in range(1, 10)}
    assert lexicon.frequent_words(table, 0) == lexicon.frequent_words(table.limit(0), 5) == []


def test_lexicon_shares_endings_and_finds_only_its_words():
    words = {b"king": [1], b"kings": [2, 3], b"ring": [], b"rings": [4]}
    compiled = lexicon.Lexicon(lexicon.compile_lexicon(sorted(words.items())))
    asked = [*words, b"kin", b"kingss", b""]
    for held, want in ((compiled, [*words.values(), [], [], []]), (lexicon.Lexicon(lexicon.compile_lexicon([])), [[]] * 7)):
        runs = TokenRuns(len(asked))
        held.find(by_length(pa.array(asked, pa.large_binary()), np.arange(len(asked))), runs)
        assert [runs.take(np.array([i]))[0].tolist() for i in range(len(asked))] == want
    assert len(compiled.finals) == 6


def test_nearest_vectors_match_brute_force(spark):
    random = np.random.default_rng(5)
    rows = [(i, [int(x) for x in random.integers(-9, 9, 6)]) for i in range(300)] + [(300, None), (301, [1, None, 2, 3, 4, 5]), (302, [1, 2])]
    rows += [(400 + i, rows[7][1]) for i in range(20)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    got = sorted(map(tuple, threshold_search.nearest(table, table.filter("id % 50 = 0 OR id = 302"), 5, candidate_block=64, query_block=3).collect()))
    whole = [(i, v) for i, v in rows if v and len(v) == 6 and None not in v]
    want = []
    for q, v in whole:
        if q % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole if i != q)[:5]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == sorted(want)


def test_search_stops_before_the_end_of_its_lists():
    vectors = np.zeros((10_000, 2), dtype=np.int64)
    vectors[:, 0] = np.arange(10_000)
    ids, scores, scored = threshold_search.SortedLists(np.arange(10_000), vectors).top(np.array([1, 0]), -1, 3)
    assert list(ids) == [9999, 9998, 9997] and list(scores) == list(ids) and scored < 1000


def test_domain_loss_prefers_texts_like_the_target(spark):
    rows = [(i, "the cat sat on the mat " * 5 if i % 2 else "stocks fell as rates rose again " * 5) for i in range(40)] + [(40, None), (41, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in domain_loss.score_domain(docs, docs.filter("doc_id < 20 AND doc_id % 2 = 1"), frequent=5).collect()}
    assert max(got[i].difference for i in range(21, 40, 2)) < 0 < min(got[i].difference for i in range(0, 40, 2))
    assert got[40].n_words == got[41].n_words == 0 and got[40].difference == 0
    assert domain_loss.score_domain(docs.limit(0), docs.limit(0), frequent=5).count() == 0


def bigram_differences(texts, wanted):
    """Loss differences from plain dictionaries of all words and pairs."""
    rows = [["", *t.split(), ""] for t in texts]
    models = []
    for chosen in (wanted, range(len(texts))):
        pairs = Counter(p for i in chosen for p in zip(rows[i], rows[i][1:]))
        single = Counter(w for i in chosen for w in rows[i][1:])
        models.append((pairs, single, sum(single.values())))
    total, distinct = models[0][2], len(models[1][1])

    def loss(row, pairs, single, size):
        scale = total / size
        chances = [(scale * pairs[a, b] + 50 * (scale * single[b] + 1) / (total + distinct)) / (scale * single[a] + 50) for a, b in zip(row, row[1:])]
        return -np.mean(np.log(chances))

    return [loss(row, *models[0]) - loss(row, *models[1]) for row in rows]


@pytest.mark.parametrize("frequent", [0, 3, 1000])
def test_domain_loss_counts_every_word(spark, monkeypatch, frequent):
    monkeypatch.setattr(domain_loss, "GROUP_WORDS", 300)
    random = np.random.default_rng(4)
    # Rare subject words with the same endings: only the whole words tell the two subjects apart.
    subjects = [[f"{start}{i}ation" for i in range(30)] for start in ("gen", "tax")]
    texts = [" ".join(random.permutation([*random.choice(subjects[i % 2], 6), *["the", "of", "and"] * 4])) for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.difference for r in domain_loss.score_domain(docs, docs.filter("doc_id < 60 AND doc_id % 2 = 0"), frequent).collect()}
    assert [got[i] for i in range(80)] == pytest.approx(bigram_differences(texts, range(0, 60, 2)), abs=1e-5)
    assert max(got[i] for i in range(60, 80, 2)) < min(got[i] for i in range(61, 80, 2))


def test_gradients_match_finite_differences():
    random = np.random.default_rng(1)
    network = toxicity.Network.start(np.zeros(toxicity.BUCKETS), np.zeros(toxicity.BUCKETS), 1)
    x, mask = random.standard_normal((5, 3, 8)).astype(np.float32), np.ones((5, 3), np.float32)
    mask[3:, 1] = 0
    labels = np.array([1, 0, 1], np.float32)

    def loss():
        logits = network.forward(x, mask)[0].astype(float)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for values, gradient in zip(network.parameters(), network.gradients(x, mask, labels)[0]):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept = values[at]
        values[at] = kept + 1e-2
        above = loss()
        values[at] = kept - 1e-2
        below = loss()
        values[at] = kept
        assert (above - below) / 2e-2 == pytest.approx(gradient[at], rel=0.05, abs=1e-4)


def test_toxicity_learns_words_and_finds_them_anywhere(spark):
    # "grobnik" stands for an insult; it is made up for the test.
    random = np.random.default_rng(2)
    plain = [" ".join(random.choice(["tree", "house", "river", "stone", "cloud", "green"], 100)) for _ in range(200)]
    texts = [t if i % 2 else t.replace("river", "grobnik", 1) for i, t in enumerate(plain)]
    network = toxicity.train(texts, [1 - i % 2 for i in range(200)], passes=6)
    rows = [(0, "tree house " * 3000 + "Grobnik! " + "stone " * 500), (1, "tree house " * 3000), (2, None), (3, "")]
    got = {r.doc_id: r for r in toxicity.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), network).collect()}
    assert [got[i].predicted for i in range(4)] == [1, 0, 0, 0]
    assert toxicity.train([], []).layers


def test_toxicity_takes_texts_of_signs_only(spark):
    # Texts made up for the test; words are stripped of signs, which leaves nothing of these.
    signs = ["---", "!!! ???", "--- good", "", None]
    network = toxicity.train(["!!!", "---", "...", "?"], [0, 1, 0, 1], passes=1)
    assert toxicity.train(["good", "bad"] * 20, [0, 1] * 20, passes=2).layers
    table = spark.createDataFrame(list(enumerate(["good", *signs])), "doc_id long, text string").coalesce(1)
    scores = [r.score for r in toxicity.score_texts(table, network).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    words = toxicity.Words(network)
    for text in ["good", *filter(None, signs)]:
        words.windows([text])
    assert toxicity.score_texts(table.limit(0), network).collect() == []
