"""Text operations against brute force and exact round trips, on small made-up texts with odd rows."""

import os
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from keelhouse.llm import texts as text_tools
from keelhouse.llm import (
    decontamination, host_quality, language_id, ngram_join, private_data, quotation_linking, secret_scan, sequence_packing, token_counts, toxicity,
)

SCHEMA = "doc_id LONG, text STRING, source STRING, n_chars INT, spans STRING, row INT"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies of one base, runs of spaces, marks, an empty, a blank and a null text."""
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in random.integers(0, 400, 300)]
    copies = []
    for i in range(12):
        words = list(base)
        for at in random.integers(0, 300, i):
            words[at] = "changed"
        copies.append(" ".join(words))
    odd = [None, "", "  \n ", "one", "Two words", "two WORDS", "a  b\n\n\n c\t d ", " lead", "▁mark <s> <|endoftext|> x", "é" * 3000, "x " * 5000, "\r\n\x1c y z"]
    return copies + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with column names that the operations use themselves; the last row is repeated and one has no id."""
    rows = [(i, t, "host", len(t or ""), "s", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id here", None, None, None, None)], SCHEMA)


def test_token_counts_equal_the_tokenizer(docs, texts):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    got = [(r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, vocabulary("piece_bpe_32k.model"), cached_words=5).collect()]
    assert len(got) == len(texts) + 2
    assert {g for g in got if g[0] is not None} == {(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}


@pytest.mark.parametrize("text", [" " * 1_200_000 + "x", "a" + "\n" * 300_000 + " b" + " " * 100_001, "." * 1_000_000, "a" * 1_000_000])
def test_very_long_runs_are_encoded_as_by_the_tokenizer(text):
    """Made-up texts that are one long run of a character."""
    from tokenizers import Tokenizer

    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoding = sequence_packing.byte_encoding(*sequence_packing.byte_ranks(file.read()))
    expected = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert sequence_packing.encode_text(encoding, text, special=True).tolist() == expected


def test_words_after_line_breaks_count_as_in_the_tokenizer():
    """Made-up texts in which a word follows a line break, next to runs of spaces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    lengths = token_counts.Lengths(model, token_counts.frequent_lengths(model), 100)
    parts = ["hello", "x", "world", "\n", "\n\n", " ", "  ", " \n", "\nhello", "été"]
    random = np.random.default_rng(5)
    mixed = ["".join(parts[i] for i in random.integers(0, len(parts), 12)) for _ in range(500)]
    for text in ["a \nhello", "hello x\n\nhello  world\nhello", " a\nhello", "a\nhello ", *mixed]:
        assert token_counts.text_length(text, lengths) == len(model.encode(text)), repr(text)


def test_packing_covers_every_id_once(docs, texts):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    limits = sequence_packing.Limits(tokens=256, segments=6, loss_tokens=256, waiting=8)
    pieces = sequence_packing.with_checksums(sequence_packing.pack_documents(docs.dropDuplicates(["doc_id"]), vocabulary("byte_bpe_50k.json"), limits=limits)).toPandas()
    for key, own in pieces.dropna().sort_values("start").groupby("doc_id"):
        ids = [*tokenizer.encode(texts[int(key)] or "", add_special_tokens=False).ids, 0]
        assert list(own.start) == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert all(zlib.crc32(np.array(ids[a : a + n], "<u4").tobytes()) == c for a, n, c in zip(own.start, own.length, own.ids_crc32))
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 256 and len(own) <= 6


@pytest.mark.parametrize("tile", [False, True])
def test_similarity_classes_equal_brute_force(docs, texts, tile, monkeypatch):
    if tile:
        monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 1)
        monkeypatch.setattr(ngram_join, "PIVOT_ROUNDS", 0)
        monkeypatch.setattr(ngram_join, "SHORT_COLUMN", 1)
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    least = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    classes = ngram_join.link_texts(docs, ngram_join.Similarity(4, 85))
    got = {(r.doc_id, r.n_grams, r.class_id) for r in classes.collect()}
    assert got - {(None, 1, None)} == {(i, len(s), least[i]) for i, s in enumerate(sets)}
    kept = [r.doc_id for r in ngram_join.one_per_class(docs, classes).collect()]
    assert sorted(k for k in kept if k is not None) == sorted(set(least)) and None in kept


def test_quality_counts(docs):
    line = b"a b c\n\nx # y\na b c\n \n"
    assert host_quality.text_counts(line, host_quality.WordHashes()) == (9, 9, 1, 1, 6)
    judged = host_quality.judge_documents(docs).collect()
    assert len(judged) == docs.count() and not any(r.kept for r in judged if r.n_words < 50)


def test_secrets_and_private_data(spark):
    """All credentials and personal data here are made up for the test."""
    secret = "é token: secret: 0123456789abcdef00 AKIA" + "A" * 14 + " ghp_" + "b1" * 18
    rows = [(1, secret), (2, None), (2, ""), (None, 'API_KEY = "abcdefghijkl"'), (3, "4111 1111 1111 1111 a@b.co 256.1.1.1 10.0.0.255 +1 (212) 555-0100")]
    docs = spark.createDataFrame([(i, t, "h", len(t or ""), "s", 1) for i, t in rows], SCHEMA)
    spans = lambda found: {(r.doc_id, r.text): [(s.kind, r.text[s.start : s.end]) for s in r.spans] for r in found.collect()}
    found = spans(secret_scan.scan_secrets(docs))
    assert found[1, secret] == [("hex", "0123456789abcdef00"), ("access", "AKIA" + "A" * 14), ("git_token", "ghp_" + "b1" * 18), ("hex", "b1" * 18)]
    assert found[2, ""] == [] and found[None, rows[3][1]] == [("assign", 'API_KEY = "abcdefghijkl')]
    clean = secret_scan.without_secrets(docs)
    assert clean.columns == docs.columns and clean.filter("text LIKE '%AKIA%'").isEmpty() and clean.filter("text IS NULL").count() == 1
    found = spans(private_data.find_private_data(docs))
    assert [k for k, _ in found[3, rows[4][1]]] == ["card", "email", "ip", "phone"]


def test_words_that_reveal_an_entity_are_found(spark):
    """Made-up messages: one name always stands near one address."""
    rows = [(i, f"note{i} from zebulon <z@example.com> about item{i}") for i in range(6)] + [(i, f"plain text about item{i}") for i in range(6, 200)]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id LONG, text STRING"))
    assert found.filter("exists(spans, s -> s.kind = 'term' AND lower(s.value) = 'zebulon')").count() == 6
    assert private_data.sanitised(found).filter("text LIKE '%zebulon%' OR text LIKE '%z@example%'").isEmpty()


def test_revealing_words_are_found_without_an_id(spark):
    """Made-up messages, none with an id."""
    rows = [(None, f"note{i} from zebulon <z@example.com>") for i in range(6)] + [(None, f"plain text {i}") for i in range(200)]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id LONG, text STRING"))
    assert found.count() == 206 and found.filter("exists(spans, s -> s.value = 'zebulon')").count() == 6


def test_short_names_far_from_an_address_are_found(spark):
    """Made-up messages: a three-letter name in the greeting, its address in the signature; copies are no evidence."""
    filler = " ".join(["plain words"] * 20)
    rows = [(i, f"Dear Kim, note{i} {filler} about item{i} k@example.com") for i in range(6)] + [(6, f"Dear Bob {filler} b@example.com")] * 9
    rows += [(i, f"Dear all, {filler} about item{i}") for i in range(7, 200)]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id LONG, text STRING"))
    terms = [s.value for r in found.collect() for s in r.spans if s.kind == "term"]
    assert terms == ["Kim"] * 6


def test_edited_benchmark_passage_is_found(spark):
    item = " ".join(f"q{i}" for i in range(40))
    edited = " ".join("new" if i % 9 == 4 else f"q{i}" for i in range(40))
    rows = [(1, f"x y {item} z"), (2, f"some words {edited}"), (3, "q1 q2 q3 q4 and nothing else"), (4, None), (5, "")]
    leaks = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id LONG, text STRING"), spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id LONG, text STRING"))
    assert {(r.doc_id, r.item_id, r.first_word, r.end_word) for r in leaks.collect()} == {(1, 7, 2, 42), (2, 7, 2, 42)}


def test_heavily_edited_benchmark_passages_are_found(spark):
    """Made-up copies with every 4th to 8th word replaced or a word put in, next to none or several exact copies."""
    item = [f"q{i}" for i in range(40)]
    edited = [" ".join(["lead", *("new" if i % n == n - 1 else w for i, w in enumerate(item))]) for n in range(4, 9)]
    edited += [" ".join(f"{w} new" if i % n == n - 1 else w for i, w in enumerate(item)) for n in (2, 3)]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id LONG, text STRING")
    for copies in (0, 5):
        rows = list(enumerate([*edited, *[" ".join(item)] * copies, "q1 q2 q3 q4 q5 and nothing else"]))
        leaks = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id LONG, text STRING"), benchmark)
        assert sorted(r.doc_id for r in leaks.collect()) == list(range(len(edited) + copies))


def test_no_passage_with_enough_score_is_passed_over():
    """Random edits of random made-up items, against an alignment with every text."""
    random, scores, found = np.random.default_rng(11), decontamination.Alignment(), 0
    items = [random.integers(0, 60, n).astype(np.uint64) for n in random.integers(4, 45, 40)]
    index = decontamination.Index(items, scores)
    for _ in range(400):
        text = random.integers(0, 60, 30).tolist()
        rate = random.uniform(0, 0.7)
        for word in items[random.integers(len(items))].tolist():
            edit = random.integers(3) if random.random() < rate else 3
            text += [[1000], [], [word, 1000], [word]][edit]
        text = np.array(text, np.uint64)
        got = {i for i, passages in index.passages(text) for _ in decontamination.aligned(items[i], text, passages, scores)}
        want = {i for i, w in enumerate(items) if decontamination.best_alignment(w, text, scores)[0] >= scores.least * scores.match * len(w)}
        assert got == want
        found += len(want)
    assert found > 200


def test_learned_models_on_odd_texts(docs):
    languages = language_id.fit([("the cat and the dog " * 5, "en"), ("le chat et le chien " * 5, "fr")] * 5)
    labelled = {r.doc_id: r.lang_pred for r in language_id.label_texts(docs, languages).collect()}
    assert labelled[12] == labelled[13] == labelled[14] == "und" and labelled[15] in ("en", "fr")
    # Made-up insults; the second text hides one behind inserted characters.
    model = toxicity.fit([(f"you are a nasty idiot number{i}".encode(), 1) for i in range(30)] + [(f"you are a nice person number{i}".encode(), 0) for i in range(60)])
    close = toxicity.Closeness(model.landmarks, model.self_kernel)
    plain, hidden, clean = model.scores(close.of_texts([toxicity.plain_words(t) for t in (b"what an idiot", b"what an id*iot", b"what a day")]))
    assert plain > hidden > clean
    assert toxicity.score_texts(docs, model).count() == docs.count()


def test_every_insult_stays_a_landmark():
    """Made-up insults: forty different ones, each in a fortieth of the toxic texts, next to many copies of one toxic text."""
    random = np.random.default_rng(2)
    insults = ["".join(map(chr, random.integers(97, 123, 8))).encode() for _ in range(40)]
    plain = [b"w%d" % i for i in range(100, 400)]
    some = lambda: [plain[i] for i in random.choice(300, 12, replace=False)]
    toxic = [[*some(), insults[i % 40]] for i in range(400)]
    clean = [some() for _ in range(1600)]
    for copies in (0, 250):
        texts = [*toxic, *[toxic[0]] * copies, *clean]
        landmarks = toxicity.pick_landmarks(texts, np.arange(len(texts)) < 400 + copies)
        assert set(insults) <= set(landmarks) and len(landmarks) < 60


def test_replies_follow_their_quotes(spark):
    """A made-up conversation: the last message answers the first."""
    rows = [(1, 0, "Hello  there"), (1, 1, "> hello there\nHi"), (1, 2, "> > Hello there\n> Hi\nFine"), (1, 3, "> Hello\n> there\nLate"), (1, 4, None)]
    out = quotation_linking.link_quotes(spark.createDataFrame(rows, "conv_id LONG, turn LONG, text STRING")).collect()
    assert {(r.turn, r.parent, r.root, r.depth, r.text) for r in out} == {
        (0, None, 0, 0, "Hello  there"), (1, 0, 0, 1, "Hi"), (2, 1, 0, 2, "Fine"), (3, 0, 0, 1, "Late"), (4, None, 4, 0, None)}


def test_partial_and_interleaved_quotes_are_linked(spark):
    """A made-up conversation: parts of messages are quoted, with answers between them; message 5 answers a lost one."""
    rows = [
        (0, "First point\nmore of it\n\nSecond point"), (1, "Another matter altogether"), (2, "> second point\nAgreed"),
        (3, "> First point\n> more of it\nYes\n> Second point\nNo"), (4, "> Another matter altogether\nOne\n> Agreed\nTwo"),
        (5, "> > Another matter altogether\n> a lost answer\nThree"), (200, "> First point more of it\nLate"), (201, "> never said\nFour"),
    ]
    out = quotation_linking.link_quotes(spark.createDataFrame([(1, *r) for r in rows], "conv_id LONG, turn LONG, text STRING")).collect()
    assert {r.turn: r.parent for r in out} == {0: None, 1: None, 2: 0, 3: 0, 4: 1, 5: 1, 200: 0, 201: None}


def test_empty_table(spark, docs):
    none = docs.limit(0)
    assert ngram_join.link_texts(none).isEmpty() and secret_scan.scan_secrets(none).isEmpty() and private_data.find_private_data(none).isEmpty()
    assert host_quality.judge_documents(none).isEmpty() and decontamination.find_leaks(none, none.withColumnRenamed("doc_id", "item_id")).isEmpty()


def test_word_hashes_tell_words_apart_as_splitting_does():
    # Made-up words and odd white space.
    text = b" One ONE, two\x0btwo... 'two' \xc3\x9f\x85 ... \"\" don't dont.\n" * 50
    for edges in (b"", b".,'\""):
        words = [w.strip(edges) if edges else w for w in text.lower().split()]
        hashes = text_tools.word_hashes(text, edges).tolist()
        assert len(hashes) == len(words) and len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
    assert len(text_tools.word_hashes(None)) == len(text_tools.word_hashes(b" \n")) == 0
    long = text * (text_tools.BLOCK_BYTES // len(text) + 2)
    assert (text_tools.word_hashes(long) == np.tile(text_tools.word_hashes(text), len(long) // len(text))).all()


def host_counts(spark, rates, docs_per_host, seed):
    """Made-up hosts whose documents fail at the given rates."""
    failed = np.random.default_rng(seed).random((len(rates), docs_per_host)) < np.array(rates)[:, None]
    return spark.createDataFrame([(f"h{i}", bool(f)) for i, row in enumerate(failed) for f in row], "host STRING, base_failed BOOLEAN")


def test_hosts_are_not_rejected_by_chance(spark):
    """3,000 hosts of three documents fail alike; some hosts really fail more often than others."""
    alike = host_quality.host_verdicts(host_counts(spark, [0.3] * 3000, 3, 1))
    assert alike.filter("host_rejected").count() == 0
    mixed = host_quality.host_verdicts(host_counts(spark, [0.9] * 20 + [0.1] * 200, 30, 2)).collect()
    assert {r.host for r in mixed if r.host_rejected} == {f"h{i}" for i in range(20)}
    assert host_quality.host_verdicts(host_counts(spark, [1.0], 5, 3)).collect()[0].host_rejected


def test_texts_that_differ_from_one_base_meet_without_all_pairs(spark):
    """Made-up texts, each the same base with three words of its own: no two of them link, and few are compared."""
    base = [f"w{i}" for i in range(80)]
    texts = []
    for i in range(200):
        words = list(base)
        for at in np.random.default_rng(i).choice(80, 3, replace=False):
            words[at] = f"own{i}-{at}"
        texts.append(" ".join(words))
    texts.append(texts[7] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    found = {r.doc_id: r.class_id for r in ngram_join.link_texts(docs, ngram_join.Similarity(4, 85)).collect()}
    sets = [set(zip(*(t.split()[k:] for k in range(4)))) for t in texts]
    links = {(a, b) for a, b in combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    assert links == {(7, 200)}
    assert found == {i: 7 if i == 200 else i for i in range(201)}
    grams = spark.createDataFrame([(i, [hash(g) for g in s]) for i, s in enumerate(sets)], "id LONG, grams ARRAY<LONG>")
    light = set(range(len(sets))) - {r.id for r in ngram_join.heavy_sets(grams.select("id"), grams, ngram_join.Similarity(4, 85)).collect()}
    assert light & {7, 200} and len(light) < 60


def test_texts_are_not_moved_to_meet_their_secrets(spark):
    """A made-up token in one of many texts; joins are only broadcast where the code asks for it."""
    docs = spark.createDataFrame([(i, "token = abcdefghijkl123" if i == 7 else f"text {i}") for i in range(50)], "doc_id LONG, text STRING")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        clean = secret_scan.without_secrets(docs)
        plan = clean._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert {r.doc_id for r in clean.collect() if "<ASSIGN>" in r.text} == {7}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_near_copies_are_compared_by_their_changes(spark, monkeypatch):
    """Made-up texts: 150 copies of one text with up to eight changed words, some of which several copies share."""
    rng, texts = np.random.default_rng(5), []
    for i in range(150):
        words = [f"w{k}" for k in range(100)]
        for at in rng.choice(100, i % 9, replace=False):
            words[at] = f"own{i}-{at}" if i % 4 else f"shared{at}"
        if i > 120:
            words = texts[i - 60].split() + [f"end{i}"]
        texts.append(" ".join(words))
    sets = [set(zip(*(t.split()[k:] for k in range(4)))) for t in texts]
    least = list(range(150))
    links = [(a, b) for a, b in combinations(range(150), 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in range(10):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    compared, linked = [], ngram_join.linked
    monkeypatch.setattr(ngram_join, "linked", lambda likely, *rest: compared.append(likely.count()) or linked(likely, *rest))
    found = ngram_join.link_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING"), ngram_join.Similarity(4, 85)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(least)) and len(set(least)) > 20
    assert sum(compared) < 150 * 149 / 2 / 10


def test_long_sets_that_meet_few_others_are_not_moved_whole(spark, monkeypatch):
    """Twenty sets of 100 n-grams share one n-gram; looking at 2,000 n-grams would cost more than their 190 pairs."""
    tested, heavy_sets = [], ngram_join.heavy_sets
    monkeypatch.setattr(ngram_join, "heavy_sets", lambda ids, *rest: tested.append(ids.count()) or heavy_sets(ids, *rest))
    entries = spark.createDataFrame([(i, 100, 7, 20, i) for i in range(20)], "id LONG, n_grams LONG, gram LONG, n LONG, class_id LONG")
    grams = spark.createDataFrame([(i, [7, *range(100 * i + 100, 100 * i + 199)]) for i in range(20)], "id LONG, grams ARRAY<LONG>")
    assert ngram_join.product(entries, grams, ngram_join.Similarity(4, 85)).isEmpty()
    assert tested == [0]


def test_texts_that_share_a_passage_are_not_read_whole(spark, monkeypatch):
    """Made-up texts: ten pairs that share a sixth of their words, and one pair that links."""
    passage = [" ".join(f"p{i}-{k}" for k in range(20)) for i in range(10)]
    texts = [f"{passage[i // 2]} {' '.join(f'own{i}-{k}' for k in range(100))}" for i in range(20)]
    texts.append(texts[3] + " end")
    read, gram_sets = [], ngram_join.gram_sets
    monkeypatch.setattr(ngram_join, "gram_sets", lambda docs, *rest: read.extend(r.doc_id for r in docs.collect()) or gram_sets(docs, *rest))
    found = ngram_join.link_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING"), ngram_join.Similarity(4, 85)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: 3 if i == 20 else i for i in range(21)}
    assert set(read) == {3, 20}


def test_sketches_never_rule_out_what_sets_share():
    """Random sets of like sizes: the bound is never below the true overlap, and close to it."""
    random = np.random.default_rng(4)
    for size in [1, 2, 15, 16, 17, 250, 256, 257, 3000]:
        for share in (0, 0.5, 0.9, 1):
            both = random.integers(0, 2**63, int(size * share), np.uint64)
            a, b = (np.unique(np.concatenate([both, random.integers(0, 2**63, n - len(both), np.uint64)])) for n in (size, size + size // 8))
            most = ngram_join.most_overlap(ngram_join.sketch(a), ngram_join.sketch(b), len(a), len(b))
            assert len(both) <= most <= len(both) + 6 + 0.35 * (size - len(both))


def test_an_id_with_several_texts_links_where_any_does(spark):
    """Made-up texts; id 3 stands for two of them, one of which is repeated."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (2, b), (3, a + " end"), (3, b + " end"), (3, b + " end"), (4, c)]
    found = ngram_join.link_texts(spark.createDataFrame(rows, "doc_id LONG, text STRING"), ngram_join.Similarity(4, 85)).collect()
    assert sorted((r.doc_id, r.class_id) for r in found) == [(1, 1), (2, 1), (3, 1), (3, 1), (3, 1), (4, 4)]


def plain_private_data(text):
    """The patterns of personal data by plain regex search, each match judged on its own."""

    def luhn(digits):
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, keep) in enumerate(rules) for m in re.finditer(pattern, text) if keep(m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_private_data_equals_plain_search(spark):
    """Made-up texts of fragments that form, break and join addresses and numbers."""
    parts = ["a", "b.c", "@", "@x", ".com", "_d", "-", " ", "+", "%", "1", "12", ".", "255", "256", "0010", "4111 1111", "1111-1111", "(0)", "é", "\n", "10.0.0.1", "+1 212 555"]
    random = np.random.default_rng(11)
    texts = ["".join(parts[i] for i in random.integers(0, len(parts), 14)) for _ in range(1500)] + ["a@b.cc_d@e.ff", "1.2.3.4.5.6.7.8.9", "x@y@z.co", "😀 a@b.co"]
    found = private_data.find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING"))
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind != "term"] for r in found.collect()}
    assert got == {i: plain_private_data(t) for i, t in enumerate(texts)}


def test_long_runs_are_searched_in_linear_time(spark):
    """Made-up texts of a million digits, letters or short numbers; at square cost they would take hours."""
    texts = ["7" * 1_000_000, "a" * 1_000_000 + " @", "12, " * 250_000 + "a@b.co"]
    found = private_data.find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING"))
    assert {r.doc_id: [s.kind for s in r.spans] for r in found.collect()} == {0: [], 1: [], 2: ["email"]}


def test_words_with_combining_marks_stay_whole(spark):
    """Made-up messages: a Hindi name with vowel signs always stands near one address."""
    rows = [(i, f"note{i} हिन्दी <h@example.com>") for i in range(6)] + [(i, f"plain text {i}") for i in range(6, 200)]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id LONG, text STRING"))
    assert [s.value for r in found.collect() for s in r.spans if s.kind == "term"] == ["हिन्दी"] * 6


def test_texts_reach_python_in_small_batches(spark):
    """Made-up texts of 100,000 letters, 20 MB in one partition."""
    docs = spark.range(0, 200, 1, 1).selectExpr("id AS doc_id", "repeat('x', 100000) AS text")
    schema = docs.select("doc_id").schema
    assert text_tools.map_texts(docs, "doc_id", "text", schema, lambda texts: ((key,) for key, _ in texts)).count() == 200

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": [batch.nbytes]})

    assert max(r.doc_id for r in docs.mapInArrow(sizes, schema).collect()) <= 2 * text_tools.BATCH_BYTES
