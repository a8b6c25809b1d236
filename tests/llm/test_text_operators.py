"""Text operators against brute-force versions on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import bpe, chat, language_model, lines, near_duplicates, nearest, packing, quality, secrets, sharding
from marketlake.llm.staging import stage

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = " ".join(f"wort{i} der und" for i in range(60))
SCHEMA = "doc_id long, text string, lang string, source string, n_lines string, token_ids string, shard string"

# Made up for these tests: copies, near copies, shared lines, odd characters and a false credential.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    BASE,
    BASE,
    BASE.upper(),
    BASE + " mehr",
    BASE.replace("wort7 ", "anders "),
    "a b c d e f g h i j k l " * 30,
    "x" * 40_000,
    "é̀ İ ΣΑΣ 日本語 don't 12³ <|endoftext|>\r\nEnd\n\nEnd\nend ",
    'key token = "0123456789abcdef0123456789abcdef01234567" and 4012888888881881 more',
    *[f"Shared Line\nown line {i}\n  shared line\t" for i in range(12)],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", "web", "x", "y", "z") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall(text or "")


def test_bpe_equals_tiktoken_and_decodes(docs, empty):
    content = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    vocabulary = bpe.Vocabulary(content.splitlines())
    ranks = {t: i for i, t in enumerate(vocabulary.tokens) if t}
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    out = bpe.decode(bpe.encode(docs, content), content).collect()
    assert len(out) == len(TEXTS)
    for row in out:
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == known.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert row.shard == "z"
    assert bpe.encode(empty, content).count() == 0


def test_long_pieces_merge_as_one_by_one():
    content = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    vocabulary = bpe.Vocabulary(content.splitlines())
    rng = np.random.default_rng(3)
    for letters in ("ab", "theinr", "=-", "aeiou"):
        piece = "".join(rng.choice(list(letters), 250)).encode()
        ids = vocabulary.byte_ids[np.frombuffer(piece, np.uint8)]
        assert vocabulary.encoder._encode_long(ids).astype("<i4").tobytes() == vocabulary.encode_pieces([piece])[0]


def test_packing_holds_every_token_once(docs, empty):
    content = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(docs, content, capacity=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(TEXTS):
        ids = [n for start, part, _ in sorted(by_doc[i]) for n in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert {t for *_, t in by_doc[i]} == {len(ids)}
    for parts in by_sequence.values():
        filled = 0
        for offset, length in sorted(parts):
            assert offset == filled
            filled += length
        assert filled <= 256 and filled & (filled - 1) == 0
    assert packing.pack(empty, content).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_language_model_base_score_and_gain(spark, docs, empty):
    odd = F.col("doc_id") % 4 != 1
    out = {r.doc_id: r for r in language_model.score(docs, odd, F.col("doc_id") % 8 == 0).collect()}
    lower = {i: i + 32 for i in range(65, 91)}
    tokens = [words((t or "").translate(lower)) + ["\n"] for t in TEXTS]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 != 1 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for i, t in enumerate(tokens):
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t)
        assert out[i].base_score == pytest.approx(base)
        assert (out[i].n_tokens, out[i].n_known, out[i].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert out[i].score < 0
    assert language_model.score(empty, odd, odd).count() == 0


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    rng = np.random.default_rng(1)
    languages = [["the", "of", "and", "to"], ["der", "die", "und", "zu"], ["le", "de", "et", "la"]]
    text = lambda i: " ".join(w for _ in range(60) for w in (rng.choice(languages[i % 3]), f"{'xyz'[i % 3]}{rng.integers(400)}"))
    df = spark.createDataFrame([(i, text(i)) for i in range(300)], "doc_id long, text string")
    scores = language_model.score(df, F.col("doc_id") % 5 != 1, F.col("doc_id") % 10 == 0)
    sums = scores.where("doc_id % 5 = 1").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.95 * sums[1]


@pytest.mark.parametrize(("size", "share"), [(600, 0.5), (3000, 0.3)])
def test_language_model_learns_pairs_of_equally_frequent_words(spark, size, share):
    cycle = [f"w{i}" for i in range(size)]
    df = spark.createDataFrame([(i, " ".join(cycle[i * 7 :] + cycle[: i * 7])) for i in range(60)], "doc_id long, text string")
    scores = language_model.score(df, F.col("doc_id") % 5 != 1, F.col("doc_id") % 10 == 0)
    sums = scores.where("doc_id % 5 = 1").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > share * sums[1]


def test_joined_counts_score_like_known_ones(docs, monkeypatch):
    train, tune = F.col("doc_id") % 4 != 1, F.col("doc_id") % 8 == 0
    known = {r.doc_id: r for r in language_model.score(docs, train, tune).collect()}
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 40)
    monkeypatch.setattr(language_model, "FREQUENT_PAIRS", 5)
    for r in language_model.score(docs, train, tune).collect():
        assert tuple(r) == pytest.approx(tuple(known[r.doc_id]))


def test_pairs_are_counted_over_many_small_ranges(docs, monkeypatch):
    monkeypatch.setattr(language_model, "RANGE_BYTES", 512)
    monkeypatch.setattr(language_model, "BLOCK_KEYS", 3)
    monkeypatch.setattr(language_model, "HELD_KEYS", 40)
    counted = language_model.count_pairs(docs.select("text", (F.col("doc_id") % 3).cast("int").alias("part"))).collect()
    counts = defaultdict(lambda: [0, 0, 0])
    for i, t in enumerate(TEXTS):
        chain = ["\n", *words((t or "").translate({i: i + 32 for i in range(65, 91)})), "\n"]
        for pair in zip(chain, chain[1:], strict=False):
            counts[pair][i % 3] += 1
    assert len({r.key for r in counted}) == len(counted)
    assert sorted([r.n0, r.n1, r.n2] for r in counted) == sorted(counts.values())


def test_mixture_is_a_distribution(docs):
    trained = docs.select("text", (F.col("doc_id") % 3 == 0).cast("int").alias("part"))
    model = language_model.train(trained, language_model.count_words(trained), language_model.count_pairs(trained))
    chains = [["\n", *words((t or "").translate({i: i + 32 for i in range(65, 91)})), "\n"] for t in TEXTS]
    counts = Counter(w for chain in chains for w in chain[1:])
    pairs = Counter(p for chain in chains for p in zip(chain, chain[1:], strict=False))
    assert (model["tokens"], model["distinct"]) == (sum(counts.values()), len(counts))
    for before in [*counts, "never seen"]:
        n = np.array([(pairs[before, token], counts[before], counts[token]) for token in [*counts, "never seen"]])
        assert (10 ** language_model.log_probability(model, *n.T)).sum() == pytest.approx(1)


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_are_dropped(docs, empty, keep_first):
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    found = Counter(k for t in TEXTS for k in {key(x) for x in (t or "").split("\n")} if k)
    first = min(i for i, t in enumerate(TEXTS) if "Shared" in (t or ""))
    out = {r.doc_id: r for r in lines.drop_repeated_lines(docs, keep_first=keep_first).collect()}
    for i, text in enumerate(TEXTS):
        before = (text or "").split("\n")
        kept = before if keep_first and i == first else [x for x in before if found[key(x)] < 10]
        assert (out[i].text or "") == "\n".join(kept)
        assert (out[i].n_lines, out[i].n_dropped) == (len(before), len(before) - len(kept))
    assert lines.drop_repeated_lines(empty).count() == 0


def test_near_duplicates_equal_brute_force(docs, empty):
    grams = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in (words((t or "").lower()) for t in TEXTS)]
    linked = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    out = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    group = list(range(len(TEXTS)))
    for i, a in enumerate(grams):
        near = [j for j, b in enumerate(grams) if j != i and linked(a, b)]
        assert out[i].n_links == len(near)
        for j in near:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    assert [out[i].class_id for i in range(len(TEXTS))] == group
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    df = spark.createDataFrame([(i, BASE + f" schluss{i}") for i in range(15)], "doc_id long, text string")
    out = near_duplicates.near_duplicates(df).collect()
    assert {(r.class_id, r.n_links) for r in out} == {(0, 14)}


@pytest.mark.parametrize("block", [2048, 1])
def test_near_copies_meet_on_a_branch_headed_by_another_text(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "SIGNATURE_BLOCK", block, raising=False)
    # Signatures made up for this test: 1 and 2 share only branches whose first text, 0, differs from both elsewhere.
    rng = np.random.default_rng(2)
    head, one = (rng.integers(0, 256, (near_duplicates.TREES, near_duplicates.DEPTH), np.uint8) for _ in range(2))
    two = one.copy()
    two[5:, 0] += 1
    head[:5] = one[:5]
    df = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate((head, one, two))], "doc long, signature binary")
    assert {tuple(sorted(r)) for r in near_duplicates.candidate_edges(df, 7).collect()} == {(1, 2)}


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [[int(x) for x in rng.integers(-9, 9, 40)] for _ in range(300)]
    rows = [*enumerate(vectors), (300, None), (301, [1, None]), (302, vectors[0]), (303, [2**40, -(2**20)]), (304, [])]
    df = spark.createDataFrame(rows, "vec_id long, v array<long>").repartition(3)
    out = nearest.nearest(df, F.col("vec_id") % 20 == 0, k=7).collect()
    usable = {i: v for i, v in rows if v is not None and None not in v}
    expected = set()
    for q in (i for i in usable if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=False)), i) for i, v in usable.items() if i != q)
        expected |= {(q, r, i, -s) for r, (s, i) in enumerate(best[:7], 1)}
    assert {tuple(r) for r in out} == expected
    assert nearest.nearest(df.limit(0), F.lit(True)).count() == 0


def test_equal_vectors_leave_a_block_with_the_smallest_ids_only(spark, monkeypatch):
    vectors, ids = np.ones((40, 500), np.int64), np.arange(500)[::-1].copy()
    for query, found, scores in nearest.best_in_block(vectors[:, :3], np.array([0, 1, 900]), vectors, ids, 4):
        assert (found.tolist(), scores.tolist()) == ([i for i in range(5) if i != query][:4], [40] * 4)
    parts = [(vectors[:, i : i + 50], ids[i : i + 50]) for i in range(0, 500, 50)]
    columns, found, scores = nearest.best_in_blocks(vectors[:, :3], np.array([0, 1, 900]), parts, 4)
    assert found.reshape(3, 4).tolist() == [[1, 2, 3, 4], [0, 2, 3, 4], [0, 1, 2, 3]]
    monkeypatch.setattr(nearest, "CANDIDATES", 7)
    df = spark.createDataFrame([(i, [1, 2]) for i in range(60)], "vec_id long, v array<long>").repartition(4)
    out = nearest.nearest(df, F.col("vec_id") == 1, k=5).orderBy("rank").collect()
    assert [r.vec_id for r in out] == [0, 2, 3, 4, 5]


def test_queries_meet_every_chunk_once_and_get_few_rows_from_each(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATES", 10)
    monkeypatch.setattr(nearest, "CHUNK_BYTES", 200)
    vectors = {i: [i * 37 % 101, i * 11 % 53] for i in range(200)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, v array<long>").repartition(3)
    out = nearest.nearest(df, F.col("vec_id") % 50 == 0, k=3).collect()
    expected = set()
    for q in range(0, 200, 50):
        best = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)
        expected |= {(q, r, i, -s) for r, (s, i) in enumerate(best[:3], 1)}
    assert len(out) == 12 and {tuple(r) for r in out} == expected


def test_quality_measures_and_proven_cutoffs(spark, docs, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    out = {r.doc_id: r for r in quality.judge(docs, labels).collect()}
    for i, text in enumerate(TEXTS):
        w, found = words(text), set()
        windows = Counter(tuple(w[j : j + 5]) for j in range(len(w) - 4))
        for j in range(len(w) - 4):
            found |= set(range(j, j + 5)) if windows[tuple(w[j : j + 5])] > 1 else set()
        full = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (out[i].n_words, out[i].word_chars, out[i].n_repeat_words) == (len(w), sum(map(len, w)), len(found))
        assert out[i].n_dup_lines == len(full) - len(set(full))
        assert out[i].kept == (not out[i].base_failed)
    assert quality.judge(empty, labels).count() == 0
    clean = "plain words that follow each other without any mark or sign at all in row "
    rows = [(i, clean + str(i) + (" ### $$$ %%%" if i % 4 == 0 else ""), "en") for i in range(8000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = df.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
    kept = quality.judge(df, known).where("kept")
    assert kept.where("doc_id % 4 = 0").count() == 0 and kept.count() == 6000


def test_binomial_tail_is_exact(spark):
    rows = spark.createDataFrame([(1000, 3), (50, 0), (90000, 400), (10, 9)], "n long, k long")
    got = [r[0] for r in rows.select(quality.binomial_tail(F.col("n"), F.col("k"), 0.005)).collect()]
    from math import exp, lgamma, log

    pmf = lambda n, i, p: exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log(1 - p))
    tail = lambda n, k, p: sum(pmf(n, i, p) for i in range(k + 1))
    assert got == pytest.approx([tail(1000, 3, 0.005), tail(50, 0, 0.005) if 0 < 50 * 0.005 else 1, tail(90000, 400, 0.005), 1.0], rel=1e-6)


def test_secrets_are_found_and_masked(spark, docs, empty):
    findings = secrets.scan(docs, F.col("source"))
    secret = [r for r in findings.where("is_secret").collect()]
    assert [(r.doc_id, TEXTS[r.doc_id][r.start : r.start + r.length]) for r in secret] == [(12, "0123456789abcdef0123456789abcdef01234567")]
    masked = {r.doc_id: r.text for r in secrets.mask(docs, findings).collect()}
    assert masked.pop(12) == 'key token = "[SECRET]" and 4012888888881881 more'
    assert masked == {i: t for i, t in enumerate(TEXTS) if i != 12}
    assert secrets.scan(empty).count() == 0


def test_short_and_wordlike_credentials_are_masked(spark):
    # Credentials, hosts and addresses made up for this test.
    texts = {
        'password = "Winter2024x"': 'password = "[SECRET]"',
        'api_key = "qWzRtYpLkJhGfDsAxCvB"': 'api_key = "[SECRET]"',
        'password = "a8F!k2#Lm9$Qz7&Wp4" # old': 'password = "[SECRET]" # old',
        '{"Password": "say \\"hi\\" twice", "n": 1}': '{"Password": "[SECRET]", "n": 1}',
        "export API_TOKEN=ab12cd34ef56ab78; run": "export API_TOKEN=[SECRET]; run",
        "postgres://app:Zx81kQpL0vRt92MnBs@db.example/x": "postgres://app:[SECRET]@db.example/x",
        "redis://:h!1@cache.example": "redis://:[SECRET]@cache.example",
        "see mailto:jo@example.org or https://example.org/a1b2c3d4e5f6a7b8": None,
        'password = "${DB_PASSWORD}" and order 4012888888881881': None,
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secrets.mask(df, secrets.scan(df)).collect()}
    assert masked == {i: after or before for i, (before, after) in enumerate(texts.items())}


def test_shards_are_even_and_keep_groups(spark, docs, empty):
    link = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    out = sharding.assign_shards(docs, link, shards=4).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
        data = (TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(empty, link).count() == 0


def test_a_group_larger_than_a_shard_fills_whole_shards(spark):
    df = spark.range(4800).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    out = sharding.assign_shards(df, F.col("text"), shards=16)
    sizes = {r.shard: (r.n, r.linked) for r in out.groupBy("shard").agg(F.count("*").alias("n"), F.count_if(F.col("doc_id") % 3 == 0).alias("linked")).collect()}
    assert {n for n, _ in sizes.values()} == {300}
    assert sum(linked > 0 for _, linked in sizes.values()) <= 7


def test_chat_round_trip_and_role_order(spark):
    # Made up for this test: turns that imitate control strings, odd roles, ties and nulls.
    rows = [
        (1, 0, "user", "<|turn|>user\n<\\|end|> <\\\\|"),
        (1, 1, "assistant", "x<"),
        (1, 2, "user", None),
        (1, 3, "assistant", "<|end|>\n"),
        (2, 0, "assistant", "first"),
        (2, None, None, "lost"),
        (3, 0, "a\n%0A<|", ""),
        (3, 0, "a\n%0A<|", ""),
    ]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = formatted.select("*", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    expected = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        expected[conv].append((role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read} == expected
    assert {r.conv_id: r.in_order for r in read} == {1: True, 2: False, 3: False}
    digests = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256(b"x<<|end|>\n").hexdigest()


def test_scores_do_not_depend_on_the_map_of_repeated_pairs(docs, monkeypatch):
    train, tune = F.col("doc_id") % 4 != 1, F.col("doc_id") % 8 == 0
    known = {r.doc_id: r for r in language_model.score(docs, train, tune).collect()}
    # With every bit set all pairs are looked up among the counts of all pairs.
    monkeypatch.setattr(language_model, "bit_map", lambda pairs: np.full(1 << 23, 255, np.uint8))
    monkeypatch.setattr(language_model, "repeated_pairs", lambda pairs: pairs.where("n0 + n1 > 0"))
    monkeypatch.setattr(language_model, "FREQUENT_PAIRS", 5)
    for r in language_model.score(docs, train, tune).collect():
        assert tuple(r) == pytest.approx(tuple(known[r.doc_id]))


def test_a_full_map_of_repeated_pairs_leaves_the_scores(docs, monkeypatch):
    train, tune = F.col("doc_id") % 4 != 1, F.col("doc_id") % 8 == 0
    known = {r.doc_id: r for r in language_model.score(docs, train, tune).collect()}
    # With every bit set, pairs found in one learned text only are looked up in vain.
    monkeypatch.setattr(language_model, "bit_map", lambda keys: np.full(1 << 23, 255, np.uint8))
    for r in language_model.score(docs, train, tune).collect():
        assert tuple(r) == pytest.approx(tuple(known[r.doc_id]))


def test_a_staged_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: set(re.findall(r"shuffle_\d+_\d+", disk.getAllFiles().mkString(" ")))
    before = shuffles()
    assert len(stage(spark.range(100).groupBy((F.col("id") % 7).alias("k")).count(), "counts").collect()) == 7
    # Spark deletes them in the background.
    deadline = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffles() - before
