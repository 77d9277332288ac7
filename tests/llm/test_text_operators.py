"""Each text operator against a brute-force version on small rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from framewright.llm import bpe, chat, decontaminate, quality, simhash, spans, token_files, topk, toxicity, wordpiece
from framewright.llm.tokenizer import WordEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

ODD_TEXTS = [
    None, "", "   \n\t ", "Word", "It's <|endoftext|>. <|STARTOFTEXT|>, done...", "á Ångström café. 你好。 \x1c x y",
    "x" * 5000, "the cat sat. " * 3000, "the cat sat. " * 3000, "A,B.C,,. 12.5% ?!.", "H̱ello.", "\U0001f600 ok,",
]


def _docs(spark, texts):
    # The extra columns carry names that the operators use themselves.
    rows = [(i, t, "r", 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, block int, hash string").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER)


@pytest.mark.parametrize("sizes", [{}, {"most_lists": 2, "table_blocks": 2}])
def test_encoding_equals_the_library(spark, tokenizer, sizes):
    got = bpe.decode(bpe.encode(_docs(spark, ODD_TEXTS), TOKENIZER, block_bytes=20_000, **sizes), TOKENIZER).collect()
    assert len(got) == len(ODD_TEXTS)
    for row in got:
        ids = tokenizer.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode(_docs(spark, ODD_TEXTS).limit(0), TOKENIZER).count() == 0


def test_words_encoded_one_by_one_equal_the_library(tokenizer):
    draw = random.Random(5)
    parts = [
        "a", "Bc", "the", "don't", "'s", "'S", "'re", "<|endoftext|>", "<|EndOfText|>", "|>", "<|", "<", ".", ",", "&", "%", "[", "]", '"', "_",
        "é", "É", "e\u0301", "\u0327c", "ß", "İ", "ſ", "ŉ", "ǅ", "ﬁ", "Σ", "ª", "1", "23", "²", "中", "각", "ᄀ", "ᅡ", "😀", "\u200d", "\u00a0",
        " ", "\n", "\x00", "\x1c",
    ]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(5000)]
    with open(TOKENIZER, encoding="utf-8") as f:
        packed = WordEncoder(f.read()).encode(texts)
    for text, ids in zip(texts, packed):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_row_repeated_very_often_is_encoded_in_small_blocks(spark, tokenizer):
    rows = [(7, "the same row again")] * 5000 + [(None, "the same row again")] * 3 + [(8, None)] * 2 + [(9, "another")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert bpe.pack_rows(docs, ("doc_id",), "text", 10).groupBy("block").count().agg(F.max("count")).first()[0] <= 12
    got = bpe.encode(docs, TOKENIZER, block_bytes=20_000).groupBy("doc_id", "ids").count().collect()
    ids = {t: tokenizer.encode(t or "", add_special_tokens=False).ids for _, t in rows}
    want = [(7, ids[rows[0][1]], 5000), (None, ids[rows[0][1]], 3), (8, [], 2), (9, ids["another"], 1)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_token_files_give_every_document_back(spark, tokenizer, tmp_path):
    files = token_files.write_token_files(_docs(spark, ODD_TEXTS), TOKENIZER, f"file://{tmp_path}/tokens", end_id=1, sequence=64)
    start = 0
    for row in sorted(token_files.read_token_files(files).collect()):
        ids = [*tokenizer.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    file = token_files.TokenFile(files.orderBy("part").first().path)
    ids, mask = file.sequence(int(file.ends[-1]) - 1)
    assert len(ids) == len(mask) == 64
    assert token_files.write_token_files(_docs(spark, []), TOKENIZER, f"file://{tmp_path}/none", end_id=1).count() == 0


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-300, 300, (400, 20))
    vectors[50:90] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 20), (902, [1, 2]), (None, [1] * 20)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk.top_k(df, df.where("vec_id % 50 = 0"), k=5, candidate_block=64, query_block=3).collect()
    want = []
    for q in range(0, 400, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want
    huge = spark.createDataFrame([(0, [2**40, 1]), (1, [2**20, 3]), (2, [2**20, 4])], "vec_id long, vector array<long>")
    assert [r.score for r in topk.top_k(huge, huge.where("vec_id = 0")).orderBy("rank").collect()] == [2**60 + 4, 2**60 + 3]
    assert topk.top_k(df.limit(0), df.limit(0)).count() == 0


def test_top_k_of_repeated_queries_and_empty_vectors(spark):
    rows = [(i, [i, 1]) for i in range(12)] + [(20, []), (21, [])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    asked = df.where("vec_id in (3, 20)")
    got = topk.top_k(df, asked.union(asked).union(asked), k=5, candidate_block=4, query_block=2).collect()
    assert sorted((r["rank"], r.vec_id) for r in got) == sorted([(rank, 12 - rank) for rank in range(1, 6)] * 3)
    copies = spark.createDataFrame([(1, [1, 2])] * 500 + [(2, [1, 1])], "vec_id long, vector array<long>")
    assert {(r.vec_id, r.score) for r in topk.top_k(copies, copies.where("vec_id = 2"), candidate_block=50).collect()} == {(1, 3)}


def test_top_k_hands_over_one_pair_of_narrow_blocks_at_a_time(spark):
    df = spark.createDataFrame([(i, [i, -i]) for i in range(100)], "vec_id long, vector array<long>")
    plan = topk.top_k(df, df, candidate_block=10, query_block=10)._jdf.queryExecution().executedPlan().toString()
    # Rows that hold whole blocks must not gather in one Arrow batch, which has room for 2 GB.
    assert "FlatMapCoGroupsInArrow" in plan and "MapInArrow" not in plan.replace("FlatMap", "")
    assert len(topk._packed(np.array([-128, 127]))) == 2 and len(topk._packed(np.array([-128, 2**40]))) == 16


def test_remove_repeats_moves_and_hashes_every_run_once(spark):
    passage = " ".join(f"word{i} of a sentence made up for this test number {i}." for i in range(8))
    docs = _docs(spark, [passage, f"New start. {passage}", None])
    cut = spans.remove_repeats(docs)
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(hash#") == 1 and plan.count("hashed(") >= 1 and "Scan parquet" not in plan
    assert {r.doc_id: r.text for r in cut.collect()} == {0: passage, 1: "New start. ", 2: None}


def _components(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= distance and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


@pytest.mark.parametrize("bucket_rows", [4096, 8])
def test_near_duplicates_equal_all_pairs(spark, bucket_rows):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(25)]
    texts += [t.replace(draw.choice(words), "Other", 1) for t in texts for _ in range(3)] + [None, "", " ", "one two", "ONE  two"]
    rows = simhash.near_duplicates(_docs(spark, texts), bucket_rows=bucket_rows).collect()
    prints = {}
    for i, text in enumerate(texts):
        w = (text or "").lower().split()
        shingles = [" ".join(w[k : k + 3]) for k in range(max(len(w) - 2, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == _components(prints, 2)


def test_links_within_large_buckets_are_complete(spark):
    # Fingerprints around one centre share most groups of bits, so buckets must be split several times.
    draw = random.Random(1)
    centre = draw.getrandbits(63)
    prints = sorted({centre ^ sum(1 << b for b in draw.sample(range(63), draw.randint(0, 5))) for _ in range(400)})
    edges = simhash.link(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2, bucket_rows=16).collect()
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    want = _components({p: p for p in prints}, 2)
    assert {p: find(p) for p in prints} == want


def test_thresholds_have_the_least_cost():
    assert simhash.allocate_thresholds([[0, 9, 9, 9], [0, 1, 2, 50], [0, 1, 9, 9], [0, 8, 8, 8]], 3) == [-1, 1, 0, -1]


def test_token_counts_equal_word_pieces(spark):
    from tokenizers import models

    initial, continuing = ["a", "ab", "abc", "d", "un"], ["b", "c", "cd", "d", "bcx", "e"]
    vocabulary = {p: i for i, p in enumerate(["[UNK]", *initial, *("##" + p for p in continuing)])}
    model = models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6, continuing_subword_prefix="##")
    draw = random.Random(2)
    texts = [" ".join("".join(draw.choices("abcdex", k=draw.randint(1, 8))) for _ in range(40)) for _ in range(50)] + ODD_TEXTS[:7]
    for row in wordpiece.token_counts(_docs(spark, texts), initial, continuing).collect():
        words = (texts[row.doc_id] or "").split()
        assert (row.n_words, row.n_tokens) == (len(words), sum(len(model.tokenize(w)) for w in words))


def test_words_that_only_follow_a_bare_mark_are_cut_into_pieces(spark):
    initial, continuing = wordpiece.sentencepiece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    first, later = set(initial), set(continuing)

    def greedy(word):
        at, n = 0, 0
        while at < len(word):
            end = next((e for e in range(len(word), at, -1) if word[at:e] in (later if at else first)), None)
            if end is None:
                return 1
            at, n = end, n + 1
        return n

    texts = ["2017", "1234567890", "12.5%", "你好世界", "北京大学的学生", "house 42 houses", "日本語"]
    rows = wordpiece.token_counts(_docs(spark, texts), initial, continuing, mark=wordpiece.MARK).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: sum(greedy("▁" + w) for w in t.split()) for i, t in enumerate(texts)}
    assert all(r.n_tokens > 2 for r in rows if r.doc_id in (0, 1, 3, 4))


def test_repeated_passages_go_and_the_rest_stays(spark):
    passage = "".join(f"Sentence {n} of a passage has exactly nine words here. " for n in range(7))
    short = "All rights reserved. See the licence.\n"
    texts = [f"{short}First one. {passage}The end.", f"{short}Second. {passage}Quite another end.", short, None, "", passage, "No stop"]
    rows = {r.doc_id: r for r in spans.remove_repeats(_docs(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert [rows[i].text for i in (0, 2, 3, 4, 5, 6)] == [texts[0], short, None, "", "", "No stop"]
    assert rows[1].text == f"{short}Second. Quite another end."
    assert rows[1].n_removed == 7 and rows[0].hash is None
    assert all("".join(spans.sentences(t)) == t for t in ODD_TEXTS if t)


def test_removed_passages_equal_brute_force(spark):
    draw = random.Random(21)
    word = [f"{c}{i}" for c in ("w", "Ä", "é") for i in range(4000)]

    def prose(n):
        return " ".join(w + draw.choice(["", "", "", "", ",", ".", "!\n"]) for w in draw.sample(word, n))

    shared = [prose(n) for n in (12, 18, 50, 55, 70, 120, 400)]
    texts = [" ".join(x for _ in range(draw.randint(1, 4)) for x in (prose(draw.randint(0, 40)), draw.choice(shared))) for _ in range(60)]
    got = {r.doc_id: r.text.split() for r in spans.remove_repeats(_docs(spark, texts)).collect()}

    def windows(words, n):
        return [tuple(w.lower() for w in words[i : i + n]) for i in range(len(words) - n + 1)]

    seen, left = set(), Counter()
    for i, text in enumerate(texts):
        words, covered = text.split(), set()
        for at, window in enumerate(windows(words, 20)):
            if window in seen:
                covered.update(range(at, at + 20))
            seen.add(window)
        # Only words inside twenty that occurred before may go, and the rest keeps its order.
        rest = iter(got[i])
        assert all(w in rest for at, w in enumerate(words) if at not in covered)
        left.update(windows(got[i], 50))
    assert max(left.values()) == 1


def test_repeated_rows_and_shared_keys_keep_their_passages(spark):
    one, two, three = ("".join(f"Sentence {n} of passage {p} has exactly nine words. " for n in range(4)) for p in "abc")
    rows = [(1, one), (1, one), (2, two), (2, f"{three}Then. {one}"), (None, two), (None, f"{three}Last words."), (None, "Unlike any other. " * 2)]
    got = spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    want = [(1, one), (1, one), (2, two), (2, f"{three}Then. "), (None, ""), (None, "Last words."), (None, rows[-1][1])]
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(want, key=str)


def test_repeated_passages_may_begin_and_end_inside_sentences(spark):
    draw = random.Random(8)
    word = [f"w{i}" for i in range(10_000)]
    shared, whole = (" ".join(draw.sample(word, k)) for k in (90, 101))
    chinese = "".join(chr(draw.randrange(0x4E00, 0x9FA5)) + "。" * (i % 12 == 11) for i in range(96))
    own = [" ".join(draw.sample(word, 30)) for _ in range(4)]
    texts = [f"{own[0]} {shared} {own[1]}.", f"{own[2]} {shared} {own[3]}.", whole, whole, f"一二。{chinese}三四", f"五六。{chinese}七八"]
    rows = {r.doc_id: r.text for r in spans.remove_repeats(_docs(spark, texts)).collect()}
    assert [rows[i] for i in (0, 2, 3, 4, 5)] == [texts[0], whole, "", texts[4], "五六。七八"]
    assert rows[1].startswith(own[2]) and rows[1].endswith(f"{own[3]}.")
    assert len(rows[1].split()) < 60 + 2 * 20
    # However the stretch lies in its text, fifty words are enough.
    for start in range(40):
        stretch = " ".join(shared.split()[start : start + 50])
        one, two = (set(spans.hash_runs([f"{a} {stretch} {b}"]).hash.tolist()) for a, b in (own[:2], own[2:]))
        assert one & two


@pytest.mark.parametrize("pattern_bytes", [1 << 20, 120])
def test_benchmark_passages_equal_brute_force(spark, pattern_bytes):
    draw = random.Random(4)
    words = ["Aa", "b1", "é", "d", "e"]
    items = [" ".join(draw.choices(words, k=k)) for k in (12, 15, 30, 10, 6, 3)] + [None, "", "?!"]
    texts = [" ".join(draw.choices(words, k=80)) for _ in range(30)] + [f"x, {items[2]}! y", *ODD_TEXTS]
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    got = decontaminate.find_passages(_docs(spark, texts), benchmark, pattern_bytes=pattern_bytes).collect()
    for row in got:
        w, hits, found = decontaminate.words_of(texts[row.doc_id]), set(), set()
        for number, item in enumerate(items):
            p = decontaminate.words_of(item)
            size = min(10, len(p))
            windows = {tuple(p[k : k + size]) for k in range(len(p) - size + 1)} if p else set()
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    hits.update(range(k, k + size))
                    found.add(number)
        assert (row.n_words, row.hits, row.items) == (len(w), sorted(hits), sorted(found))


def test_maximal_segments_equal_the_recursive_definition():
    def recursive(scores, base=0):
        best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 1e-9:
            return []
        _, _, i, j = max((s, -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1) if (s := sum(scores[a:b])) >= best[0] - 1e-9)
        return [*recursive(scores[:i], base), (base + i, base + j - 1), *recursive(scores[j:], base + j)]

    draw = random.Random(6)
    for _ in range(60):
        scores = [draw.randint(1, 900) / 100 if draw.random() < 0.3 else -draw.randint(50, 400) / 137 for _ in range(24)]
        assert [(a, b) for a, b, _ in toxicity.segments(scores)] == recursive(scores)


def test_classifiers_on_held_out_documents(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    train = labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    held_out = {r.doc_id: r for r in labels.collect() if zlib.crc32(str(r.doc_id).encode()) % 5 == 0}
    good = {r.doc_id: r.quality for r in quality.score_quality(docs, quality.fit_quality(docs, train)).collect()}
    assert np.mean([(good[i] >= 0.3) == bool(r.quality) for i, r in held_out.items()]) > 0.95
    model = toxicity.fit_toxicity(docs, train)
    toxic = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(toxic[i] >= 0.3) == bool(r.toxic) for i, r in held_out.items()]) > 0.9
    # Everyday words that begin like insults.
    everyday = [
        "Follow the path behind the museum and the pathway along the river to the pathology lab.",
        "Losing the match was worth the worry; the path to the final is long and we lose nothing.",
        "Der Wortlaut und der Wortschatz: ein Wort gibt das andere.",
        "The committee met on Tuesday to discuss the budget for the new library.",
    ]
    assert max(r.toxicity for r in toxicity.score_toxicity(_docs(spark, everyday), model).collect()) < 0.3


def test_words_of_scripts_without_spaces_overlap():
    assert toxicity.words_of("Ein Wort, 你好世界 x2") == ["ein", "wort", "你好", "好世", "世界", "x"]


def test_stems_are_the_first_letters_of_words_and_pairs(spark):
    expected = {
        None: None, "": [], "12 _ ...": [], "Reading reads ready": ["read"], "L'été, ÉTÉS x2y": ["l", "x", "y", "été", "étés"],
        "Ein Wort,你好世界hello": ["ein", "hell", "wort", "世界", "你好", "好世"], "abcde你f": ["abcd", "f"], "ไทย ab": ["ab", "ทย", "ไท"],
        "\U0001d4ef\U0001d4fb\U0001d4ee \U0001f600abcdef": ["abcd", "\U0001d4ef\U0001d4fb\U0001d4ee"],
    }
    docs = _docs(spark, list(expected))
    got = {r.text: r.stems for r in docs.select("text", F.array_sort(toxicity.stems_of("text")).alias("stems")).collect()}
    assert got == expected
    # Threads that match a class with an intersection slow each other down.
    assert "&&" not in docs.select(toxicity.stems_of("text"))._jdf.queryExecution().toString()


def test_classifiers_without_labels(spark):
    docs = _docs(spark, ODD_TEXTS)
    none = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    assert {r.quality for r in quality.score_quality(docs, quality.fit_quality(docs, none)).collect()} == {0.5}
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).collect()
    assert len(scored) == len(ODD_TEXTS) and all(r.toxicity < 0.1 and not r.passages for r in scored)


def test_chats_are_read_back(spark):
    # Made-up turns with control strings and escapes in texts and roles.
    part = "kind string, text string, ref string, units double"
    rows = [
        (1, 2, "assistant", [("text", r"a<b \l \\ </turn>", None, None), ("image", None, "s3://x", 2.0), ("text", "z", None, None)]),
        (1, 1, "us>er\n", [("text", None, None, None), ("video", None, "v", None)]),
        (2, None, None, None),
    ]
    got = chat.read_chats(chat.format_chats(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<struct<{part}>>")))
    one, two = got.orderBy("conv_id").collect()
    assert [tuple(t) for t in one.turns] == [("us>er\n", ""), ("assistant", r"a<b \l \\ </turn>" + "z")]
    assert one.learned == r"a<b \l \\ </turn>" + "z"
    assert [tuple(a) for a in one.attachments] == [("attachment", "v", 0), ("image", "s3://x", 512)]
    assert [tuple(t) for t in two.turns] == [("", "")]
