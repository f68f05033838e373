import hashlib
import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import bpe, chat, decontaminate, html_text, language, line_dedup, quality, repeats, simhash, vector_search
from quarry.llm.vectors import quantized
from quarry.sources.tables import read_table

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


def test_repeats_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = "".join(rng.choice(list("abcdé "), 900))
    texts = [base[:400], "new " + base[100:300] + " text", "ab" * 120, base[350:] + base[:50], base[:400], None, "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for j in range(len(data) - 39):
            if data[j:j + 40] in seen:
                gone[j:j + 40] = True
            seen.add(data[j:j + 40])
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        want[i] = (len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes())
    for crowded in (1, 10_000):
        got = {r[0]: (*r[1:4], bytes(r[4])) for r in repeats.drop_repeats(docs, 40, crowded).collect()}
        assert got == want


def test_suffix_array_is_sorted():
    for letters in (1, 2, 250):
        text = np.random.default_rng(letters).integers(0, letters, 700).astype(np.uint8)
        order = repeats.suffix_array(text, 48)
        cut = [text[i:i + 48].tobytes() for i in order]
        assert sorted(order.tolist()) == list(range(700)) and cut == sorted(cut)


def test_first_windows_match_brute_force():
    rng = np.random.default_rng(5)
    base = rng.integers(97, 100, 400).astype(np.uint8).tobytes()
    pieces = [base[a:a + n] for a, n in rng.integers(1, 200, (30, 2)).tolist()] + [b"a" * 90, b"a" * 70]
    doc, start = rng.permutation(32) * 10 ** 12 - 5, rng.integers(0, 10 ** 9, 32)
    firsts = {}
    for d, s, piece in sorted(zip(doc.tolist(), start.tolist(), pieces, strict=True)):
        for i in range(len(piece) - 39):
            firsts.setdefault(piece[i:i + 40], (d, s + i))
    got = repeats.first_windows(pieces, doc, start, 40)
    assert sorted(firsts.values()) == [(d, s + i) for d, s, n in zip(*map(np.ndarray.tolist, got), strict=True) for i in range(n)]
    short = repeats.first_windows([b"shorter", b"than a window"], np.array([1, 2]), np.array([0, 0]), 40)
    assert [len(x) for x in short] == [0, 0, 0]


def test_shared_lines_stay_in_the_last_document(spark):
    line = "  This line is in MANY documents\t"
    texts = ["a\n" + line, line.upper() + "\nb\n" + line, line, "only here, but long enough to count\n", None]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, h1 int")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped, r.h1) for r in line_dedup.drop_shared_lines(docs).collect()}
    assert got == {0: ("a", 2, 1, 0), 1: ("b", 3, 2, 1), 2: (line, 1, 0, 2), 3: (texts[3], 2, 0, 3), 4: ("", 1, 0, 4)}


def test_simhash_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)]
    texts = [None, "", "one two"]
    for _ in range(12):
        own = list(rng.choice(words, 400))
        for k in range(4):
            texts.append(" ".join(own[:400 - k]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [simhash.fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    for crowded in (1, 20_000):
        got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs, crowded=crowded).collect()}
        assert [got[i] for i in range(len(texts))] == root


def test_one_of_each_group_with_null_and_repeated_ids(spark):
    words = np.random.default_rng(8).choice([f"w{i}" for i in range(500)], (4, 80))
    a, b, c, d = (" ".join(w) for w in words)
    rows = [(a, 1), (a, 2), (b, 3), (b, 3), (c, 4), (d, 4), (a, None), (a, None), (None, None)]
    docs = spark.createDataFrame(rows, "text string, doc_id long")
    got = simhash.keep_one_of_each_group(docs).select("doc_id", "text").collect()
    assert Counter(r.doc_id for r in got) == {1: 1, 3: 1, 4: 1, None: 3}
    assert Counter(r.text for r in got if r.doc_id is None) == {a: 2, None: 1}


def test_byte_pairs_match_tiktoken(spark, odd_docs):
    import tiktoken

    ranks = bpe.read_ranks(RANKS)
    coder = bpe.coder(ranks)
    other = tiktoken.Encoding("t", pat_str=bpe.SPLIT, mergeable_ranks={t: i for i, t in coder.token_of.items()}, special_tokens={})
    encoded = bpe.encode(odd_docs, ranks)
    assert encoded.columns == [*odd_docs.columns, "token_ids"]
    for r in encoded.collect():
        assert r.token_ids == other.encode_ordinary(r.text or "")
    for r in bpe.decode(encoded, ranks).join(odd_docs, "doc_id").collect():
        assert bytes(r.decoded) == (r.text or "").encode()


def test_stretches_between_blanks_are_split_once():
    coder = bpe.Coder(bpe.read_ranks(RANKS))
    split, whole = coder.words, []
    coder.words = lambda text: whole.append(text) or split(text)
    text = "Ein wort,  noch\n ein wort, \t'll noch 12.5  " * 3
    ids = np.frombuffer(coder.encode(text), np.int32)
    assert sum(map(len, whole)) < len(text) / 2
    assert ids.tolist() == [i for w in split(text) for i in np.frombuffer(coder._word(w), np.int32)]
    assert b"".join(coder.decode(ids).to_pylist()) == text.encode()
    for word in (b"donaudampfschiff", b"aaaaaaaaaaa", b"\xff\xc3\xa9\xc3", b""):
        assert coder._merged_short(word) == coder._merged_long(word)


def test_chat_round_trip_and_parts(spark):
    # Turns made up for the test, with strings that templates give a meaning.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "a\\n<|im_end|>\né"), (1, 2, None, None),
            (2, 0, "assistant", "x"), (2, 1, "odd\nrole", "<<s>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    want = {c: [(r or "", t or "") for k, _, r, t in rows if k == c] for c in (1, 2)}
    whole = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    assert {c: chat.read_turns(r.text) for c, r in whole.items()} == want
    assert chat.learned_texts(whole[1].text, whole[1].loss) == rows[1][3]
    assert not any(c in turn for c in chat.CONTROLS for turn in whole[1].text.replace(chat.START, "").split(chat.END + "\n"))
    digest = {r.conv_id: r.turns_sha256 for r in chat.digests(chat.format_conversations(turns, part_bytes=1)).collect()}
    assert digest == {c: hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in x).encode()).hexdigest() for c, x in want.items()}


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(700)] + [(900, None), (901, [1.0, None]), (902, [float("nan")])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").select(
        "vec_id", quantized("embedding").alias("vector"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_k(df, df.where("vec_id % 100 = 0"), 5, 300, 3).collect()}
    q = np.floor(1024 * np.array([v for _, v in vectors[:700]])).astype(int)
    want = {}
    for i in range(0, 700, 100):
        score = q @ q[i]
        best = [j for j in np.lexsort((np.arange(700), -score)) if j != i][:5]
        want |= {(i, k): (j, score[j]) for k, j in enumerate(best, 1)}
    assert got == want


def test_page_layout():
    html = ("<title>A &amp; B</title><body><p>one<p>two<br>three<ul><li>a<li>b</ul><table><tr><th>Name<th>No"
            "<tr><td>pear<td>3</table><div hidden>no</div><script>'<p>no'</script>" + "<div>" * 3000 + "end")
    title, text = html_text.page_text(html)
    assert title == "A & B"
    assert text == "one\n\ntwo\nthree\n\n- a\n- b\n\nName  No\npear  3\n\nend"
    assert html_text.page_text(None) == ("", "")


def test_only_the_hidden_attribute_and_style_hide():
    shown = ['class="nav hidden md:flex"', 'title="The hidden cost of sugar"', "data-x='a hidden b'", "href=/a/hidden",
             'title="style=\'display:none\'"', 'style="color:red"', 'data-style="display:none"']
    gone = ["hidden", "class=a HIDDEN", 'hidden=""', 'class="a"hidden', 'style="color:red; Display : none"', "style=visibility:hidden"]
    for attributes in shown:
        assert html_text.page_text(f"<p {attributes}>text</p>")[1] == "text", attributes
    for attributes in gone:
        assert html_text.page_text(f"<p {attributes}>text</p>")[1] == "", attributes


def test_head_ends_without_its_tags():
    for rest in ("<p>Hello", "Hello", "<img src=a>Hello", "<meta charset=utf-8>\n<div>Hello</div>", "</head>Hello", "<body>Hello"):
        assert html_text.page_text(f"<html><head>\n<title>T</title>\n<style>p {{}}</style>{rest}") == ("T", "Hello"), rest


def test_formulas_and_labels_of_drawings_are_text():
    html = ("<p>Let <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2 in TeX</annotation></semantics></math>."
            "<svg><title>no</title><defs/><defs><text>no</text></defs><desc>no</desc>no<path d='M0'/><text>North</text><text>So<tspan>uth</tspan></text></svg>"
            "<p>end<title>Page</title>")
    assert html_text.page_text(html) == ("Page", "Let x=2. North South\n\nend")


def test_leaks_also_when_rephrased(spark):
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(3000)]
    items = [list(rng.choice(words, 30)) for _ in range(5)]
    texts = [" ".join(rng.choice(words, 200)) for _ in range(60)] + [None, ""]
    changed = [w if k % 8 else "changed" for k, w in enumerate(items[1])]
    texts[7] += " " + " ".join(items[0]).upper() + ". " + texts[8]
    texts[9] += " " + ", ".join(changed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(7, 0), (9, 1)}
    assert decontaminate.find_leaks(docs, benchmark.where("item_id > 8")).count() == 0


def test_leaks_in_a_third_of_all_documents(spark):
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(3000)]
    item = " ".join(rng.choice(words, 30))
    texts = [" ".join(rng.choice(words, 100)) for _ in range(90)]
    texts = [f"{t} {item} {t[::-1]}" if i % 3 == 0 else t for i, t in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, " ".join(rng.choice(words, 30)))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(i, 1) for i in range(0, 90, 3)}


def test_leak_at_the_start_leaves_the_document_before_it_clean(spark):
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(3000)]
    item = " ".join(rng.choice(words, 30))
    texts = [" ".join(rng.choice(words, 100)) for _ in range(6)]
    texts[0], texts[3] = f"{item} {texts[0]}", f"{item} {texts[3]}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.find_leaks(docs, benchmark).collect()} == {0, 3}


def test_leak_of_a_long_item_s_end(spark):
    rng = np.random.default_rng(9)
    words = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(3000)]
    item = list(rng.choice(words, 90))
    texts = [" ".join(rng.choice(words, 100)) for _ in range(20)]
    texts[4] += " " + " ".join(item[-26:])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.find_leaks(docs, benchmark).collect()] == [4]


def test_language_model_counts_words_and_their_pieces(spark):
    rows = [("der Hund der", "de"), ("a dog", "en")]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    words = {lang: Counter(text.lower().split()) for text, lang in rows}
    pieces = {lang: Counter() for lang in words}
    for lang, own in words.items():
        for w, times in own.items():
            for n in range(1, 5):
                for i in range(len(w) + 3 - n):
                    pieces[lang][f"^{w}$"[i:i + n]] += times
    assert set(model.words) == set(words["de"]) | set(words["en"])
    assert set(model.grams) == set(pieces["de"]) | set(pieces["en"])
    for g, at in model.grams.items():
        for k, lang in enumerate(model.names):
            total = sum(c for x, c in pieces[lang].items() if len(x) == len(g))
            assert np.isclose(model.table[at][k], np.log((pieces[lang][g] + 0.5) / (total + 1)), atol=1e-4)


def test_held_out_quality_and_language(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rules = quality.fit_rules(docs, labels.where(~held))
    rows = quality.score_quality(docs, rules).where(held).join(labels, "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == (r.label == 1) for r in rows]) > 0.95
    model = language.fit_languages(docs.where(~held))
    rows = language.identify_language(docs, model).where(held).collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.98


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    ranks = bpe.read_ranks(RANKS)
    labels = spark.createDataFrame([], "doc_id long, label int")
    rules = quality.fit_rules(odd_docs, labels)
    model = language.fit_languages(spark.createDataFrame([("der hund", "de"), ("the dog", "en"), (None, "en")], "text string, lang string"))
    for docs in (odd_docs, no_docs):
        n = docs.count()
        assert quality.score_quality(docs, rules).count() == n
        assert bpe.encode(docs, ranks).count() == n
        assert line_dedup.drop_shared_lines(docs).count() == n
        assert repeats.drop_repeats(docs).count() == n
        assert simhash.near_duplicates(docs).count() == n
        assert html_text.extract_text(docs.withColumn("html", F.col("text"))).count() == n
        out = language.identify_language(docs, model).collect()
        assert len(out) == n and all(r.lang_pred == "und" for r in out if not (r.text or "").strip())
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert vector_search.top_k(none, none).count() == 0
