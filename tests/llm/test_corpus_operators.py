"""Corpus operators on small rows made up for the tests, odd ones included."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tempora.llm import class_lm, components, decontaminate, language, line_dedup, near_duplicates, packing
from tempora.llm import quality_model, quality_rules, revisits, url_rules

SCHEMA = "doc_id long, text string, kept string"


def prose(seed: int, n: int, vocabulary: int = 4000) -> str:
    """Invented words, so that no real text is needed."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def odd_docs(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \t\n ", "one", prose(1, 60), prose(1, 60), prose(2, 30_000), "é ß 漢字   x"]


def test_url_rules_by_trie_and_by_join(spark):
    rules = [
        url_rules.UrlRule("block", "net/"), url_rules.UrlRule("allow", "example.net/en/"),
        url_rules.UrlRule("block", "example.net/en/ab"), url_rules.UrlRule("block", "org/"), url_rules.UrlRule("allow", "org/"),
    ]
    expected = {
        "http://a.EXAMPLE.net/en/x?q": ("example.net/en/", "allow"), "http://example.net/en/abc": ("example.net/en/ab", "block"),
        "http://example.net/en": ("net/", "block"), "http://net": (None, "allow"), "https://x.org/": ("org/", "block"),
        "http://notexample.net/en/": ("net/", "block"), "no scheme": (None, "allow"), None: (None, "allow"),
        "http://a.com?x=/en/": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in expected], "url string, rule string")
    for limit in (100, 2):
        rows = url_rules.judge_urls(pages, rules, max_trie_rules=limit).collect()
        assert {r.url: (r.rule, r.verdict) for r in rows} == expected


def test_equally_long_url_rules_rank_alike_by_trie_and_by_join(spark):
    rules = [url_rules.UrlRule(*r) for r in [("allow", "ab.c/"), ("block", "c/en/"), ("allow", "xy.d/"), ("allow", "d/en/")]]
    pages = spark.createDataFrame([("http://ab.c/en/x",), ("http://xy.d/en/x",)], "url string")
    for limit in (100, 2):
        rows = url_rules.judge_urls(pages, rules, max_trie_rules=limit).collect()
        assert {(r.rule, r.verdict) for r in rows} == {("c/en/", "block"), ("xy.d/", "allow")}


def test_language_is_learned_from_all_parts_of_a_text(spark):
    # Made-up texts that all begin with the same notice.
    notice = prose(9, 400)
    kinds = {"aa": "kalo mira tesu", "bb": "wenth gorsk plumf"}
    rows = [(f"{notice} {i} {f'{words} ' * 900}", lang) for i in range(20) for lang, words in kinds.items()]
    learned = language.learn_dictionaries(spark.createDataFrame(rows * 2, "text string, lang string"))
    for lang, words in kinds.items():
        assert learned[lang].count(words.split()[0].encode()) > 100


def test_language_by_compression(spark):
    # Two made-up languages with syllables of their own.
    def text(syllables, seed):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(syllables, k=3)) for _ in range(60))

    kinds = {"aa": ["tha", "ing", "ow"], "bb": ["que", "lle", "oi"]}
    train = spark.createDataFrame([(text(s, i), lang) for lang, s in kinds.items() for i in range(20)], "text string, lang string")
    learned = language.learn_dictionaries(train)
    docs = odd_docs(spark, [text(kinds["aa"], 99), text(kinds["bb"], 98), None, "", "12 34 !"])
    rows = sorted(language.identify_language(docs, learned).collect())
    assert [r.lang_pred for r in rows] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in language.identify_language(docs, {}).collect()} == {"und"}


def test_quality_measures_against_plain_counting(spark):
    repeated = "a b c d e f a b c d e f\nsame line\nsame line\n\n\n# * x"
    texts = [*ODD, repeated, "stop the " * 50]
    got = {r.doc_id: r for r in quality_rules.apply_rules(odd_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        tokens = text.encode().split()
        seen = Counter(tuple(tokens[k : k + 5]) for k in range(len(tokens) - 4))
        covered = {k + d for k in range(len(tokens) - 4) for d in range(5) if seen[tuple(tokens[k : k + 5])] > 1}
        lines = [x for x in text.split("\n") if x.encode().split()]
        expected = (
            len(tokens), sum(len(t.decode()) for t in tokens), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered),
        )
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(tokens) < 10 or 100 * len(covered) > 20 * len(tokens))
        assert not (r.base_failed and r.kept)


@pytest.mark.parametrize("busy", [line_dedup.BUSY, 1])
def test_line_dedup_equals_comparing_all_lines(spark, monkeypatch, busy):
    monkeypatch.setattr(line_dedup, "BUSY", busy)
    draw = random.Random(5)
    base = [prose(s, 40) for s in range(6)] + ["short one", "menu", "a b c d", "", " \t"]

    def changed(line):
        tokens = line.split()
        if len(tokens) > 10 and draw.random() < 0.6:
            tokens[draw.choice([0, len(tokens) - 1, len(tokens) // 2])] = "new"
        return " ".join(tokens)

    texts = ["\n".join(changed(draw.choice(base)) for _ in range(5)) for _ in range(60)] + [None]
    before, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            tokens = line.split()
            found = {tuple(tokens[k : k + 5]) for k in range(max(1, len(tokens) - 4))}
            if not tokens or not any(5 * len(found & b) >= 4 * len(found | b) for b in before):
                kept.append(line)
            if tokens:
                before.append(found)
        expected[i] = None if text is None else "\n".join(kept)
    got = line_dedup.remove_repeated_lines(odd_docs(spark, texts)).collect()
    assert {r.doc_id: r.text for r in got} == expected
    assert len(got) == len(texts)


def test_line_dedup_leaves_no_token_sets_behind(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(root))
    docs = odd_docs(spark, [prose(s % 3, 40) + f" end{s}" for s in range(9)])
    assert line_dedup.lines_to_keep(docs).count() == 3
    left = [spark.read.parquet(f"{root}/{name}").columns for name in set(os.listdir(root)) - before]
    assert ["doc", "line"] in left and not any({"codes", "prefix", "place"} & set(c) for c in left)


def test_line_dedup_orders_only_tokens_that_lines_share(spark, monkeypatch):
    written = []
    write = line_dedup.cut_lineage
    monkeypatch.setattr(line_dedup, "cut_lineage", lambda df: written.append(write(df)) or written[-1])
    sets = spark.createDataFrame(
        [((1, 0), [1, 2, 3, 4, 5]), ((2, 0), [1, 2, 3, 4, 6]), ((3, 0), [1, 7, 8, 9, 10])],
        "at struct<doc: long, line: long>, codes array<long>",
    )
    got = {(r["at"].doc, r.token, r["size"], r.place) for r in line_dedup._by_own_counts(sets, 80).collect()}
    # The third line has too many tokens of its own to be similar to any other.
    assert got == {(1, 2, 5, 1), (2, 2, 5, 1)}
    assert sorted(tuple(r) for r in written[0].collect()) == [(1, 3), (2, 2), (3, 2), (4, 2)]


def test_line_dedup_fetches_no_line_that_only_shares_with_far_longer_ones(spark, monkeypatch):
    fetched = []
    similar = line_dedup._similar
    monkeypatch.setattr(line_dedup, "_similar", lambda pairs, sets, p: fetched.append(sets.count()) or similar(pairs, sets, p))
    draw = random.Random(2)
    short = "one two three four five six seven eight nine ten eleven twelve"
    longer = f"{short} {' '.join(draw.choices(['and', 'of', 'the', 'to', 'in'], k=80))}"
    got = line_dedup.remove_repeated_lines(odd_docs(spark, [short, longer])).collect()
    assert sorted((r.text, r.n_removed) for r in got) == sorted([(short, 0), (longer, 0)])
    assert fetched == [0, 0]


def test_line_dedup_keeps_columns_of_any_name(spark):
    names = "numbers_ int, doc_id long, doc_ int, text string, mark_ int, id int, others int, n_removed int"
    docs = spark.createDataFrame([(1, 1, 2, "a\nb", 3, 4, 5, 9), (1, 2, 2, "b\nc", 3, 4, 5, 9)], names)
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, 2, "a\nb", 3, 4, 5, 0), (1, 2, 2, "c", 3, 4, 5, 1)]


def test_open_windows_merge_in_few_rounds(spark, monkeypatch):
    rounds = []
    write = packing.cut_lineage
    monkeypatch.setattr(packing, "cut_lineage", lambda df: rounds.append(df) or write(df))
    # 211 open windows of one token each, forced into 211 partitions.
    docs = spark.range(211).select(F.col("id").alias("doc_id"), F.lit("").alias("text")).repartition(211)
    deal = type(docs).repartition
    monkeypatch.setattr(type(docs), "repartition", lambda df, n, *by: deal(df, max(n, 211), *by))
    got = packing.pack_documents(docs, packing.default_tokenizer())
    assert got.select("sequence_id").distinct().count() == 1 and got.count() == 211
    assert len(rounds) <= 3


def test_line_dedup_empties_exact_copies(spark):
    # A made-up page with short menu lines.
    page = "Home\nAbout us\n\n" + prose(7, 30)
    got = sorted(line_dedup.remove_repeated_lines(odd_docs(spark, [page, page])).collect())
    assert [(r.text, r.n_removed) for r in got] == [(page, 0), ("", 3)]


def test_near_duplicates_equal_comparing_all_pairs(spark):
    draw = random.Random(3)
    texts = list(ODD)
    for s in range(4):
        line = prose(100 + s, 120).split()
        for _ in range(25):  # drifts away from the first copy, so links form chains
            line = list(line)
            line[draw.randrange(len(line))] = f"n{draw.randrange(99)}"
            texts.append(" ".join(line))
    sets = [set(near_duplicates.shingles(t, 3).tolist()) for t in texts]
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = near_duplicates.group_near_duplicates(odd_docs(spark, texts), width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 91), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 51)}, 91: 90}


def test_edit_matching(spark):
    draw = random.Random(8)

    def distance(item, text):
        row = list(range(len(item) + 1))
        best = row[-1]
        for c in text:
            new = [0]
            for i, d in enumerate(item, 1):
                new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (c != d)))
            row, best = new, min(best, new[-1])
        return best

    for _ in range(60):
        item = "".join(draw.choices("abc", k=draw.randrange(1, 70)))
        text = "".join(draw.choices("abc", k=draw.randrange(0, 90)))
        assert decontaminate.best_match(item, text)[0] == distance(item, text)
    item = prose(40, 40)
    edited = item.replace("w", "v", 3).upper()
    texts = [f"before\n{edited}  after", item[: len(item) // 2], *ODD]
    items = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.find_items(odd_docs(spark, texts), items).collect()}
    assert [i for i, r in got.items() if r.contaminated] == [0]
    match = got[0].matches[0]
    assert match.item_id == 7 and edited in texts[0][match.start : match.end]


def test_short_benchmark_items_are_found_as_whole_words(spark):
    # Made-up question of 20 characters.
    texts = ["(Who ate  the\nbig pie?)", "who ate the big pie", "xwho ate the big pie", "who ate the big pies", "who ate a big pie"]
    items = spark.createDataFrame([(1, "Who ate the big pie?"), (2, "who ate the big pie")], "item_id long, text string")
    got = decontaminate.find_items(odd_docs(spark, texts), items).collect()
    assert {r.doc_id: sorted(m.item_id for m in r.matches) for r in got} == {0: [1, 2], 1: [2], 2: [], 3: [], 4: []}


def test_quality_model_separates_held_out_rows(spark):
    good = [prose(i, 50) for i in range(120)]
    bad = [" ".join(f"{w}!!" for w in prose(500 + i, 50).upper().split()) for i in range(120)]
    docs = odd_docs(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240) if i % 4], "doc_id long, quality int")
    model = quality_model.learn_quality(docs, labels)
    got = {r.doc_id: r for r in quality_model.score_quality(docs, model).collect()}
    assert all(got[i].predicted == (i < 120) for i in range(0, 240, 4))
    assert 0 <= got[240].score == got[241].score <= 1


def test_packing_round_trip(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    texts = [*ODD, "It's <|endoftext|> Σας, ÉCOLE 12.5", *[prose(i, 200) for i in range(30)]]
    rows = packing.pack_documents(odd_docs(spark, texts).repartition(3), path, size=256).collect()
    tokenizer, pieces, windows = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for i, text in enumerate(texts):
        ids = b"".join(bytes(p.ids) for p in sorted(pieces[i], key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for spans in windows.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(sum(n for _, n in s) < 249 for s in windows.values()) <= 1


def test_class_model_codes_each_distinct_word_once(monkeypatch):
    coded = []
    code = class_lm.word_code
    monkeypatch.setattr(class_lm, "word_code", lambda word: coded.append(word) or code(word))
    texts = [*ODD, "  A\x0bb \x1c\u00e9 Q\r\n", None, "", " ", "x y z X", "a b " * 50]
    codes, places, starts = class_lm.split_texts(pa.array(texts, pa.string()))
    assert sorted(coded) == sorted({w for t in texts for w in class_lm.tokens(t)})
    for text, start, stop in zip(texts, starts, starts[1:]):
        assert codes[places[start:stop]].tolist() == [code(w) for w in class_lm.tokens(text)]


def test_class_model_beats_single_words_and_sums_to_one(spark):
    a, b = [f"a{i}x" for i in range(40)], [f"b{i}y" for i in range(40)]
    draw = random.Random(4)
    text = lambda: " ".join(draw.choice(a if k % 2 else b) for k in range(80))
    docs = odd_docs(spark, [text() for _ in range(80)] + [None, "", "never seen"])
    model, words = class_lm.learn(docs.filter("doc_id < 60"), classes=6)
    got = {r.doc_id: r for r in class_lm.score_texts(docs, model, words).collect()}
    assert all(got[i].score > got[i].base_score for i in range(60, 80))
    assert got[80].n_tokens == got[81].n_tokens == 1 and got[82].n_known == 1
    assert np.allclose((10**model.transition).sum(axis=1), 1)


def test_class_model_clusters_rare_words_too(spark):
    # Invented words whose spelling says nothing about their kind; none is among the frequent ones for long.
    draw = random.Random(6)
    names = ["".join(draw.choices("abcdefghij", k=9)) for _ in range(3000)]
    text = lambda: " ".join(draw.choice(names[k % 2 :: 2]) for k in range(100))
    docs = odd_docs(spark, [text() for _ in range(600)])
    counts = Counter(w for r in docs.filter("doc_id < 560").collect() for w in r.text.split())
    for frequent in (class_lm.FREQUENT_WORDS, 1500):
        model, words = class_lm.learn(docs.filter("doc_id < 560"), classes=6, frequent_words=frequent)
        assert len(model.frequent) <= frequent and len(model.frequent) + words.count() == len(counts)
        assert model.tokens == sum(counts.values()) + 560
        got = class_lm.score_texts(docs.filter("doc_id >= 560"), model, words).collect()
        # Knowing which kind comes next halves the choice: log10(2) is 0.30.
        assert np.mean([(r.score - r.base_score) / r.n_tokens for r in got]) > 0.25


def test_class_model_counts_every_bigram_and_word(spark):
    texts = [*ODD, *[prose(i, 120, 90) for i in range(40)]]
    docs = odd_docs(spark, texts)
    model, words = class_lm.learn(docs, classes=5, frequent_words=60)
    member = {r.code: r["class"] for r in words.collect()} | dict(zip(model.frequent.tolist(), model.classes.tolist()))
    counts, pairs = Counter(), np.zeros((5, 5))
    for text in texts:
        found = class_lm.tokens(text)
        counts.update(found)
        path = [4, *[member[class_lm.word_code(w)] for w in found], 4]
        np.add.at(pairs, (path[:-1], path[1:]), 1)
    total, distinct = sum(counts.values()) + len(texts), len(counts) + 1
    prior = (pairs.sum(axis=0) + 0.5) / (pairs.sum(axis=0) + 0.5).sum()
    assert np.allclose(10**model.transition, (pairs + 10 * prior) / (pairs.sum(axis=1, keepdims=True) + 10))
    for r in class_lm.score_texts(docs, model, words).collect():
        n = [*[counts[w] for w in class_lm.tokens(texts[r.doc_id])], len(texts)]
        assert (r.n_tokens, r.n_known) == (len(n), len(n))
        assert np.isclose(r.base_score, sum(np.log10((c + 0.5) / (total + 0.5 * (distinct + 1))) for c in n))


def test_revisits_take_the_latest_earlier_response(spark):
    tag = lambda t: {"ETag": t, "Content-Length": "9"}
    rows = [
        (1, "http://www.A.com/x#top", 10, 200, tag('"1"'), "old"), (2, "https://a.com/x/", 20, 200, tag('"2"'), "new"),
        (3, "http://a.com/x", 30, 304, {"etag": 'W/"2"', "Content-Length": "0", "Age": "5"}, None),
        (4, "http://a.com/x", 15, 304, {"etag": '"2"'}, None), (5, "http://a.com/x", 10, 304, None, None),
        (6, None, 40, 304, None, None), (7, "http://a.com/x", 20, 304, None, None),
    ]
    captures = spark.createDataFrame(rows, "record_id long, url string, ts_ms long, status int, headers map<string,string>, body string")
    got = {r.record_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {k: (r.refers_to, r.outcome, r.body) for k, r in got.items()} == {
        3: (2, "resolved", "new"), 4: (1, "changed", None), 5: (None, "missing", None), 6: (None, "missing", None), 7: (1, "resolved", "old"),
    }
    assert got[3].headers == {"etag": 'W/"2"', "content-length": "9", "age": "5"}


def test_empty_tables(spark):
    docs = odd_docs(spark, ["x"]).filter("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    assert quality_rules.apply_rules(docs).count() == 0
    assert line_dedup.remove_repeated_lines(docs).count() == 0
    assert near_duplicates.group_near_duplicates(docs).count() == 0
    assert decontaminate.find_items(docs, items).count() == 0
    model, words = class_lm.learn(docs)
    assert class_lm.score_texts(docs, model, words).count() == 0
    assert packing.pack_documents(docs, packing.default_tokenizer()).count() == 0
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert quality_model.score_quality(docs, quality_model.learn_quality(docs, labels)).count() == 0
