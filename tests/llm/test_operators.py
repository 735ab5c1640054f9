"""Each operator on small made-up rows, against a brute-force version, a round trip or held-out labels."""

import collections
import hashlib
import itertools
import os
import random
import re
import shutil

import numpy as np
import pytest

from fincairn.llm import bpe, contamination, jobs, language, lines, neardup, neighbours, pages, passages, quality
from fincairn.llm.rollup import TokenLedger
from fincairn.llm.suffixes import suffix_array

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate(FOLD))


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, near copies, shared lines and passages, and odd ones."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared, line = say(120), "The same long line of text in many documents!"
    found = [say(rng.randint(1, 150)) for _ in range(30)]
    found += found[:4] + [t + " " + say(3) for t in found[4:12]] + [say(30) + shared + say(20) for _ in range(4)]
    found += [say(9) + "\n  " + line.upper() + "\t\n" + say(5) for _ in range(7)]
    found += [None, "", " ", "\n\n", "z" * 900, "1 2 3", "ab" * 600, "?!", say(4000), line + "\n" + line]
    return dict(enumerate(found, 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with columns whose names clash with those that operators return."""
    rows = [(k, v, "x", k) for k, v in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_words long").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(frame):
    return {row[0]: row[1:] for row in frame.collect()}


def digest(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_frequent_lines(docs, texts, empty):
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").translate(FOLD)
    held = collections.defaultdict(set)
    for k, t in texts.items():
        for x in (t or "").split("\n"):
            held[key(x)].add(k)
    gone = lambda k, x: len(key(x)) >= 40 and len(held[key(x)]) >= 5 and max(held[key(x)]) != k
    kept = {k: [x for x in (t or "").split("\n") if not gone(k, x)] for k, t in texts.items()}
    expected = {k: (len((t or "").split("\n")), len((t or "").split("\n")) - len(kept[k]), digest("\n".join(kept[k]))) for k, t in texts.items()}
    assert by_id(lines.line_report(docs)) == expected
    assert sum(x[1] for x in expected.values()) >= 7
    clean = lines.drop_frequent_lines(docs)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {k: None if t is None else "\n".join(kept[k]) for k, t in texts.items()}
    assert lines.line_report(empty).count() == 0


def test_benchmark_windows(spark, docs, texts, empty):
    items = [(1, " ".join(words(texts[38])[5:40])), (2, texts[3]), (3, "zz top"), (4, None), (None, texts[5]), (2, texts[3]), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        for at in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[at : at + 10])].add(item)
    expected = {}
    for k, t in texts.items():
        w, hit, held = words(t), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if (x := tuple(w[at : at + size])) in windows:
                    hit.update(range(at, at + size))
                    held |= windows[x]
        expected[k] = (len(w), len(hit), sorted(str(x) for x in held if x))
    for part_bytes in (1 << 20, 200):
        report = contamination.contamination_report(docs, benchmark, part_bytes=part_bytes).select("doc_id", "n_words", "n_hit", "items")
        assert {k: tuple(v) for k, v in by_id(report).items()} == expected
        clean = contamination.remove_contaminated(docs, benchmark, part_bytes=part_bytes)
        assert {r.doc_id for r in clean.collect()} == {k for k, v in expected.items() if not v[1]}
    assert contamination.contamination_report(empty, benchmark).count() == 0
    assert contamination.remove_contaminated(docs, benchmark.where("false")).count() == docs.count()


def test_matches_are_word_for_word(spark):
    """Two made-up items that overlap in a text give two matches, each with its place in its item."""
    w = [f"w{n}" for n in range(40)]
    docs = spark.createDataFrame([(1, " ".join(w[:15] + ["x"] + w[:11]))], "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(["y", *w[:10], "z"])), ("b", " ".join(w[5:15]))], "item_id string, text string")
    row = contamination.contamination_report(docs, items).first()
    assert [tuple(hit) for hit in row.hits] == [(0, 10, "a", 1), (5, 15, "b", 0), (16, 26, "a", 1)]
    assert (row.n_hit, row["items"]) == (25, ["a", "b"])


def test_benchmark_parts_keep_rows_with_repeated_or_null_ids(spark, texts):
    rows = [(k % 3 or None, t) for k, t in texts.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([(k, texts[k]) for k in (3, 5, 8, 9)], "item_id long, text string")
    whole, parts = (
        sorted(map(repr, contamination.contamination_report(frame, benchmark, part_bytes=size).select("doc_id", "n_words", "n_hit", "items").collect()))
        for size in (1 << 20, 200))
    assert len(whole) == len(rows) and parts == whole


def test_similarity_classes(docs, texts, empty):
    sets = {k: {tuple(w[a : a + 5]) for a in range(max(len(w) - 4, 1))} if (w := words(t)) else set() for k, t in texts.items()}
    links, head = collections.Counter(), {k: k for k in texts}

    def find(k):
        return k if head[k] == k else find(head[k])

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links.update((a, b))
            low, high = sorted((find(a), find(b)))
            head[high] = low
    expected = {k: (find(k), links[k]) for k in texts}
    assert max(links.values()) > 0
    assert by_id(neardup.similarity_classes(docs)) == expected
    assert by_id(neardup.similarity_classes(docs, block_texts=1)) == expected
    assert {r.doc_id for r in neardup.keep_one_of_each(docs).collect()} == {find(k) for k in texts}
    assert neardup.similarity_classes(empty).count() == 0


def test_suffix_arrays_are_sorted():
    rng = random.Random(1)
    for _ in range(200):
        strings = [bytes(rng.choice(b"ab\x00\xff") for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(1, 6))]
        stops, data = np.cumsum([len(s) for s in strings]), b"".join(strings)
        order = suffix_array(data, stops, np.array([len(s) for s in strings]), 99)
        assert [data[p : stops[np.searchsorted(stops, p, "right")]] for p in order] == sorted(s[i:] for s in strings for i in range(len(s)))


@pytest.mark.parametrize("cell_bytes", [4_000_000, 1_500])
def test_repeated_passages(docs, texts, empty, cell_bytes):
    data = {k: (t or "").encode() for k, t in texts.items()}
    count = collections.Counter(t[a : a + 400] for t in data.values() for a in range(len(t) - 399))
    expected = {}
    for k, t in data.items():
        gone = np.zeros(len(t) + 1, bool)
        for a in range(len(t) - 399):
            if count[t[a : a + 400]] > 1:
                gone[a : a + 400] = True
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if t else 0
        expected[k] = (len(t), int(gone.sum()), spans, digest(bytes(b for b, g in zip(t, gone) if not g)))
    assert sum(x[1] for x in expected.values()) > 2000
    assert by_id(passages.repeat_report(docs, cell_bytes=cell_bytes)) == expected
    assert passages.repeat_report(empty).count() == 0


def test_tokens_equal_the_library(spark, docs, texts, empty):
    from tokenizers import Tokenizer

    path = bpe.tokenizer_file()
    library = Tokenizer.from_file(path)
    odd = {-1: "a<|endoftext|> b  \n\n  c　d\x1c e don't", -2: "%%%%%%% aaaaaaaaaaa", -3: " " * 300 + "日本語"}
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    encode = lambda t: library.encode(t or "", add_special_tokens=False).ids
    expected = {k: (len(i := encode(t)), digest(np.array(i, "<u4").tobytes()), digest(library.decode(i, skip_special_tokens=False)))
                for k, t in (texts | odd).items()}
    assert by_id(bpe.token_report(rows, path)) == expected
    assert bpe.token_report(empty, path).count() == 0


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16)) * 2
    vectors = [(centres[k % 12] + rng.normal(size=16)).tolist() for k in range(4000)]
    vectors[100:200] = [vectors[0]] * 100
    rows = list(enumerate(vectors)) + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [1.0, None] * 8), (5200, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = collections.defaultdict(list)
    for q, rank, k, score in neighbours.nearest_neighbours(frame, frame.where("vec_id % 50 = 0"), block_rows=300).orderBy("query_id", "rank").collect():
        assert rank == len(found[q]) + 1 and abs(unit[q] @ unit[k] - score) < 1e-9
        found[q].append(k)
    assert len(found) == 80 and found[0] == [100, 101, 102, 103, 104]
    hits = 0
    for q in set(found) - {0, 100, 150}:
        order = [k for k in np.argsort(-(unit @ unit[q]), kind="stable") if k != q]
        hits += len(set(order[:5]) & set(found[q]))
    assert hits >= 0.9 * 5 * 77
    assert neighbours.nearest_neighbours(frame.where("false"), frame).count() == 0


def test_queries_in_small_parts_get_all_their_neighbours(spark):
    rng = np.random.default_rng(5)
    frame = spark.createDataFrame([(k, rng.normal(size=8).tolist()) for k in range(90)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, frame, part_rows=3, recall=0.05).groupBy("query_id").count().collect()
    assert len(found) == 90 and {row["count"] for row in found} == {5}


def test_languages_on_held_out_texts(spark):
    rng = random.Random(3)
    sounds = {"aa": "ka to mi re".split(), "bb": "sch ung ein ber".split(), "cc": "eau oux é tre".split()}
    say = lambda lang, n: " ".join("".join(rng.choices(sounds[lang], k=rng.randint(1, 4))) for _ in range(n))
    rows = [(k, say(lang, 40), lang) for k, lang in enumerate(rng.choices(list(sounds), k=300))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    field = language.train_field(frame.where("doc_id < 200"))
    odd = [(900, None), (901, ""), (902, "12 3!"), (903, say("aa", 200) + " " + say("bb", 300))]
    found = by_id(language.label_languages(frame.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string")), field))
    assert np.mean([found[k][0] == lang for k, _, lang in rows[200:]]) > 0.97
    assert [found[k][:2] for k in (900, 901, 902)] == [("und", 0.0)] * 3
    assert found[903][0] == "bb" and abs(found[903][2]["aa"] - 0.4) < 0.05
    assert [found[k][3] for k in (900, 901, 902)] == [[]] * 3
    labels = [span.lang for span in found[903][3] for _ in range(span.start, span.end)]
    assert len(labels) == 500 and np.mean([a == b for a, b in zip(labels, ["aa"] * 200 + ["bb"] * 300, strict=True)]) > 0.97
    assert all(a.end == b.start and a.lang != b.lang for a, b in itertools.pairwise(found[903][3]))
    nothing = language.train_field(frame.where("false"))
    assert {r.lang_pred for r in language.label_languages(frame, nothing).collect()} == {"und"}


def test_good_texts_are_drawn(spark, empty):
    rng = random.Random(6)
    say = lambda n, end: " ".join("".join(rng.choices("abcdefg", k=2)) + end for _ in range(n))
    rows = [(k, say(60, "" if k % 5 else "%%%"), k) for k in range(400)] + [(1000, None, 0), (1001, "", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, key long")
    good = frame.where("doc_id % 5 <> 0 AND doc_id < 200").select("doc_id")
    kept = quality.resample(frame, good)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == frame.columns and not any(k % 5 == 0 for k in ids if k < 1000) and len(ids) > 310
    report = quality.selection_report(frame, good, k=100)
    assert report.where("selected").count() == 100
    assert quality.resample(empty, good).count() == 0


def test_ledger_follows_inserts_revisions_and_deletes(spark, tmp_path):
    schema = "doc_id long, version string, source string, lang string, n_tokens long"
    ledger = TokenLedger(spark, str(tmp_path))
    state, rng = {}, random.Random(8)
    assert ledger.totals().count() == 0
    for batch in range(4):
        rows = {k: (k, "v1", rng.choice("st"), rng.choice(["en", None]), rng.choice([None, 1, 5, 9])) for k in rng.sample(range(30), 15)}
        assert ledger.commit(str(batch), spark.createDataFrame(list(rows.values()), schema))
        assert not ledger.commit(str(batch), spark.createDataFrame([(1, "v1", "s", "en", 99)], schema))
        state |= rows
    expected = collections.defaultdict(lambda: [0, 0])
    for _, version, source, lang, tokens in state.values():
        if tokens is not None:
            expected[source, lang, version][0] += 1
            expected[source, lang, version][1] += tokens
    assert {tuple(r[:3]): list(r[3:]) for r in ledger.totals().collect()} == expected


def test_a_batch_that_broke_off_can_be_committed_again(spark, tmp_path):
    schema = "doc_id long, version string, source string, lang string, n_tokens long"
    first = spark.createDataFrame([(1, "v", "s", "en", 10), (2, "v", "s", "en", 5)], schema)
    second = spark.createDataFrame([(2, "v", "s", "en", 7), (3, "v", "s", "en", 15)], schema)
    totals = lambda ledger: [tuple(r)[3:] for r in ledger.totals().collect()]
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.commit("a/1", first)
    for lost in ("marker", "totals"):  # as after an end before the marker, and before the totals
        assert ledger.commit("a/2", second)
        (tmp_path / "commits" / "a%2F2").unlink()
        if lost == "totals":
            shutil.rmtree(tmp_path / "totals" / "a%2F2")
        assert totals(ledger) == [(2, 15)]
    assert ledger.commit("a/2", second) and not ledger.commit("a/2", second)
    assert totals(ledger) == [(3, 32)]


def test_token_counts_cover_every_document(spark, texts, tmp_path):
    rows = [(k if k % 7 else None, t, "st"[k % 2], ["en", "de", None][k % 3]) for k, t in texts.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    expected = collections.Counter()
    for row in bpe.encode_texts(frame, bpe.tokenizer_file(), carry=("source", "lang")).collect():
        expected[row.source, row.lang] += len(row.ids) // 4
    found, ids = collections.Counter(), set()
    for row in jobs.stored_token_counts(spark, str(tmp_path)).collect():
        found[row.source, row.lang] += row.n_tokens
        ids.add(row.doc_id)
    assert found == expected and len(ids) == len(rows)


def test_planted_passages_are_removed_and_clean_texts_are_not(spark):
    """Made-up documents, every eighth with one of three passages of 80 words; only these lose bytes."""
    rng = random.Random(2)
    say = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))
    planted = [say(80) for _ in range(3)]
    rows = [(n, f"{say(60)} {planted[n // 8 % 3]} {say(40)}" if n % 8 == 0 else say(150)) for n in range(240)]
    found = by_id(passages.repeat_report(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)))
    sizes = {n: len(text.encode()) for n, text in rows}
    for n, row in found.items():
        n_bytes, n_removed, n_spans, _ = row
        assert n_bytes == sizes[n]
        assert (n_removed >= len(planted[n // 8 % 3]), n_spans) == (True, 1) if n % 8 == 0 else (n_removed, n_spans) == (0, 0)


def test_main_text_of_pages(spark):
    frame = "<html><head><title>t</title></head><body><div>Our shop</div>{}<p>Call us</p></body></html>"
    rows = [
        (1, "http://a.example/x/1", frame.format("<p>One  &amp;\n two<br>three</p><script>'</p>'</script>")),
        (2, "http://a.example/x/2?q", frame.format("<p>Another</p>")),
        (3, "http://b.example/1", "<nav>Menu<ul><li>x</ul></nav><article><h1>Head</h1><p>Text <b>bold</b></p><div class='comments'>me too</div></article><footer>f"),
        (4, "http://b.example/1", "<nav>Menu<ul><li>x</ul></nav><article><h1>Head</h1><p>Text <b>bold</b></p></article>"),
        (5, None, None), (6, None, ""), (7, "http://c.example", "<div class=ad>Buy<article><p>Kept &lt;b&gt;"),
    ]
    found = by_id(pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)))
    assert {k: v[1] for k, v in found.items()} == {
        1: "One & two\nthree", 2: "Another", 3: "Head\nText bold", 4: "Head\nText bold", 5: "", 6: "", 7: "Kept <b>"}


@pytest.mark.parametrize("source, text", [
    ("<p>Top</p><article class='post comments-open'><p>One</p><p>Two</p></article>", "One\nTwo"),
    ("<html class=banner><body class='has-sidebar'><p>One</p><div class='sidebar left'>Links</div><p>Two</p></body>", "One\nTwo"),
    ("<body class='sidebar'><div class='no-sidebar' title='class=ad'>One</div>", "One"),
    ("<html><head><meta charset=utf-8><body><p>One <span class=ad>Buy</span> two</p><p>Three</p>", "One two\nThree"),
])
def test_containers_of_the_article_are_kept(source, text):
    assert pages.main_text(pages.page_lines(source)) == text


def test_copies_next_door_do_not_delete_the_article(spark):
    story = "".join(f"<p>Paragraph {n} of a story that two pages tell.</p>" for n in range(6))
    page = "<body><div>Our shop</div><div class=ad>{}</div>{}<p>Call us</p>"
    rows = [
        (1, "http://a.example/1", page.format("Cars", story)), (2, "http://a.example/2", page.format("Boats", story)),
        (3, "http://b.example/1", page.format("", "<p>Fly to Rome</p>" + story)), (4, "http://b.example/2", page.format("", "<p>Ski now</p>" + story)),
        (5, "http://b.example/3", page.format("", "<p>Something else that is only told on this page.</p>")),
        # Long replies of their own make two pages with one story differ; a third page shows what is template.
        (6, "http://c.example/1", page.format("", story + f"<p>{'yes ' * 200}</p>")), (7, "http://c.example/2", page.format("", story + f"<p>{'no ' * 200}</p>")),
        (8, "http://c.example/3", page.format("", f"<p>{'else ' * 50}</p>")),
    ]
    found = by_id(pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)))
    told = "\n".join(f"Paragraph {n} of a story that two pages tell." for n in range(6))
    assert {k: v[1] for k, v in found.items()} == {
        1: f"Our shop\n{told}\nCall us", 2: f"Our shop\n{told}\nCall us", 3: f"Fly to Rome\n{told}", 4: f"Ski now\n{told}",
        5: "Something else that is only told on this page.", 6: f"{told}\n{('yes ' * 200).strip()}", 7: f"{told}\n{('no ' * 200).strip()}",
        8: ("else " * 50).strip()}


def test_template_text_inside_marked_articles_goes(spark):
    # Made-up pages: every article of the first host holds a notice, and three of them also repeat a sentence.
    page = "<article><p>Read more in our weekly letter.</p><p>{}</p>{}</article>"
    own = [" ".join(f"story{n}word{k}" for k in range(12)) for n in range(12)]
    rows = [(n, f"http://a.example/{n:02}", page.format(own[n], "<p>As they say.</p>" if n in (4, 5, 6) else "")) for n in range(12)]
    rows += [(20 + n, f"http://b.example/{n}", page.format(own[n], "")) for n in range(3)]
    found = by_id(pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)))
    assert {k: v[1] for k, v in found.items()} == {
        n: own[n] + ("\nAs they say." if n in (4, 5, 6) else "") for n in range(12)} | {
        20 + n: f"Read more in our weekly letter.\n{own[n]}" for n in range(3)}


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(1000):
        a, b = ([rng.randint(0, 3) for _ in range(rng.randint(0, 9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, j in itertools.product(range(len(a)), range(len(b))):
            best[i + 1][j + 1] = best[i][j] + 1 if a[i] == b[j] else max(best[i][j + 1], best[i + 1][j])
        found, rest = pages.shared_lines(a, b), iter(b)
        assert len(found) == best[-1][-1] and all(a[k] in rest for k in found)


def test_pipeline_stages_keep_columns(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).columns == docs.columns
    assert 0 < corpus_pipeline.run(spark, folder).count() < docs.count()
