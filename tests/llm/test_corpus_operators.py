"""Corpus operators against brute force, on small made-up rows with nulls, copies and odd texts."""

import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from starhouse.llm import html, language, language_model, mixing, packing, passages, pii, quality, search, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, id string"


def made_up_rows():
    """Made-up prose of random words in two made-up vocabularies, with copies and odd texts."""
    rng = random.Random(7)
    words = {lang: ["".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(300)]
             for lang, parts in (("en", ["th", "ing", "er", "wh"]), ("fr", ["eau", "ré", "ion", "qu"]))}
    rows = []
    for i in range(60):
        lang = "en" if i % 2 else "fr"
        text = " ".join(rng.choice(words[lang]) for _ in range(rng.randint(30, 200)))
        rows.append((i, text, lang, f"s{i % 4}" if i % 7 else None, "clash"))
    rows += [(100, rows[3][1], "en", "s1", None), (101, rows[3][1] + " end", "en", "s1", None)]
    rows += [(102, None, None, None, None), (103, "", "en", "s0", None), (104, " \n\t", None, "s0", None),
             (105, "a b", "en", "s2", None), (None, rows[5][1], "en", "s2", None), rows[8], rows[8]]
    return rows + [(106, "same line here\n" * 400, "en", "s3", None),
                   (107, "one  <|endoftext|>\n two<|endoftext|>", "en", "s3", None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_follow_their_definition(rows):
    rng = random.Random(10)
    texts = [row[1] or "" for row in rows] + ["".join(rng.choices("aB \n\té\u00a0.", k=rng.randint(0, 40))) for _ in range(200)]
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) % (1 << 64) == want


def test_near_duplicate_groups_match_all_pairs(docs, empty):
    got = simhash.near_duplicate_groups(docs).collect()
    values = np.array([r.fingerprint for r in got], np.int64).view(np.uint64)
    group = list(range(len(got)))
    for _ in got:  # labels spread until nothing changes
        group = [min(group[j] for j in np.flatnonzero(np.bitwise_count(values ^ v) <= 3)) for v in values]
    smallest = {g: min(r.id for r, h in zip(got, group) if h == g) for g in group}
    assert [r.component_id for r in got] == [smallest[g] for g in group]
    assert {r.component_id for r in got if r.doc_id in (3, 100)} == {3}
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_crowded_keys_lose_no_link(spark):
    rng = random.Random(1)
    center = rng.getrandbits(62)
    near = {center ^ sum(1 << b for b in rng.sample(range(62), rng.randint(0, 4))) for _ in range(300)}
    frame = spark.createDataFrame([(v,) for v in near], "fingerprint long")
    plain, crowded = ({frozenset((r.a, r.b)) for r in simhash.close_links(frame, 3, n).collect()} for n in (1000, 64))

    def groups(links):
        label = {v: v for v in near}
        for _ in near:
            before = dict(label)
            for a, b in map(tuple, links):
                label[a] = label[b] = min(label[a], label[b])
            if label == before:
                break
        return label

    assert groups(plain) == groups(crowded)


def test_top_matches_are_exact(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-5, 6, (80, 6))  # small numbers, so that scores tie
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    got = search.top_matches(frame, frame.filter("vec_id % 10 = 0"), 5, block_rows=20, query_block_rows=3).collect()
    want = []
    for q in range(0, 80, 10):
        scores = vectors @ vectors[q]
        best = [j for j in np.lexsort((np.arange(80), -scores)) if j != q][:5]
        want += [(q, rank + 1, int(j), int(scores[j])) for rank, j in enumerate(best)]
    assert sorted(map(tuple, got)) == want
    assert search.top_matches(frame.limit(0), frame.limit(0)).count() == 0


@pytest.mark.parametrize("text, found", [
    ("mail jo.doe [at] mail (dot) example (dot) com now", "jo.doe [at] mail (dot) example (dot) com"),
    ("write ｊｏ＠ｍａｉｌ．ｅｘａｍｐｌｅ now", "ｊｏ＠ｍａｉｌ．ｅｘａｍｐｌｅ"),
    ("call plus one four one five five five five zero one three two ok",
     "plus one four one five five five five zero one three two"),
    ("card four 242 four 242 four 242 four 242 ok", "four 242 four 242 four 242 four 242"),
    ("call +four 4 two 0 seven 9 four 6 zero 1 two 3 ok", "+four 4 two 0 seven 9 four 6 zero 1 two 3"),
    ("host one two dot one six eight dot zero dot one up", "one two dot one six eight dot zero dot one"),
])
def test_disguised_personal_data_maps_back_to_the_source(text, found):  # made-up contact data
    plain, both = pii.all_spans(text)
    assert not plain and [text[start:end] for _, start, end in both] == [found]


def test_plain_personal_data_matches_the_patterns():
    text = "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1, 4111 1111 1111 1111, +1 (415) 555-0132, " + "1" * 50_000  # made up
    kinds = Counter(kind for kind, _, _ in pii.plain_spans(text))
    assert kinds == {"email": 2, "ip": 2, "card": 1, "phone": 1}
    assert pii.mask("to a@b.c!") == "to <email>!"


def test_no_spelled_number_is_skipped():
    rng = random.Random(2)
    parts = ["four", "Zero", "neun", "plus", "dot", "7", "242", "word", "(one", "two)", "3,"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", "-", " - ", "\n"]) for _ in range(7)) for _ in range(20_000)]
    spelled = [text for text in texts if pii._SPELLED.search(text)]
    assert len(spelled) > 1000 and all(pii.rewrite(text) for text in spelled)


@pytest.mark.parametrize("text, found, masked", [  # made-up contact data with Cyrillic letters and a wide digit
    ("to j\u043ehn@example.com now", "j\u043ehn@example.com", "to <email> now"),
    ("to john@example.c\u043em now", "john@example.c\u043em", "to <email> now"),
    ("call +1 415 555 01\uff132 now", "+1 415 555 01\uff132", "call <phone> now"),
])
def test_disguise_inside_an_identifier_hides_no_part_of_it(text, found, masked):
    plain, both = pii.all_spans(text)
    assert set(plain) < set(both) and found in [text[start:end] for _, start, end in both]
    assert pii.mask(text) == masked


def test_plain_spans_follow_the_patterns_on_random_strings():
    rng = random.Random(3)
    parts = ["a", "b@", "c.d", ".", "-", "@", "12", "4111 1111 1111 1111", "+1 415 555 0132", "1.2.3.4", "256.", " ", "(", "_", "é"]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    card, phone = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    for _ in range(5000):  # made-up identifiers in noise
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        want = [("email", *m.span()) for m in email.finditer(text)]
        want += [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        want += [("card", *m.span()) for m in card.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
        want += [("phone", *m.span()) for m in phone.finditer(text) if 9 <= len(digits(m)) <= 15]
        assert pii.plain_spans(text) == want, text


def test_long_runs_of_blanks_take_no_time():
    text = "jo (at) mail dot example" + " " * 1_000_000 + "dot" + "\n" * 1_000_000 + "at"  # made up
    started = time.process_time()
    pii.all_spans(text)
    assert time.process_time() - started < 5


def test_mix_meets_targets_and_repeats_nothing_too_often(docs, rows, empty):
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 3 for r in got)
    assert sum(r.size for r in got) == sum(len(WORD.findall(row[1] or "")) for row in rows)
    by_source = {}
    for r in got:
        taken, size = by_source.get((r.source_size, r.target), (0, 0))
        by_source[r.source_size, r.target] = (taken + r.copies * r.size, max(size, r.size))
    assert all(abs(taken - target) <= largest for (_, target), (taken, largest) in by_source.items())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    assert mixing.mix(empty).count() == 0


def test_targets_share_out_what_small_sources_cannot_take(spark):
    sizes = {"a": 10, "b": 400, "c": 90, "d": 50, None: 300}
    rows = [(i, "w " * size, "en", source, None) for i, (source, size) in enumerate(sizes.items())]
    weights, targets, total = dict(zip(sizes, [5, 2, 1, 5, 2])), {}, sum(sizes.values())
    while True:  # sources above three times their size stop there, the others share the rest by weight
        rest, open_weight = total - sum(targets.values()), sum(w for s, w in weights.items() if s not in targets)
        full = {s: 3 * sizes[s] for s, w in weights.items() if s not in targets and rest * w / open_weight > 3 * sizes[s]}
        if not full:
            targets |= {s: rest * w / open_weight for s, w in weights.items() if s not in targets}
            break
        targets |= full
    got = {r.doc_id: r.target for r in mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == pytest.approx({i: targets[source] for i, source in enumerate(sizes)})


def test_packing_is_a_round_trip(docs, rows):
    reference = Tokenizer.from_file(packing.default_ranks().replace(".tiktoken", ".json"))
    pieces = packing.pack(docs, max_tokens=64).collect()
    texts = {row[0]: row[1] or "" for row in rows}
    for doc_id in (3, 102, 103, 104, 106, 107):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = [i for p in own for i in p.ids]
        assert ids == reference.encode(texts[doc_id], add_special_tokens=False).ids + [1]
        assert all(p.length in (1, 2, 4, 8, 16, 32, 64) and p.length == len(p.ids) for p in own)
        assert all(zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 for p in own)
    assert len({p.sequence_id for p in pieces}) == len(pieces)


def test_quality_statistics_match_plain_python(spark, docs, rows, empty):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    got = {r.document.doc_id: r for r in quality.judge(docs, labels).collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        assert (got[doc_id].n_words, got[doc_id].n_repeat_words) == (len(words), len(repeated))
        assert got[doc_id].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert got[doc_id].n_dup_lines == len(lines) - len(set(lines))
        assert got[doc_id].word_chars == sum(map(len, words))
        assert got[doc_id].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    assert quality.keep_good(docs, labels).columns == docs.columns
    assert quality.judge(empty, labels.limit(0)).count() == 0


def test_likeness_is_the_mean_log_ratio_of_the_two_models(spark):
    texts = ["good words stand here " * 8, "good text has words " * 8 + "$ # <b>", "bad junk junk spam " * 9]
    frame = spark.createDataFrame([(i, text, None, None, None) for i, text in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, 1), (2, 0, 0)], "doc_id long, quality int, toxic int")

    def grams(text):
        words = WORD.findall(text)
        return Counter(words) + Counter(zip(words, words[1:])) + Counter([(words[-1], None)])

    # With few words no two n-grams share a bucket; the last word also counts as a pair on its own.
    corpus, trusted = sum(map(grams, texts), Counter()), grams(texts[0])
    masses = [counts.total() + quality.BUCKETS for counts in (corpus, trusted)]
    for r in quality.judge(frame, labels).collect():
        own = grams(texts[r.document.doc_id])
        ratios = sum(n * math.log((trusted[g] + 1) / masses[1] / ((corpus[g] + 1) / masses[0])) for g, n in own.items())
        assert r.likeness == pytest.approx(ratios / own.total(), abs=1e-4)
        assert r.kept == (not r.base_failed and r.likeness >= quality.THRESHOLD)


def test_language_is_found_on_held_out_documents(docs, empty):
    got = [r for r in language.identify(docs, language.fit(docs)).collect() if r.held_out]
    truth = {row[0]: row[2] for row in made_up_rows()}
    known = [r for r in got if r.doc_id is not None and r.doc_id < 60]
    assert known and all(r.lang_pred == truth[r.doc_id] for r in known)
    assert language.fit(empty) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_many_copies_of_a_row_crowd_no_language_out(spark, rows):
    frame = spark.createDataFrame(rows + [rows[1]] * 500, SCHEMA)
    seen = []
    fitted = language.LanguageModel.fit
    language.LanguageModel.fit = lambda x, langs: seen.append(len(langs)) or fitted(x, langs)
    try:
        language.fit(frame, 40)
    finally:
        language.LanguageModel.fit = fitted
    assert 0 < seen[0] <= 40
    assert language.language_shares({"en": 1000, "fr": 10, "de": 100}, 90) == {"fr": 1.0, "de": 0.4, "en": 0.04}


def test_repeated_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))
    shared = prose(80)
    frame = spark.createDataFrame(
        [(1, prose(50) + " " + shared + " " + prose(70)), (2, prose(33) + "\n" + shared), (3, prose(200)), (4, None)],
        "doc_id long, text string",
    )
    found = passages.repeated_passages(frame).collect()
    assert {(r.doc_id, r.keeps) for r in found} == {(1, True), (2, False)}
    left = {r.doc_id: r.text for r in passages.without_repeats(frame).collect()}
    assert len(left[2].split()) < 60 and left[1].count(shared) == 1 and left[4] is None


def test_repeated_passages_match_all_windows_and_stay_once(spark):
    rng = random.Random(11)
    prose = lambda n: ["".join(rng.choices("abcdefghij", k=rng.randint(1, 7))) for _ in range(n)]
    texts = {1: prose(60)}
    for i in range(2, 160):  # made-up texts that share stretches around the least length, also in parts
        source = texts[rng.randint(max(1, i - 5), i - 1)]
        n = rng.choice([10, 30, 49, 50, 51, 52, 60])
        start = rng.randint(0, len(source) - n)
        texts[i] = prose(rng.randint(0, 40)) + source[start : start + n] + prose(rng.randint(60, 90))
    texts[200], texts[201] = ["again"] * 70, ["again"] * 51
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    holders = {}
    for i, t in texts.items():
        for j in range(len(t) - 50):
            holders.setdefault(tuple(t[j : j + 51]), set()).add(i)
    want = {(i, min(holders[w]), w) for i, t in texts.items() for j in range(len(t) - 50)
            if len(holders[w := tuple(t[j : j + 51])]) > 1}
    got = set()
    for r in passages.repeated_passages(frame).collect():
        words = " ".join(texts[r.doc_id])[r.start : r.end].split(" ")
        assert len(words) == r.words and r.keeps == (r.doc_id == r.first_doc_id)
        got |= {(r.doc_id, r.first_doc_id, tuple(words[j : j + 51])) for j in range(len(words) - 50)}
    assert got == want
    left = {w for r in passages.without_repeats(frame).collect() for w in r.text.split()}
    assert left == {w for t in texts.values() for w in t}


def test_a_short_shared_phrase_takes_no_passage_from_every_document(spark):
    rng = random.Random(12)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(4, 8))) for _ in range(n))
    phrase, rest = prose(20), prose(70)  # made up
    frame = spark.createDataFrame(
        [(1, f"{prose(60)} {phrase}"), (5, f"{phrase} {rest}"), (9, f"{phrase} {rest}")], "doc_id long, text string"
    )
    left = {r.doc_id: r.text for r in passages.without_repeats(frame).collect()}
    assert left[5] == f"{phrase} {rest}" and not left[9].strip()


def test_repeated_passages_end_where_they_should_however_words_are_spaced(spark):
    rng = random.Random(13)
    prose = lambda n: ["".join(rng.choices("abcdéfghij", k=rng.randint(1, 7))) for _ in range(n)]
    spaced = lambda words: "".join(word + rng.choice([" ", " ", "\n", " \t "]) for word in words)
    shared, edited = prose(300), prose(300)  # made up
    edited[:140] = shared[:140]
    rows = [(1, spaced(prose(20) + shared)), (2, spaced(shared + prose(80))), (3, " " + spaced(prose(5) + edited)),
            (4, spaced(shared)), (4, spaced(prose(70) + edited[130:])), (4, spaced(prose(100)))]
    frame = spark.createDataFrame(rows + rows[3:5], "doc_id long, text string")
    got = sorted((r.doc_id, r.first_doc_id, r.words) for r in passages.repeated_passages(frame).collect())
    assert got == [(1, 1, 300), (2, 1, 300), (3, 1, 140), (3, 3, 170), (4, 1, 300), (4, 3, 170)]
    left = [r.text.split() for r in passages.without_repeats(frame).orderBy("doc_id").collect()]
    assert sorted(map(len, left)) == [0, 0, 70, 70, 80, 100, 165, 320]


def test_tables_without_texts_have_no_repeated_passages(spark, empty):
    assert passages.repeated_passages(empty).count() == 0 and passages.without_repeats(empty).count() == 0


def test_main_text_leaves_page_furniture_out(spark):
    page = ('<html><head><title>t</title></head><body><nav>menu</nav><div class="ad">buy</div><article><h1>Head &amp; '
            "line</h1><p><b>One\n two<br><p>three</article><footer>end</footer>")
    divs = "<html><body><div class=top>Welcome to us</div><div id=x>{}</div><script>'<p>no'</script></body></html>"
    frame = spark.createDataFrame(
        [(1, "http://a.example/1", page), (2, None, None)] + [(i, "http://b.example/", divs.format(i)) for i in range(3, 7)],
        "page_id long, url string, html string",
    )
    got = {r.page_id: r.text for r in html.extract_main_text(frame).collect()}
    assert got == {1: "Head & line\nOne two\nthree", 2: ""} | {i: str(i) for i in range(3, 7)}


@pytest.mark.parametrize("page", [
    '<div class="with-sidebar"><article><h1>Head</h1><p>text</article><div class="sidebar">links</div></div>',
    '<div id="page" class="no-sidebar"><main><p>Head<p>text</main></div><div class="related"><p>more</div>',
    '<div class="no-sidebar"><p>Head<p>text<div class="sidebar">links</div></div>',
    '<div class="ad">buy</div><main class="has-sidebar"><p>Head<p>text</main>',
    '<article><header class="entry-header"><h1>Head</h1></header><p>text<div class="share">send</div></article>',
    '<article><p>Head<p>text</article><div class="comments"><article><p>reply</article></div>',
])
def test_layout_names_around_an_article_and_its_own_header_cut_nothing(page):
    assert html.main_text(f"<html><body>{page}</body></html>", []) == "Head\ntext"


@pytest.mark.parametrize("part, text", [
    ('Hello <span class="share">send</span> world text', "Hello world text"),
    ('Hello <span class="ad">buy <span>now</span></span>world<p>text', "Hello world\ntext"),
    ('Hello <a class="ad">never closed<p>text', "Hello\ntext"),
    ('The <a class="ref">cat</a> sat', "The cat sat"),
    ("Hello <img src=x> world", "Hello world"),
    ('<p>Head<section class="search-tips">Look twice</section>', "Head\nLook twice"),
])
def test_inline_elements_stay_in_their_line(part, text):
    assert html.main_text(f"<html><body><main>{part}</main></body></html>", []) == text


def test_the_template_decides_what_is_furniture_inside_articles(spark):
    page = ('<html><body><div class="ad">buy {0}</div><article><h1>Head {0}</h1><div class="zx">Send this to all your friends'
            '</div><p>The long text of page number {0} goes on for a while{1}</p><div class="promo">offer {0}</div></article></body></html>')
    own = '<div class="notice">Mind the gap</div>'  # only one article has this part
    rows = [(i, "http://a.example/", page.format(i, own if i == 2 else "")) for i in range(6)]
    copies = [(i, "http://b.example/", page.format(7, "")) for i in range(10, 14)]
    frame = spark.createDataFrame(rows + copies, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html.extract_main_text(frame).collect()}
    text = "Head {0}\nThe long text of page number {0} goes on for a while"
    assert {i: got[i] for i in range(6)} == {i: text.format(i) + "\nMind the gap" * (i == 2) for i in range(6)}
    assert all("Head 7\n" in got[i] and "a while" in got[i] for i in range(10, 14))
    assert html.extract_main_text(frame.limit(0)).count() == 0


def test_model_probabilities_add_up_and_counts_are_exact(docs, rows):
    model = language_model.LogBilinear(np.array([50.0, 100.0, 50.0]))
    model.learn([np.array([0, 1, 2, 1] * 50)])
    tables = model.tables()
    every = [tables.log_probabilities(np.array([0, 1, w]))[-1] for w in range(3)]
    assert sum(map(math.exp, every)) == pytest.approx(1, abs=1e-4)
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs, 20, 50, 1000).collect()}
    tokens = {i: [*(text or "").encode().lower().split(), b""] for i, (_, text, *_) in enumerate(rows)}
    counts = Counter(t for own in tokens.values() for t in own)
    mass = math.log10(counts.total() + len(counts) + 1)
    for i, (doc_id, *_) in enumerate(rows):
        base = sum(math.log10(counts[t] + 1) - mass for t in tokens[i])
        assert got[doc_id].base_score == pytest.approx(base) and got[doc_id].n_known == len(tokens[i])
        assert got[doc_id].score < 0
