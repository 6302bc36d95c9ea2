"""Every operator against a plain computation, on small rows that the tests build."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketloom.llm import (decontamination, html_text, mixing, near_duplicates, sharding, token_codec, token_counts,
                            token_files, toxicity, url_filter, vector_index, wordhash)
from tests.llm.conftest import sentence

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_word_pieces_are_the_greedy_longest(spark, odd_docs, no_docs):
    pieces = set(token_counts.pieces_of(open(TOKENIZER, encoding="utf-8").read()))
    longest = max(map(len, pieces))

    def greedy(word: bytes) -> int:
        codes, at, count = [*word], 0, 0
        codes[-1] += token_counts.LAST
        while at < len(codes):
            at = next(e for e in range(min(len(codes), at + longest), at, -1) if tuple(codes[at:e]) in pieces)
            count += 1
        return count

    import regex
    want = Counter((i, sum(greedy(w.encode()) for w in regex.findall(token_counts.WORD_PATTERN, t.lower())))
                   for i, t in texts_of(odd_docs))
    assert Counter(map(tuple, token_counts.count_tokens(odd_docs, TOKENIZER).collect())) == want
    assert token_counts.count_tokens(no_docs, TOKENIZER).count() == 0


def test_unknown_pieces_make_one_token():
    counter = token_counts.PieceCounter([(97,), (98 + token_counts.LAST,), (97, 97, 98 + token_counts.LAST)])
    assert [counter.count(w) for w in (b"ab", b"aab", b"aaab", b"b", b"xb", b"ba")] == [2, 1, 2, 1, 1, 1]


@pytest.mark.parametrize("count", [0, 1, 2047, 2048, 2049, 9000])
def test_coded_ids_come_back(count):
    rng = np.random.default_rng(count)
    for ids in (rng.integers(0, 50_000, count), rng.integers(0, 3, count), np.full(count, 49_999), np.arange(count) % 50):
        coded = token_codec.encode(ids, 50_000)
        assert (token_codec.decode(coded, count, 50_000) == ids).all()
    if count > 2048:
        flipped = bytes(b ^ 255 for b in coded[1][4:10])  # deliberately damaged
        broken = [coded[0], coded[1][:4] + flipped + coded[1][10:], *coded[2:]]
        with pytest.raises(ValueError):
            token_codec.decode(broken, count, 50_000)


def mirrored_words(length: int = 2048) -> list[str]:
    """Two different made-up words whose letters have equal sums modulo 2**64 for every base."""
    return ["".join("ab"[(k.bit_count() + flip) % 2] for k in range(length)) for flip in (0, 1)]


def test_long_words_have_hashes_of_their_own():
    data = np.frombuffer(" ".join(mirrored_words() + mirrored_words()).encode(), np.uint8)
    hashes = wordhash.find_words(data, np.array([0, len(data)])).hashes()
    assert len(set(hashes.tolist())) == 2 and hashes[0] == hashes[2]


def test_token_files_hold_the_tokenizers_ids(spark, odd_docs, no_docs, scratch):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    # Made-up texts: words that a weak hash takes for one, signs around words, and texts of added tokens.
    more = [*mirrored_words(), "Don't 'stop'... it's--rock'n'roll's \"end\".", "a<|endoftext|>b <|ENDOFTEXT|>, <|x|>", "x-\u2014.'s ?\u0301!"]
    odd_docs = odd_docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(50 + k, t) for k, t in enumerate(more)], "doc_id bigint, text string"))
    token_files.write_token_files(odd_docs, f"{scratch}/a", TOKENIZER)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/a").collect(), key=lambda r: r.start)
    assert [r.id for r in rows] == sorted((i for i, _ in texts_of(odd_docs)), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in rows] == list(np.cumsum([0] + [r.n_tokens for r in rows])[:-1])
    want = Counter()
    for i, text in texts_of(odd_docs):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], dtype="<u4")
        want[i, len(ids), zlib.crc32(ids.tobytes())] += 1
    assert Counter((r.id, r.n_tokens, r.ids_crc32) for r in rows) == want
    token_files.write_token_files(no_docs, f"{scratch}/b", TOKENIZER)
    assert token_files.read_token_files(spark, f"{scratch}/b").count() == 0


def test_hosts_paths_and_longest_rule(spark):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("a.net", "/en/", "allow")]
    urls = [("http://A.net/en/1?x=/", "a.net", "/en/1", "a.net/en/", "allow"), ("x://b.a.net/en/", "b.a.net", "/en/", "a.net/en/", "allow"),
            ("http://ba.net/en/", "ba.net", "/en/", "net/", "block"), ("http://net", "net", "", None, "allow"),
            ("no host", "", "", None, "allow"), (None, "", "", None, "allow"), ("http://h?a://b/c", "h", "", None, "allow")]
    table = spark.createDataFrame([(k, u[0], "z") for k, u in enumerate(urls)], "page_id int, url string, host string")
    model = url_filter.train_url_model(table.select("url", F.lit(0).alias("blocked")))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(table, rules, model).collect()}
    assert got == {k: u[1:] for k, u in enumerate(urls)}
    assert url_filter.judge_urls(table.limit(0), rules, model).count() == 0
    assert url_filter.train_url_model(table.limit(0).select("url", F.lit(0).alias("blocked"))).trees is None


def test_block_rates_cover_urls_that_the_trees_leave_out(spark, monkeypatch):
    rows = [(k, f"http://h{k % 40}.e{k % 4}/f{k % 7}/{k}", int(k % 4 == 1)) for k in range(400)]
    table = spark.createDataFrame(rows, "page_id int, url string, blocked int")
    model = url_filter.train_url_model(table, most=30)
    rates = {r.rate_key: (r.urls, round(r.rate, 6)) for r in model.rates["f_suffix"].collect()}
    assert rates == {f"e{k}": (100, round((100 * (k == 1) + 2.5) / 110, 6)) for k in range(4)}
    assert model.rates["f_first_folder"].agg(F.sum("urls")).first()[0] == 400
    want = url_filter.judge_urls(table, [], model).select("page_id", "blocked").collect()
    monkeypatch.setattr(url_filter, "BROADCAST_ROWS", 0)
    assert sorted(url_filter.judge_urls(table, [], model).select("page_id", "blocked").collect()) == sorted(want)


def test_trees_learn_the_look_of_urls(spark):
    rng = random.Random(3)

    def url(bad: bool) -> str:
        tail = "".join(rng.choice("0123456789") for _ in range(18)) if bad else sentence(rng, 1)
        return f"http://{sentence(rng, 1)}.example/{tail}{'?a=1&b=2&c=3' if bad and rng.random() < 0.7 else ''}"

    rows = [(k, url(k % 3 == 0), int(k % 3 == 0)) for k in range(900)]
    table = spark.createDataFrame(rows, "page_id int, url string, blocked int")
    model = url_filter.train_url_model(table.where("page_id < 600"))
    got = url_filter.judge_urls(table.where("page_id >= 600"), [], model).select("page_id", "verdict").join(table, "page_id")
    assert got.where((F.col("verdict") == "block") == (F.col("blocked") == 1)).count() >= 290


PAGE = ('<html><head><title>no</title><script>var a="</p>";</script></head><body><nav><a>Home</a></nav><div class="cookie-notice">ok?</div>'
        '{}<aside>more</aside><footer>&copy; us</footer></body></html>')


def test_article_text_without_furniture(spark):
    story = ('<article><header><h1>T &amp; <i>x</i></h1></header><p>a&#x24;b&nbsp; c<br>d<p title="1>0">e<div class="comments"><p>bad</p></div>'
             '<form>f</form></article>')
    plain = "<div><h1>T{}</h1><p>one {}<p>two {}</div><div>Same words</div>"
    rows = [(1, "http://h/1", PAGE.format(story)), (1, "http://h/1", PAGE.format(story)), (2, "http://h/2", PAGE.format("")), (3, None, None),
            (4, "u", "<p>open <b>x"), *((10 + k, f"http://g/{k}", PAGE.format(plain.format(k, k, k))) for k in range(3))]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id int, url string, html string, text string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in html_text.extract_main_text(pages).collect())
    want = [(1, "T & x a$b c d e"), (1, "T & x a$b c d e"), (2, ""), (3, ""), (4, "open x"), *((10 + k, f"T{k} one {k} two {k}") for k in range(3))]
    assert got == [(i, t, len(t)) for i, t in want]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("wrapper", ['form id="f"', 'div class="content has-sidebar"', 'div class="no-sidebar"', 'div class="widget"', "aside"])
def test_wrappers_named_like_furniture_keep_their_text(wrapper):
    page = f"<body><{wrapper}><nav>Home</nav>{{}}<div class='sidebar'>more</div></{wrapper.split()[0]}></body>"
    assert html_text.main_texts([page.format("<article><h1>T</h1><p>one two</article>")]) == ["T one two"]
    if wrapper != "aside":
        assert html_text.main_texts([page.format("<h1>T</h1><p>one two three</p>")]) == ["T one two three"]


@pytest.mark.parametrize("copies", [1, 2, 5])
def test_near_copies_of_a_page_keep_what_they_share(copies):
    pages = [f"<body><div><h1>The story</h1><p>One long paragraph.<p>Another paragraph.<p>Version {k}</div></body>" for k in range(copies)]
    want = [f"The story One long paragraph. Another paragraph. Version {k}" for k in range(copies)]
    assert html_text.main_texts(pages) == want


@pytest.mark.parametrize("inside,text", [
    ('<h2 id="related-work">Related work</h2><p>one', "Related work one"), ('<h2 id="the-comment-period">Period</h2><p>one', "Period one"),
    ('<div class="article-header"><h1>T</h1></div><p>one', "T one"), ('<section id="form-and-function"><p>one</section>', "one"),
    ('<p>one<img alt="27""> two<p title=don\'t>three</p>', "one two three"),
    ('<p>one<div class="share-buttons">Share</div><ul id=comments><li>Bad</ul><div class="x ad-slot-2">Buy</div>', "one"),
])
def test_names_inside_an_article(inside, text):
    assert html_text.main_texts([f"<body><nav>Home</nav><article>{inside}</article></body>"]) == [text]


def test_a_repeated_byline_stays_in_the_article():
    rng = random.Random(8)
    stories = [[sentence(rng, 20), sentence(rng, 30)] for _ in range(4)]
    pages = [f"<article><h1>T{k}</h1><p>By Ann Lee</p><p>{a}</p><h2>Background</h2><p>{b}</p><p><a>Read more</a></p><p>Follow us</p></article>"
             for k, (a, b) in enumerate(stories)]
    assert html_text.main_texts(pages) == [f"T{k} By Ann Lee {a} Background {b}" for k, (a, b) in enumerate(stories)]


def test_slots_choose_the_text_on_pages_with_articles():
    rng = random.Random(12)
    stories = [[sentence(rng, 9) for _ in range(k + 2)] for k in range(4)]
    lines = ["".join(f"<p>{x}</p>" for x in story) for story in stories]
    inside = [f"<h1>Title {k}</h1><article>{x}<p class='x'>Read us daily</p></article><ul><li><a>Other {k}</a></ul>" for k, x in enumerate(lines)]
    assert html_text.main_texts(inside) == [" ".join([f"Title {k}", *story]) for k, story in enumerate(stories)]
    cards = [f"<div>{x}</div><article><a>Card {k}</a></article>" for k, x in enumerate(lines)]
    for pages in (cards, cards[:1]):
        assert all(" ".join(story) in text for story, text in zip(stories, html_text.main_texts(pages)))


def test_nearest_vectors_reach_the_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(3000, 16)) + 2 * rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)]).astype(np.float32)
    vectors[100:400] = vectors[100]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0, None] * 8), (5080, [1.0]), (None, [1.0] * 16)]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(7, vectors[7].tolist())] + odd
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {}
    for r in vector_index.nearest_neighbours(table, lambda i: i % 20 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(got) == list(range(0, 3000, 20)) and all(sorted(g) == list(range(1, 21)) for g in got.values())
    scores, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    for q, found in got.items():
        order = [i for i in np.lexsort((np.arange(3000), -np.round(scores[q], 9))) if i != q][:20]
        hits += len({i for i, _ in found.values()} & set(order))
        assert all(abs(s - scores[q, i]) < 1e-9 for i, s in found.values())
        if 100 <= q < 400:
            equal = [i for i in range(100, 400) if i != q]
            inside = [i for _, (i, _) in sorted(found.items()) if 100 <= i < 400]
            assert inside == equal[:len(inside)]
    assert hits >= 0.9 * 20 * len(got)
    assert vector_index.nearest_neighbours(table.limit(0), lambda i: i % 20 == 0).count() == 0


def test_recall_holds_for_vectors_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "LIST_VECTORS", 50)  # 240 lists, most of which a query doesn't read
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(12_000, 16)) + 2 * rng.normal(size=(60, 16))[rng.integers(0, 60, 12_000)]
    vectors = (vectors * rng.uniform(0.2, 2.0, (12_000, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<float>")
    found = {}
    for r in vector_index.nearest_neighbours(table, lambda i: i % 20 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    wide = vectors.astype(np.float64)
    hits = 0
    for query in found:
        scores = wide @ wide[query]
        scores[query] = -np.inf
        hits += len(found[query] & set(np.argsort(-scores)[:20].tolist()))
    assert len(found) == 600 and hits >= 0.9 * 20 * len(found)


def test_small_tight_groups_get_all_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "LIST_VECTORS", 5)  # so that groups have centroids of their own
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(400, 16)), 5, axis=0) + 1e-4 * rng.normal(size=(2000, 16))
    vectors = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    got = Counter(r.query_id for r in vector_index.nearest_neighbours(table, lambda i: i % 20 == 0).collect())
    assert got == dict.fromkeys(range(0, 2000, 20), 20)
    few = vector_index.nearest_neighbours(table.where("vec_id < 9"), lambda i: i < 5)
    assert few.count() == 5 * 8


def test_targets_stop_at_three_times_the_size():
    assert mixing.targets({"a": 100, "b": 100, None: 100}) == {"a": 50, "b": 100, None: 150}
    assert mixing.targets({"a": 1000, "b": 10, "c": 10}) == {"a": 960, "b": 30, "c": 30}
    assert mixing.targets({}) == {}


def test_mix_comes_near_its_targets(spark, odd_docs, no_docs):
    rng = random.Random(1)
    rows = [(k, sentence(rng, rng.randint(5, 400)), rng.choice(["a", "a", "a", "b", "c", None])) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    got = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert sorted((r.doc_id, r.size) for r in got) == [(i, len(t.split())) for i, t, _ in rows]
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    for source in ("a", "b", "c", None):
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 3 * mixing.BLOCK_WORDS
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count()
    assert mixing.mix_sources(no_docs).count() == 0 and mixing.mixed_documents(no_docs).columns == no_docs.columns
    assert {r.doc_id for r in mixing.mixed_documents(odd_docs).collect()} >= {5, 6, 7}


def jaccard_classes(rows, width=5, least=0.8):
    """Components over all pairs of texts, by comparing every pair."""
    words = [re.findall(r"[0-9a-z\x80-\U0010ffff]+", t.lower()) for _, t in rows]
    sets = [{tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for w in words]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= least * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    return [find(i) for i in range(len(rows))]


def test_tiny_sources_give_their_target(spark):
    # Made-up sources: one large, two far smaller than a block of the schedule.
    rows = [(k, "word " * 100, "big") for k in range(100)] + [(1000, "one two three", "tiny"), (1001, "x " * 20, "wee")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = {r.source: (r.taken, r.target) for r in mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").groupBy(
        "source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()}
    assert taken["tiny"] == (9, 9.0) and taken["wee"] == (60, 60.0)
    assert {r.source for r in mixing.mixed_documents(docs).collect()} == {"big", "tiny", "wee"}


def test_stages_keep_columns_with_any_name(spark):
    names = "doc_id bigint, text string, source string, bad_id int, bad_digest int, hits int, kept_id int, kept_digest int, mix_id int, mix_pass int"
    docs = spark.createDataFrame([(k, t, "s", *range(7)) for k, t in enumerate(["a b c d e f", "a b c d e f", "g h i"])], names)
    benchmark = spark.createDataFrame([(None, "G H I")], "item_id int, text string")
    found = decontamination.find_contamination(docs, benchmark).where("size(hits) > 0").collect()
    assert [(r.doc_id, r["items"]) for r in found] == [(2, [""])]
    for kept, ids in ((decontamination.keep_uncontaminated(docs, benchmark), {0, 1}), (near_duplicates.keep_first(docs), {0, 2}),
                      (mixing.mixed_documents(docs), {0, 1, 2}), (decontamination.remove_spans(docs, benchmark), {0, 1, 2})):
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == ids


def test_near_duplicates_equal_all_pairs(spark, odd_docs, no_docs):
    rng, rows = random.Random(9), []
    for group in range(25):
        words = sentence(rng, rng.randint(30, 200)).split()
        for _ in range(rng.choice([1, 2, 12])):
            copy = words[:]
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = sentence(rng, 1)
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    want = jaccard_classes(rows)
    least = {c: min(i for i, w in enumerate(want) if w == c) for c in set(want)}
    assert got == {i: least[c] for i, c in enumerate(want)}
    assert sorted(r.doc_id for r in near_duplicates.keep_first(docs).collect()) == sorted(least.values())

    odd = Counter((r.doc_id, r.class_id) for r in near_duplicates.near_duplicate_classes(odd_docs).collect())
    assert odd[2, 1] == 2 and odd[3, 1] == 1 and odd[9, 8] == 1 and odd[5, 5] == odd[6, 6] == odd[12, 12] == 1
    kept = near_duplicates.keep_first(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 5, 6, 7, 8, None, 10, 11, 11, 12])
    repeated = spark.createDataFrame([(1, "a b c"), (1, "a b c")], "doc_id bigint, text string")
    assert near_duplicates.keep_first(repeated).count() == 1
    assert near_duplicates.near_duplicate_classes(no_docs).count() == near_duplicates.keep_first(no_docs).count() == 0


def test_large_clusters_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    rng = random.Random(4)
    words = sentence(rng, 80).split()
    rows = []
    for k in range(40):
        copy = words[:]
        copy[rng.randrange(80)] = f"x{k}"
        rows.append((k, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == {0}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    names = rng.integers(0, 2**63, 300, dtype=np.uint64)
    owner = np.concatenate([np.zeros(200, int), np.ones(200, int)])
    sets = np.concatenate([np.sort(names[:200]), np.sort(names[100:])])
    found = near_duplicates.signatures(owner, sets, np.ones(400), 2, 3000)
    assert abs((found[0] == found[1]).mean() - 1 / 3) < 0.04


def test_unequal_repeats_still_meet_in_a_band():
    rng, met = np.random.default_rng(3), 0
    for _ in range(100):
        names = np.sort(rng.integers(0, 2**63, 100, dtype=np.uint64))
        weights = np.concatenate([np.where(np.arange(100) < 20, 1 + np.log(500), 1), np.ones(100)])
        found = near_duplicates.signatures(np.repeat([0, 1], 100), np.tile(names, 2), weights, 2,
                                           near_duplicates.BANDS * near_duplicates.ROWS)
        bands = near_duplicates.band_hashes(found, near_duplicates.BANDS)
        met += (bands[0] == bands[1]).any()
    assert met >= 95


def hits_of(text: str, items: list[str]) -> set[int]:
    def fold(t):
        return decontamination_words.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))
    words, out = fold(text), set()
    for item in map(fold, filter(None, items)):
        n = min(10, len(item))
        for i in range(len(item) - n + 1 if item else 0):
            for at in range(len(words) - n + 1):
                if words[at:at + n] == item[i:i + n]:
                    out |= set(range(at, at + n))
    return out


decontamination_words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("most", [50_000, 0])
def test_contamination_equals_a_plain_scan(spark, odd_docs, no_docs, monkeypatch, most):
    monkeypatch.setattr(decontamination._with_candidates, "__defaults__", (most,))
    rng = random.Random(6)
    item = sentence(rng, 25)
    items = [item, "Two words", None, "", "!!", "two WORDS"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    rows = [(101, f"before {item.upper()} after"), (102, " ".join(item.split()[3:14])), (103, " ".join(item.split()[:9])),
            (104, "no\n two, words; two words"), (104, "no\n two, words; two words")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").unionByName(odd_docs.select("doc_id", "text"))
    got = Counter((r.doc_id, len(r.hits)) for r in decontamination.find_contamination(docs, benchmark).collect())
    assert got == Counter((i, len(hits_of(t, items))) for i, t in texts_of(docs))
    kept = decontamination.keep_uncontaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(i for i, t in texts_of(odd_docs) if not hits_of(t, items))
    cut = {r.doc_id: r.text for r in decontamination.remove_spans(docs, benchmark).where("doc_id in (101, 103, 104)").collect()}
    assert cut == {101: "before after", 103: rows[2][1], 104: "no\n "}
    assert decontamination.find_contamination(no_docs, benchmark).count() == 0
    assert decontamination.find_contamination(odd_docs, benchmark.limit(0)).where("size(hits) > 0").count() == 0


def test_a_new_shard_takes_rows_only_into_itself(spark, odd_docs, no_docs):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    got = sharding.assign_shards(docs, sharding.even_tree(8), grown=sharding.even_tree(9)).collect()
    assert all(r.grown_shard in (r.shard, 8) and r.size == 3 and r.text_crc32 == zlib.crc32("é".encode()) for r in got)
    assert all(2200 < n < 2800 for n in Counter(r.shard for r in got).values())
    for shard in range(8):
        mine = [r.slot for r in got if r.shard == shard]
        assert sorted(mine) == list(range(len(mine)))
    odd = sharding.assign_shards(odd_docs, sharding.even_tree(3)).collect()
    assert len(odd) == odd_docs.count() and len({(r.shard, r.slot) for r in odd}) == len(odd)
    assert sharding.assign_shards(no_docs, sharding.even_tree(8)).count() == 0


@pytest.mark.parametrize("shards", [9, 10, 12])
def test_growth_inside_a_region_fills_the_new_shard_only(spark, shards):
    before, after = (sharding.shard_of(F.col("id"), sharding.even_tree(n)) for n in (shards, shards + 1))
    moved = spark.range(20_000).select(before.alias("a"), after.alias("b")).where("a <> b").collect()
    assert {r.b for r in moved} == {shards} and 0.8 < len(moved) * (shards + 1) / 20_000 < 1.2


def test_weights_move_rows_only_from_or_to_their_subtree(spark):
    def tree(weight):
        racks = [sharding.Node(f"r{k}", w, (sharding.Node(f"s{k}a", shard=2 * k), sharding.Node(f"s{k}b", shard=2 * k + 1)))
                 for k, w in enumerate([1.0, 1.0, weight])]
        return sharding.Node("root", children=tuple(racks))
    keys = spark.range(9000)
    moved = keys.select(sharding.shard_of(F.col("id"), tree(1.0)).alias("a"), sharding.shard_of(F.col("id"), tree(3.0)).alias("b"))
    assert moved.where("a <> b and b < 4").count() == 0
    assert 5000 < moved.where("b >= 4").count() < 5800


def test_toxicity_is_learned_from_document_labels(spark, odd_docs, no_docs):
    """The bad words are made up for the test."""
    rng = random.Random(8)
    bad = ["zzorg", "zzorgish", "qwelp"]

    def text(toxic: bool) -> str:
        sentences = [sentence(rng, 9) for _ in range(rng.randint(1, 12))]
        if toxic:
            sentences[rng.randrange(len(sentences))] += f" {rng.choice(bad)} {sentence(rng, 2)}"
        return ". ".join(sentences)

    rows = [(k, text(k % 7 == 0), int(k % 7 == 0)) for k in range(1400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 1000").select("doc_id", "toxic"))
    new = docs.where("doc_id >= 1000")
    got = toxicity.score_documents(new, model).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 7 == 0) for r in got)
    assert all(len(r.sentences) == 1 and any(b in r.sentences[0].sentence for b in bad) for r in got if r.score >= 0.3)
    assert toxicity.keep_clean(new, model).where("toxic = 1").count() == 0
    assert toxicity.keep_clean(odd_docs, model).collect() == odd_docs.collect()
    assert toxicity.score_documents(no_docs, model).count() == 0
    assert not toxicity.train(no_docs, docs.select("doc_id", "toxic")).weights.any()


def test_long_clean_texts_stay_clean(spark):
    """The bad word is made up for the test."""
    weights = np.zeros(1 << toxicity.BUCKET_BITS, dtype=np.float32)
    _, data, offsets = next(wordhash.text_slices(pa.array(["zzorg"])))
    weights[toxicity._features(wordhash.find_words(data, offsets))[0, 0]] = 14
    long = "1.5\n" * 50_000
    docs = spark.createDataFrame([(1, long), (2, f"{long} zzorg. {long}")], "doc_id int, text string")
    model = toxicity.ToxicityModel(weights, toxicity.START)
    assert [r.doc_id for r in toxicity.keep_clean(docs, model).collect()] == [1]
    scores = {r.doc_id: (r.score, len(r.sentences)) for r in toxicity.score_documents(docs, model).collect()}
    assert scores[1] == (0, 0) and scores[2][0] > 0.9 and scores[2][1] == 1


def test_word_hashes_know_borders_and_case():
    texts = pa.array(["One two", None, "", "ONE", "two one", "é"])
    first, data, offsets = next(wordhash.text_slices(texts))
    words = wordhash.find_words(data, offsets)
    hashes = words.hashes()
    assert first == 0 and words.counts.tolist() == [2, 0, 0, 1, 2, 1]
    assert hashes[0] == hashes[2] == hashes[4] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 3
