"""Text operators against brute force on small collections made up for these tests."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

import corpus_pipeline
from retail_star.llm import near_duplicates as near_copies, queries, repeated_spans
from retail_star.llm.benchmark_overlap import benchmark_overlap
from retail_star.llm.fingerprints import fingerprint, likeness, with_next
from retail_star.llm.language import fit_language_model, identify_language
from retail_star.llm.mixing import mix_sources
from retail_star.llm.near_duplicates import near_duplicates
from retail_star.llm.quality import fit_quality_model, score_quality, text_statistics
from retail_star.llm.repeated_spans import remove_repeats
from retail_star.llm.text_blocks import prefix_hashes, span_hashes
from retail_star.llm.token_counts import Vocabulary, Counter as TokenCounter, token_count
from retail_star.llm.url_lists import listed_captures
from retail_star.llm.warc import read_archives, write_archives
from retail_star.session import materialize, new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, spans int"


def collection(spark, texts, ids=None):
    """Documents with extra columns whose names operators use internally."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        [(i, t, "en" if t and "e" in t else None, f"s{k % 3}" if k % 4 else None, len(t or ""), "x", 1)
         for k, (i, t) in enumerate(zip(ids, texts))], SCHEMA)


def prose(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 400)
    shared = prose(2, 60)
    return [base, base, base.replace("w7é", "zz", 1), prose(3, 300) + " " + shared, shared + prose(4, 100),
            None, "", "  \n ", "=" * 700, "ab" * 300 + "=" * 150, "!?", "short text here", "short text here",
            prose(5, 20_000, 5000), "漢字 テスト 🙂"]


def removed_by_hand(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            passage = data[at:at + 100]
            if passage in seen:
                gone[at:at + 100] = [True] * 100
            seen.add(passage)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(data, gone) if not g), sum(gone), spans))
    return out


def test_repeated_passages_match_brute_force(spark, texts):
    found = remove_repeats(collection(spark, texts)).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.n_removed, r.n_spans) for r in found] == removed_by_hand(texts)


def test_surroundings_with_half_equal_hashes_are_not_copies(spark):
    # Random letters around one string that every passage takes as its anchor.
    rng, size, n = np.random.default_rng(5), 168, 200_000
    letters = lambda *shape: rng.integers(97, 123, shape, np.uint8)
    hashed = lambda rows: span_hashes(prefix_hashes(rows.ravel()), *(
        np.arange(len(rows)) * rows.shape[1] + end for end in (0, rows.shape[1])))
    anchors = letters(n, 32)
    rows = letters(n, size)
    rows[:, 68:100] = anchors[np.argmin(hashed(anchors))]
    high = hashed(rows) >> np.uint64(32)
    order = np.argsort(high)
    same = np.flatnonzero(np.diff(high[order]) == 0)
    pairs = np.stack([order[same], order[same + 1]], 1).ravel()
    assert len(pairs)
    found = remove_repeats(collection(spark, [rows[i].tobytes().decode() for i in pairs])).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.n_removed, r.n_spans) for r in found] == removed_by_hand([r.text for r in found])


def test_surroundings_of_a_crowded_anchor_are_compared_in_parts(spark, monkeypatch):
    shared = prose(2, 60)
    crowd = [prose(100 + i % 50, 12) + shared + prose(200 + i % 40, 12) for i in range(200)]
    most = []
    monkeypatch.setattr(repeated_spans, "CROWD", 20)
    monkeypatch.setattr(repeated_spans, "CHUNK_BYTES", 2000)
    compare = repeated_spans.compare_crowds
    monkeypatch.setattr(repeated_spans, "compare_crowds", lambda around: most.append(around.count()) or compare(around))
    found = remove_repeats(collection(spark, crowd)).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.n_removed, r.n_spans) for r in found] == removed_by_hand(crowd)
    assert most and most[0] > 20


def test_documents_that_share_an_id_are_kept_whole(spark, texts):
    docs = collection(spark, [texts[0]] * 4, [1, 1, None, 2])
    assert [r.n_removed for r in remove_repeats(docs).collect()] == [0] * 4


def test_cuts_leave_whole_characters(spark):
    # Made up: à, é and ê share their first byte, so each copy ends inside a character.
    shared = prose(41, 30)
    texts = ["x" + shared + "à", "bad \ufffd sign " + shared + "é tail", "è" + shared + "ê end", "ø" + shared]
    docs = collection(spark, texts).withColumns({"_id": F.lit(1), "_spans": F.lit(2), "_cut": F.lit(3)})
    found = {r.doc_id: r for r in remove_repeats(docs, whole_characters=True).collect()}
    assert all(r._id == 1 and r._spans == 2 and r._cut == 3 for r in found.values())
    assert [bytes(found[i].kept).decode() for i in range(4)] == [texts[0], "bad \ufffd sign  tail", "è end", "ø"]
    cut = corpus_pipeline.cut_repeated_passages(spark, collection(spark, texts), "")
    assert {r.doc_id: r.text for r in cut.collect()}[1] == "bad \ufffd sign  tail"


def test_pipeline_keeps_one_of_repeated_rows(spark, data_root):
    copies, unnamed, shared = prose(21, 80), prose(22, 80), prose(23, 40)
    docs = materialize(collection(spark, [copies, copies, unnamed, unnamed, prose(24, 80) + shared, prose(25, 80) + shared],
                                  [3, 3, None, None, 5, 5]))
    kept = materialize(corpus_pipeline.drop_near_duplicates(spark, docs, ""))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 5, 5]
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()
    assert len(cut) == 4 and sum(shared in r.text for r in cut) == 1
    mixed = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    assert mixed.count() == mixed.distinct().count() > 0


def test_pipeline_runs_each_function_once_for_a_text(spark, texts, capsys):
    docs = collection(spark, texts)
    for stage in (corpus_pipeline.identify_languages, corpus_pipeline.cut_repeated_passages):
        stage(spark, docs, "").explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_near_duplicates_form_groups(spark, texts):
    found = {r.id: r.group for r in near_duplicates(collection(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [0, 0, 0, 3, 4, 5, 5, 5, 8, 9, 10, 11, 11, 13, 14]


def test_near_copies_in_a_family_of_templates_are_linked(spark):
    # Every text shares a template; two at a time also share most of their own words.
    template, docs = prose(41, 200, 5000), []
    for pair in range(300):
        own = prose(1000 + pair, 20, 5000).split()
        docs += [" ".join([template, *own]), " ".join([template, *own[:12], *prose(5000 + pair, 8, 5000).split()])]
    found = {r.id: r.group for r in near_duplicates(collection(spark, docs)).collect()}
    assert [found[i] for i in range(600)] == [i - i % 2 for i in range(600)]


def test_most_links_between_all_pairs_are_found(spark):
    # Families of texts that each replace a part of a template, compared pair by pair.
    rng, docs = random.Random(8), []
    for family in range(12):
        template = prose(100 + family, 250, 5000).split()
        for member in range(40):
            at, size = rng.randrange(250), rng.randrange(3, 30)
            docs.append(" ".join(template[:at] + prose(10_000 + len(docs), size, 5000).split() + template[at + size:]))
    runs = [Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4)) for words in map(str.split, docs)]
    links = {(i, j) for i in range(len(docs)) for j in range(i - i % 40, i)
             if (shared := sum((runs[i] & runs[j]).values())) and shared >= 0.8 * (sum((runs[i] | runs[j]).values()))}
    found = {r.id: r.group for r in near_duplicates(collection(spark, docs)).collect()}
    kept = sum(found[i] == found[j] for i, j in links)
    assert len(links) > 500 and kept >= 0.98 * len(links)


def test_copies_that_are_near_only_to_their_original_join_its_large_group(spark):
    # Every copy rewords another part of the original, so that two copies are less alike than the limit.
    original = prose(7, 300, 5000).split()
    docs = [" ".join(original)]
    for copy in range(400):
        at = (copy * 37) % 288
        docs.append(" ".join(original[:at] + prose(20_000 + copy, 12, 5000).split() + original[at + 12:]))
    found = near_duplicates(collection(spark, docs)).collect()
    assert {r.group for r in found} == {0}


def test_texts_too_different_to_be_near_are_not_compared_whole(spark, monkeypatch):
    # Each text rewords an eighth of one original, so any two have about two thirds of their runs in common.
    original = prose(8, 240, 5000).split()
    docs = []
    for copy in range(200):
        at = (copy * 41) % 210
        docs.append(" ".join(original[:at] + prose(30_000 + copy, 30, 5000).split() + original[at + 30:]))
    compared, verified = [], near_copies.verified
    monkeypatch.setattr(near_copies, "verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    monkeypatch.setattr(near_copies, "LEVELS", (1, 2))
    groups = {r.group for r in near_duplicates(collection(spark, docs)).collect()}
    assert len(groups) > 20 and len(compared) == 3 and compared[-1] < 3000


def test_texts_that_share_many_crowds_are_paired_once(spark, monkeypatch):
    # All texts have the same draws but for one each, so any two meet in most of the crowds.
    n, samples = 80, near_copies.SAMPLES
    texts = spark.createDataFrame(
        [(i, i, f"{prose(9, 60)} own{i}", [-1 - i if k == i % samples else k for k in range(samples)], [i], 60.0) for i in range(n)],
        "text_key long, component long, text string, sample array<int>, rare array<long>, weight float")
    returned, compare = [], GroupedData.applyInArrow

    def counted(*args):
        returned.append(compare(*args).count())
        return compare(*args)

    monkeypatch.setattr(GroupedData, "applyInArrow", counted)
    _, members = near_copies.split_pairs(texts)
    whole_texts = lambda wanted: texts.select("text_key", "text").join(wanted, "text_key", "left_semi")
    found = near_copies.crowd_pairs(members, texts, whole_texts, np.ones(near_copies.COUNTERS, np.float32), 0.8, samples // 2)
    assert {tuple(r) for r in found.collect()} == {(a, b) for a in range(n) for b in range(a)}
    assert returned == [n * (n - 1) // 2]


def test_benchmark_passages_match_brute_force(spark, texts):
    items = [(1, " ".join(texts[0].split()[50:75])), (2, "Short TEXT"), (3, None), (None, "text here"), (4, "absent words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
    for at_once in (50_000, 1):
        found = {r.id: r for r in benchmark_overlap(collection(spark, texts), benchmark, items_at_once=at_once).collect()}
        for i, text in enumerate(texts):
            words, hits, names = split(text), set(), set()
            for name, item in items:
                asked = split(item)
                size = min(10, len(asked))
                for start in range(len(asked) - size + 1 if asked else 0):
                    for at in range(len(words) - size + 1):
                        if words[at:at + size] == asked[start:start + size]:
                            hits |= set(range(at, at + size))
                            names |= {str(name)} - {"None"}
            assert (found[i].n_words, found[i].hits, found[i]["items"]) == (len(words), sorted(hits), sorted(names))


def test_reworded_passage_is_near_wherever_its_missing_word_occurs(spark):
    item = "alpha beta gamma delta often epsilon zeta eta theta iota"
    docs = collection(spark, [item.replace("often", "seldom"), "often " * 50]).repartitionByRange(2, "doc_id")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.id: (r.hits, r.near) for r in benchmark_overlap(docs, benchmark).collect()}
    assert found == {0: ([], ["1"]), 1: ([], [])}


def test_mix_reaches_targets_and_repeats(spark):
    docs = spark.createDataFrame([(i, "a b\tc " * (i % 5), f"s{i % 4}" if i % 9 else None) for i in range(3000)],
                                 "doc_id long, text string, source string")
    rows = mix_sources(docs).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, mix_sources(docs).collect()))
    targets = {(r.source_size, r.target) for r in rows}
    assert sum(t for _, t in targets) == pytest.approx(sum(r.size for r in rows))
    assert all(t <= 3 * size + 1e-6 for size, t in targets) and max(r.copies for r in rows) <= 3
    source = {r.doc_id: r.source for r in docs.collect()}
    for name in set(source.values()):
        own = [r for r in rows if source[r.id] == name]
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, rel=0.02)


def test_fingerprints_estimate_shared_text(spark, texts):
    docs = collection(spark, texts).select("doc_id", fingerprint(F.col("text")).alias("print"))
    near = {r.doc_id: r.near for r in with_next(docs, ["print"]).select(
        "doc_id", likeness(F.col("print"), F.col("next_print")).alias("near")).collect()}
    assert near[1] == near[6] == near[12] == 1 and near[2] > 0.85 and near[4] < 0.4 and near[0] < 0.1


def test_next_row_wraps_and_orders_ties(spark):
    docs = spark.createDataFrame([(3, "c"), (1, "a"), (3, "b"), (None, "z"), (7, "g")], "doc_id long, text string")
    found = {r.text: r.next_text for r in with_next(docs, ["text"]).collect()}
    assert found == {"g": "b", "b": "c", "c": "a", "a": "z", "z": "g"}


def test_language_by_family(spark):
    words = {"en": "the house was there with them", "de": "das haus war nicht bei ihnen",
             "fr": "la maison était chez eux avec", "es": "la casa estaba con ellos muy"}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate(list(words) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id < 80"))
    odd = spark.createDataFrame([(200, None, None), (201, "", None), (202, "12 !", None)], docs.schema)
    found = {r.doc_id: r for r in identify_language(docs.union(odd), model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert all(found[i].lang_pred == "und" and found[i].lang_score == 0 for i in (200, 201, 202))
    untrained = fit_language_model(docs.where("false"))
    assert {r.lang_pred for r in identify_language(docs, untrained).collect()} == {"und"}


def test_quality_from_examples(spark, texts):
    good = [(i, prose(i, 40 + i), 1) for i in range(60)]
    bad = [(i, (prose(i, 30 + i) + "!").upper().replace(" ", " ### "), 0) for i in range(60, 120)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, label int")
    stats = text_statistics(docs).join(docs.select("doc_id", "label"), F.col("id") == F.col("doc_id"))
    model = fit_quality_model(stats.where("id % 2 = 0"))
    scores = {r.id: r.score for r in score_quality(stats, model).collect()}
    assert all((scores[i] > 0.7) == (label == 1) for i, _, label in good + bad)
    odd = score_quality(text_statistics(collection(spark, texts)), model).collect()
    assert len(odd) == len(texts) and all(0 <= r.score <= 1 for r in odd)


def test_token_counts_follow_the_tokenizer(spark, texts):
    from tokenizers import Tokenizer, models
    pieces = {c: -3.0 for c in "▁abehorstwx0123456789"} | {"▁w": -3.5, "ab": -6.0, "abab": -12.0, "here": -4.0, "▁t": -6.0}
    for fallback in (False, True):
        known = [("<unk>", 0.0), *((f"<0x{i:02X}>", -50.0) for i in range(256))] if fallback else [("<unk>", 0.0)]
        tokenizer = Tokenizer(models.Unigram(known + list(pieces.items()), 0, fallback))
        vocabulary = Vocabulary(pieces, fallback)
        for text in [*texts[5:13], prose(9, 50), " a  b ", "ababab 漢字漢 x"]:
            expected = len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids) if text else 0
            if not fallback:
                assert TokenCounter(vocabulary).count(text) == expected
        counted = collection(spark, texts).select(token_count(F.col("text"), vocabulary).alias("n")).collect()
        assert len(counted) == len(texts) and counted[5].n == counted[6].n == 0


def test_archives_return_what_was_written(spark, texts):
    pages = spark.createDataFrame(
        [(f"p{i}", f"http://h/{i}\r\nX: y", "d", None, (t or "").encode() * (3 if i == 13 else 1)) for i, t in enumerate(texts)]
        + [("later", None, "d", "p0", b""), ("tricky", "u", "d", None, b"WARC/1.1\r\n\r\n0\r\n\r\n")],
        "record_id string, uri string, digest string, refers_to string, payload binary")
    path = new_work_dir(spark, "archives")
    write_archives(pages, path, segment_bytes=5000)
    found = {r.record_id: r for r in read_archives(spark, path).collect()}
    assert len(found) == pages.count() and all(r.complete for r in found.values())
    assert {k: bytes(r.payload) for k, r in found.items()} == {r.record_id: bytes(r.payload) for r in pages.collect()}
    assert found["later"].record_type == "revisit" and found["later"].refers_to == "p0"


def test_long_pages_and_urls_take_time_in_proportion(spark):
    page = spark.range(1).select(
        F.lit("long").alias("record_id"), F.lit("u").alias("uri"), F.lit("d").alias("digest"),
        F.lit(None).cast("string").alias("refers_to"), F.expr("cast(repeat('0123456789abcdef', 4 << 20) as binary)").alias("payload"))
    path = new_work_dir(spark, "archives")
    began = time.monotonic()
    write_archives(page, path)
    found = read_archives(spark, path).select("complete", F.sha2("payload", 256).alias("digest")).first()
    assert found.complete and found.digest == page.select(F.sha2("payload", 256)).first()[0]
    dated = spark.read.text(path).where("value rlike '^WARC-Date: [0-9-]{10}T[0-9:]{8}Z'").count()
    assert dated == spark.read.text(path).where("value like 'WARC-Record-ID:%'").count() > 2000

    changes = spark.createDataFrame([("deep.org/f/f", "a", True)], "entry string, list string, listed boolean")
    now = F.to_timestamp(F.lit("2024-01-02"))
    url = spark.range(1).select(F.concat(F.lit("http://a.b.c.deep.org"), F.repeat(F.lit("/f"), F.lit(8000))).alias("url"), now.alias("fetched_at"))
    assert listed_captures(url, changes.withColumn("changed_at", F.date_sub(now, 1).cast("timestamp"))).first().entry == "deep.org/f/f"
    assert time.monotonic() - began < 40


def test_repeated_pages_and_pages_without_id_are_archived(spark):
    long_, other = prose(31, 9000), prose(32, 50)
    rows = [(1, "u", long_), (1, "u", long_), (None, "v", other), (2, "w", long_), (2, "w", long_), (3, "x", other)]
    folder = new_work_dir(spark, "pages")
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    found = [(r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in queries.page_archives(spark, folder).collect()]
    size = lambda text: len(text.encode())
    assert sorted(found, key=str) == [
        (0, size(other), "response", None), *[(1, size(long_), "response", None)] * 2,
        *[(2, size(long_), "revisit", 1)] * 2, (3, size(other), "response", None)]


def test_list_entries_count_only_while_valid(spark):
    changes = spark.createDataFrame([
        ("bad.org", "a", "2024-01-10", True), ("bad.org", "a", "2024-02-10", False), ("bad.org", "a", "2024-03-10", True),
        ("x.bad.org", "b", "2024-01-20", True), ("ok.org/ads", "a", "2024-01-01", True), (None, "a", "2024-01-01", True)],
        "entry string, list string, changed_at string, listed boolean").withColumn("changed_at", F.to_timestamp("changed_at"))
    captures = [("http://bad.org/", "2024-01-09", None), ("http://bad.org/", "2024-01-10", "bad.org"),
                ("http://X.bad.org/q", "2024-01-25", "x.bad.org"), ("http://y.bad.org", "2024-02-10", None),
                ("http://y.bad.org", "2024-04-01", "bad.org"), ("http://ok.org/ads/1", "2024-01-02", "ok.org/ads"),
                ("http://ok.org/", "2024-01-02", None), ("not a url", "2024-01-02", None), (None, "2024-01-02", None),
                ("http://bad.org/", None, None)]
    rows = spark.createDataFrame(captures, "url string, at string, expected string").withColumn(
        "fetched_at", F.to_timestamp("at"))
    found = listed_captures(rows, changes).collect()
    assert len(found) == len(captures) and all(r.entry == r.expected for r in found)


def test_list_entries_name_paths_and_urls(spark):
    entries = ["a.org/x/y", "http://B.org/Deep/page?q=1", "c.org/ads/", "d.org:8080/z"]
    changes = spark.createDataFrame([(e, "a", True) for e in entries], "entry string, list string, listed boolean")
    captures = [("http://a.org/x/y/z.html", "a.org/x/y"), ("http://a.org/x/yz", None), ("http://a.org/x", None),
                ("https://b.org/Deep/page?q=1", "b.org/Deep/page?q=1"), ("https://b.org/Deep/page?q=2", None),
                ("http://www.c.org/ads/1", "c.org/ads"), ("http://d.org:8080/z/1", "d.org:8080/z"), ("http://d.org/z", None)]
    rows = spark.createDataFrame(captures, "url string, expected string")
    found = listed_captures(rows.withColumn("fetched_at", F.to_timestamp(F.lit("2024-02-01"))),
                            changes.withColumn("changed_at", F.to_timestamp(F.lit("2024-01-01")))).collect()
    assert len(found) == len(captures) and [r.url for r in found if r.entry != r.expected] == []


@pytest.mark.parametrize("name", ["source_mix", "language", "text_quality", "benchmark_overlap", "token_counts",
                                  "text_fingerprints", "near_duplicates", "repeated_passages", "page_archives"])
def test_queries_return_every_row_of_odd_tables(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    table = "pages" if name == "page_archives" else "documents"
    assert getattr(queries, name)(spark, folder).count() == spark.read.parquet(f"{folder}/{table}.parquet").count()


def test_empty_collection(spark):
    docs = collection(spark, [])
    assert remove_repeats(docs).count() == near_duplicates(docs).count() == mix_sources(docs).count() == 0
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap(docs, benchmark).count() == with_next(docs, ["text"]).count() == 0
