"""Small tables, odd rows included, against brute-force versions and exact round trips."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from webloom.llm import near_vectors, repeats, templates
from webloom.llm.archives import arc_to_warc, parse_arc, read_warc, write_warc
from webloom.llm.language import identify_languages
from webloom.llm.near_vectors import near_duplicate_vectors
from webloom.llm.packing import Limits, pack_examples
from webloom.llm.quality import score_quality
from webloom.llm.repeats import drop_repeats
from webloom.llm.run_index import RunIndex
from webloom.llm.sharding import place_documents
from webloom.llm.shingle_join import join_similar_texts
from webloom.llm.templates import find_contaminated
from webloom.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, lang string, key string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so") for b in ("da", "fe", "gi", "po", "tu", "xy")]


def prose(seed, count):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120)
    texts = [base, base, base.replace(base.split()[60], "zzz", 1), None, "", "  \n", "one two", "One\ttwo", "é" * 150,
             "a" * 400, prose(2, 30) + " " + " ".join(base.split()[:40]), prose(3, 3000), "§ 12 !"]
    rows = [(i, text, "xx" if i % 2 else None, "other") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_every_operator_takes_an_empty_table(spark, docs):
    none = docs.limit(0)
    for result in (place_documents(none, 3), pack_examples(none), join_similar_texts(none), drop_repeats(none),
                   identify_languages(none), score_quality(none), find_contaminated(none, none, item_key="doc_id"),
                   judge_urls(none, key="doc_id", url="text"),
                   near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.count() == 0


def test_shards_are_gapless_and_growth_moves_rows_only_into_the_new_one(docs):
    rows = place_documents(docs.union(docs.limit(3)), 5).collect()
    assert len(rows) == 16
    for shard in {row.shard for row in rows}:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(row.grown_shard in (row.shard, 5) for row in rows)
    text = {row.doc_id: (row.text or "").encode() for row in docs.collect()}
    assert all((row.size, row.text_crc32) == (len(text[row.doc_id]) + 16, zlib.crc32(text[row.doc_id])) for row in rows)


def test_longest_rule_decides_and_trees_judge_the_rest(spark):
    urls = ["http://a.example.org/es/1", "https://EXAMPLE.org/en/12?x", "http://b.org/x", "http://org", None, "no url",
            "http://x.com/de/", "http://notorg/x"] + [f"http://h{i}.net/p{i}" for i in range(5)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {row.page_id: row for row in judge_urls(pages).collect()}
    assert [rows[i].rule for i in range(8)] == ["example.org/es/", "example.org/en/1", "org/", None, None, None,
                                                "com/de/", None]
    assert [rows[i].verdict for i in (0, 1, 2, 6)] == ["block", "block", "allow", "block"]
    assert (rows[1].host, rows[1].path, rows[4].host, rows[5].path) == ("example.org", "/en/12", "", "")
    assert {row.verdict for row in rows.values()} <= {"allow", "block"}


def test_changed_values_are_found_if_each_changes_alike(spark):
    item = "If Anna has 12 apples and eats 12 apples then how many apples has Anna left after 3 days"
    texts = [f"Well. {item} ok", item.replace("12", "40").replace("Anna", "Omar"), item.replace("12", "40", 1),
             prose(5, 40), None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "two words")], "item_id long, text string")
    rows = {(row.doc_id, row.item_id): row.changed_values for row in find_contaminated(frame, benchmark).collect()}
    assert rows.keys() == {(0, 7), (1, 7)}
    assert rows[0, 7] == 0 and rows[1, 7] > 0


def test_different_values_must_stay_different(spark):
    item = "Anna has 12 apples and Boris has 30 apples so how many more apples has Boris got than Anna"
    texts = [item.replace("Anna", "Carl").replace("Boris", "Carl").replace("12", "7").replace("30", "7"),
             item.replace("Anna", "Dora").replace("Boris", "Carl").replace("12", "7").replace("30", "9")]
    found = find_contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                              spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [row.doc_id for row in found.collect()] == [1]


def test_a_large_benchmark_gives_the_same_pairs_without_shuffling_texts_with_windows(spark, monkeypatch):
    items = [prose(n, 20) + f" {n} apples for Anna" for n in range(20)]
    texts = [prose(90, 30) + " " + item.replace("Anna", "Omar") + " " + prose(91, 9) for item in items[:9]] + [items[0], None]
    # An id with two texts, a repeated row, and a row without an id.
    rows = [*enumerate(texts), (3, items[15]), (3, items[15]), (None, items[2])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    pairs = lambda: Counter(map(tuple, find_contaminated(frame, benchmark).collect()))
    small = pairs()
    monkeypatch.setattr(templates, "BROADCAST_WINDOWS", 0)
    assert pairs() == small and len(small) == 12


def test_words_that_begin_sentences_may_be_names(spark):
    eggs = ("Janet has 16 eggs. Janet eats 3 eggs each morning. Janet sells the others for 2 dollars. "
            "How many dollars does Janet make?")
    items = [eggs, "What is the capital of France?", "Who wrote Hamlet?", "Hello"]
    texts = [eggs.replace("Janet", "Maria"), "Then they asked What is the capital of France? Nobody knew.",
             "so they asked what is the capital of France? Nobody knew.", "Today Marlowe wrote Edward? No. Nobody did."]
    found = find_contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                              spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    rows = {(row.doc_id, row.item_id): (row.matched_windows, row.item_windows) for row in found.collect()}
    assert rows.keys() == {(0, 0), (1, 1), (2, 1)}
    assert rows[0, 0][0] == rows[0, 0][1]


def test_similar_texts_match_brute_force(docs):
    check_similar_texts(docs)


def test_similar_texts_of_many_lengths_match_brute_force(spark):
    draw, texts = random.Random(8), []
    for seed in range(12):
        words = prose(seed + 50, draw.choice([6, 30, 200, 900])).split()
        for _ in range(5):
            changed = words[draw.randrange(3):len(words) - draw.randrange(1 + len(words) // 4)]
            changed[draw.randrange(len(changed))] = "new"
            texts.append(" ".join(changed))
    # Texts with over 255 shingles in some of the fragments that are counted.
    long = prose(99, 70_000).split()
    texts += [" ".join(long), " ".join(long[5_000:]), " ".join(long[:30_000])]
    check_similar_texts(spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], DOCS))


def test_repeated_rows_do_not_make_texts_similar(spark):
    # Three quarters of the words agree, so the sets are 60 % alike.
    one, other = prose(20, 4000), prose(21, 1000)
    texts = [one, " ".join(one.split()[:3000]) + " " + other, prose(22, 50)]
    docs = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], DOCS)
    check_similar_texts(docs.union(docs).union(docs))


def check_similar_texts(docs):
    sets, rows = {}, docs.collect()
    for row in rows:
        words = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in join_similar_texts(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeats_match_brute_force(docs):
    check_repeats(docs)


def test_repeats_of_rows_given_twice_or_without_an_id_match_brute_force(spark):
    shared = prose(30, 40)
    rows = [(None, prose(31, 30) + " " + prose(32, 40)), (None, prose(33, 60)), (None, prose(34, 200)),
            (1, prose(35, 50) + shared + prose(36, 50)), (2, prose(37, 50) + shared + prose(38, 50)),
            (3, prose(39, 9) + " " + prose(32, 40) + prose(33, 60)), (4, prose(40, 60)), (4, prose(41, 60) * 2)]
    docs = spark.createDataFrame(rows + rows[3:4] * 2 + rows[1:2], "doc_id long, text string")
    check_repeats(docs)


def test_a_footer_of_many_texts_does_not_fill_one_index(spark, monkeypatch):
    class SmallIndex(RunIndex):
        def __init__(self, data, lengths):
            assert len(lengths) < 60
            super().__init__(data, lengths)

    monkeypatch.setattr(repeats, "INDEXED", 8)
    monkeypatch.setattr(repeats, "RunIndex", SmallIndex)
    footer = prose(42, 45)
    texts = [prose(100 + i, 20) + footer + prose(200 + i, 5 * (i % 2)) for i in range(80)]
    check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def check_repeats(docs):
    """Compare with the windows of all distinct rows in the order of their ids; no two rows of one id share any."""
    seen, want, rows = set(), {}, [(row.doc_id, row.text) for row in docs.collect()]
    for key, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(raw[at:at + 100])
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[key, text] = (key, len(raw), int(gone.sum()), runs, bytes(b for b, g in zip(raw, gone, strict=False) if not g))
    got = Counter((row.doc_id, row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in drop_repeats(docs).collect())
    assert got == Counter(want[row] for row in rows)


def test_run_index_finds_earlier_occurrences():
    draw = np.random.default_rng(0)
    for _ in range(100):
        texts = [bytes(draw.integers(97, 99, draw.integers(0, 15)).astype(np.uint8)) for _ in range(6)]
        seen, want = set(), []
        for text in texts:
            for at in range(len(text) + 1):
                piece = text[at:at + 4]
                want.append(len(piece) == 4 and piece in seen)
                seen.add(piece)
        index = RunIndex(np.frombuffer(b"".join(texts), np.uint8), np.array([len(text) for text in texts]))
        assert index.repeats(4).tolist() == want


def test_packing_places_every_token_once_within_all_limits(docs):
    limits = Limits(tokens=64, segments=3, loss_tokens=40)
    rows = pack_examples(docs, limits=limits, prompt="key").collect()
    for field, start in (("doc_id", "start"), ("sequence_id", "offset")):
        for value in {row[field] for row in rows}:
            at = 0
            for row in sorted((row for row in rows if row[field] == value), key=lambda row: row[start]):
                assert row[start] == at
                at += row.length
            if field == "doc_id":
                assert at == row.doc_tokens
    for value in {row.sequence_id for row in rows}:
        own = [row for row in rows if row.sequence_id == value]
        assert sum(row.length for row in own) <= 64 and sum(row.loss_tokens for row in own) <= 40
        assert len(own) <= 3
    assert all(zlib.crc32(np.array(row.ids, "<u4").tobytes()) == row.ids_crc32 for row in rows)


def test_tokens_equal_those_of_the_vocabulary_file(spark, docs):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # A text made up for the test, with marks that are tokens of their own.
    docs = docs.union(spark.createDataFrame([(99, "one <|endoftext|> two<|endoftext|>", None, None)], DOCS))
    pieces = sorted(pack_examples(docs).collect(), key=lambda row: (row.doc_id, row.start))
    for row in docs.collect():
        ids = [i for piece in pieces if piece.doc_id == row.doc_id for i in piece.ids]
        assert ids == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]


def test_very_long_white_space_and_very_short_texts_are_packed_tightly(spark):
    rows = [(0, "a" + " " * 2_000_000 + "b"), *((i, "a b") for i in range(1, 20_000))]
    pieces = pack_examples(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).drop("ids").collect()
    used = Counter()
    for row in pieces:
        used[row.sequence_id] += row.length
    # A sequence with a power of two as length needs no padding.
    padded = sum(2048 - n for n in used.values() if n & (n - 1))
    assert padded < 0.01 * sum(used.values()) and max(used.values()) <= 2048
    assert {row.doc_id for row in pieces} == set(range(20_000))


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((300, 16))
    vectors = np.concatenate([base, base[:80] + 0.08 * draw.standard_normal((80, 16)), base[:40]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = [(i, v) for i, v in enumerate([*(v.tolist() for v in vectors), *odd])]
    got = {row.vec_id: row for row in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [got[i].n_links for i in range(len(vectors))] == links.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(vectors), len(rows)))


def test_tree_nodes_split_apart_and_keep_near_pairs_together(spark):
    # Made up for the test: vectors with a common direction, and a partner of each at a cosine just above 0.95.
    draw = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    base = unit(draw.standard_normal((3000, 32)) + 1)
    aside = draw.standard_normal(base.shape)
    aside = unit(aside - (aside * base).sum(axis=1, keepdims=True) * base)
    vectors = np.concatenate([base, 0.953 * base + np.sqrt(1 - 0.953**2) * aside])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")

    forest = near_vectors.plant_forest(rows.select(rows.embedding.alias("vector")), 32, 0.95)
    first = forest.roots[0]
    left, right = forest.children[first]
    assert min(forest.children[left].min(), forest.children[right].min()) > 0
    assert near_vectors.own_direction(0, np.array([2]), 256) != near_vectors.own_direction(0, np.array([3]), 256)
    sizes = [np.bincount(np.unique(forest.leaves(tree, vectors @ forest.directions.T)[1], return_inverse=True)[1])
             for tree in range(len(forest.roots))]
    assert max(size.max() for size in sizes) < len(vectors) / 3

    want = (vectors @ vectors.T >= 0.95).sum() - len(vectors)
    found = sum(row.n_links for row in near_duplicate_vectors(rows).collect())
    assert 0.99 * want <= found <= want


def test_archives_round_trip(spark, scratch):
    # Archive text made up for the test: both versions, a broken line and a record cut short.
    html = b"HTTP/1.1 200 OK\r\n\r\n" + b"x" * 1000
    v1 = b"1 0 t\nURL IP-address Archive-date Content-type Archive-length\n"
    v2 = b"2 0 t\nall fields\n"
    one = (b"filedesc://a 0.0.0.0 19960101000000 text/plain %d\n" % len(v1) + v1 + b"\nhttp://a/ 1.2.3.4 19970101000000 "
           b"text/html %d\n" % len(html) + html + b"\nbroken\nhttp://b/ 1.2.3.4 19970102000000 text/html 50\nshort")
    two = (b"filedesc://b 0.0.0.0 19960101000000 text/plain %d\n" % len(v2) + v2 + b"\nhttp://c/ 1.2.3.4 19980101000000 "
           b"text/html 200 - - 0 f %d\n" % len(html) + html + b"\n")
    parsed = [*parse_arc(one), *parse_arc(two)]
    assert [row["problem"] for row in parsed] == [None, "not a header line", "cut short", None]
    fields = ("archive", "position", "url", "ip", "date", "content_type", "head", "payload", "problem")
    rows = [tuple(("t" + str(i) if f == "archive" else row.get(f)) for f in fields) for i, row in enumerate(parsed)]
    captures = spark.createDataFrame(rows, "archive string, position long, url string, ip string, date string, "
                                           "content_type string, head binary, payload binary, problem string")
    write_warc(arc_to_warc(captures), scratch + "/warc")
    found = {row.url: row for row in read_warc(spark, scratch + "/warc").collect()}
    assert found["http://a/"].record_type == "revisit" and found["http://c/"].record_type == "response"
    assert found["http://a/"].refers_to == found["http://c/"].record_id
    assert bytes(found["http://c/"].payload) == b"x" * 1000 and found["http://c/"].date == "1998-01-01T00:00:00Z"
    assert found["http://a/"].payload_digest == "sha1:" + hashlib.sha1(b"x" * 1000).hexdigest()


def test_models_predict_held_out_documents(spark, data_dir):
    frame = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    found = identify_languages(frame).join(frame, "doc_id").where("held_out and lang is not null").collect()
    assert Counter(row.lang == row.lang_pred for row in found)[True] >= 0.95 * len(found)
    scored = score_quality(frame, labels).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([row.score for row in scored if row.quality == value] for value in (1, 0))
    assert np.mean([[a > b for a in good] for b in bad]) > 0.9


def test_texts_without_letters_have_no_language(docs):
    rows = {row.doc_id: row for row in identify_languages(docs).collect()}
    assert [rows[i].lang_pred for i in (3, 4, 5, 12)] == ["und"] * 4
    assert rows[0].lang_pred == "xx" and len(rows) == docs.count()
