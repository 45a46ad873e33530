"""The corpus pipeline and its stages on small tables with planted cases."""

import os
import random

import pytest

import corpus_pipeline

SYLLABLES = {"xx": ["ba", "ke", "li", "mo", "nu", "ra", "so", "ti"], "yy": ["öf", "üg", "éz", "àp", "ôt", "îx", "æc", "åh"]}


def prose(seed, lang="xx", words=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


ITEM = "If a farmer has 12 hens and sells 5 of them at the market then how many hens are left on the farm"
PASSAGE = prose(1000)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = {i: prose(i, "xx" if i % 2 else "yy") for i in range(200)}
    texts |= {300: prose(7).replace(" ", "  ", 3), 301: prose(7) + " end", 302: "§ 12 !", 303: None, 304: "",
              305: prose(305) + " " + PASSAGE, 306: prose(306) + " " + PASSAGE, 307: prose(307) + " " + ITEM + " " + prose(308),
              309: prose(309) + " " + ITEM.replace("12", "40") + " " + prose(310)}
    rows = [(i, text, "xx" if i % 2 else "yy", "s", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(folder + "/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(folder + "/benchmark.parquet")
    return folder


def test_texts_with_letters_stay_if_no_language_is_labelled(spark):
    rows = [(1, "some words", None), (2, "§ 12 !", None), (3, None, None), (4, "", None), (5, "été", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(row.doc_id for row in kept.collect()) == [1, 5]


def test_every_stage_finds_its_planted_cases(spark, tables):
    docs = spark.read.parquet(tables + "/documents.parquet")
    everything = {row.doc_id: row for row in docs.collect()}
    gone = {"language": {302, 303, 304}, "near-duplicates": {300, 301}, "benchmark": {307, 309}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        rows = {row.doc_id: row for row in kept.collect()}
        if name in gone:
            # Empty texts are no copies and hold no item.
            assert everything.keys() - rows.keys() == gone[name]
        if name == "repeated passages":
            assert rows[305].text == everything[305].text and PASSAGE not in rows[306].text
            assert rows[306].n_chars == len(rows[306].text) < len(everything[306].text)
            assert all(rows[i].text == everything[i].text for i in range(200))


def test_the_whole_run_packs_what_is_left(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert {row.doc_id for row in pieces} == {*range(200), 305, 306}
    assert os.path.exists(tables)
