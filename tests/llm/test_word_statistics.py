"""Word classes, spelling variants and phrases on small tables, against brute-force versions."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from webloom.llm import class_model, spelling
from webloom.llm.class_model import fit_class_model, score_texts
from webloom.llm.phrases import mine_phrases
from webloom.llm.spelling import count_words, group_variants

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ra", "sé", "tü"]
ODD = [None, "", " \n", "One", "É ÉA Éa", "x" * 3000, "a, b; c! d?", "a\x0bb\rc  d\te", "12 34 12 34 12"]


@pytest.fixture(scope="module")
def rows():
    draw, texts = random.Random(4), []
    words = ["".join(draw.choices(SYLLABLES, k=draw.randint(2, 4))) for _ in range(60)]
    for _ in range(150):
        text = draw.choices(words, weights=range(1, 61), k=draw.randint(5, 60))
        at = draw.randrange(len(text))
        text[at] = text[at][:2] + draw.choice(["", "q", "Z"]) + text[at][3:]
        texts.append(" ".join(word + draw.choice(["", "", "", ",", ".\n"]) for word in text))
    texts += ODD + texts[:40]
    return [(i if i % 9 else None, text, ["en", "de", None][i % 3]) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, 0, "clash") for row in rows], "doc_id long, text string, lang string, n long, word string")


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER)) + [None]


@pytest.mark.parametrize("dictionary", [1_000_000, 16])
def test_word_counts_match_brute_force_and_classes_predict_better(docs, rows, monkeypatch, dictionary):
    monkeypatch.setattr(class_model, "DICTIONARY", dictionary)
    monkeypatch.setattr(class_model, "CORE", 64)
    train = rows[:120]
    counts = Counter(word for row in train for word in words_of(row[1]))
    total, distinct = sum(counts.values()), len(counts)
    model = fit_class_model(docs.limit(0).union(docs.sparkSession.createDataFrame(
        [(*row, 0, "") for row in train], docs.schema)))
    want = Counter()
    for key, text, _ in rows:
        words = words_of(text)
        base = sum(math.log10((counts[word] + 0.5) / (total + 0.5 * (distinct + 1))) for word in words)
        want[key, len(words), sum(word in counts for word in words), total, round(base, 6)] += 1
    found = score_texts(docs, model).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == want
    assert all(math.isfinite(r.score) and r.score <= 0 for r in found)
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


@pytest.mark.parametrize("dictionary", [1_000_000, 16])
def test_classes_are_counted_after_every_word(docs, rows, monkeypatch, dictionary):
    monkeypatch.setattr(class_model, "DICTIONARY", dictionary)
    monkeypatch.setattr(class_model, "CORE", 16)
    model = fit_class_model(docs)
    own = {row.word: row["class"] for row in model.words.collect()}
    moves = np.zeros((class_model.CLASSES + 1, class_model.CLASSES))
    for _, text, _ in rows:
        data = np.frombuffer((text or "").encode(), np.uint8)
        tokens, _ = class_model._tokens(data, np.array([0, len(data)]))
        classes = [own[word] for word in [int(class_model.END), *tokens.view(np.int64).tolist()]]
        np.add.at(moves, (classes[:-1], classes[1:]), 1)
    assert len(own) > 4 * class_model.CORE
    assert np.allclose(model.moves, np.log10(class_model._smooth(moves, moves.sum(axis=0))))


def test_probabilities_of_all_words_after_any_word_sum_to_one(docs):
    model = fit_class_model(docs)
    for before in range(class_model.CLASSES + 1):
        _, logs = class_model._word_scores(model, model.counts, model.classes, before)
        empty = [c for c in range(class_model.CLASSES) if c not in set(model.classes.tolist())]
        share = (10 ** model.moves[before])[empty].sum()
        # A class without words keeps its small share, half of it for unseen words.
        assert math.isclose((10**logs).sum() + 10 ** model.unseen[before], 1, abs_tol=share + 1e-6)


def test_variants_match_brute_force(docs, rows, monkeypatch):
    monkeypatch.setattr(spelling, "CROWDED", 4)
    monkeypatch.setattr(spelling, "PIECE", 50)
    counts = Counter(run for _, text, _ in rows for run in re.findall("[a-zÀ-ÿ]+", (text or "").translate(LOWER)))
    assert {row.word: row.n for row in count_words(docs).collect()} == counts

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    forms, want = {}, {}
    beside = {word: [other for other in counts if near(word, other)] for word in counts}
    for word, others in beside.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        want[word] = (form, root, counts[word], len(beside[word]), counts[form] if form else None)
    assert any(forms.values())
    found = group_variants(count_words(docs)).collect()
    assert {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in found} == want


@pytest.mark.parametrize("sample", [0.2, 0.02])
def test_phrases_match_brute_force(docs, rows, monkeypatch, sample):
    monkeypatch.setattr("webloom.llm.phrases.SAMPLE", sample)
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    want = []
    for lang, n in counts.items():
        held = Counter()
        for phrase, a in n.items():
            if len(phrase) == 3 and a >= 3:
                held[phrase[:2]], held[phrase[1:]] = max(held[phrase[:2]], a), max(held[phrase[1:]], a)
        scored = []
        for phrase, a in n.items():
            if len(phrase) > 1 and a >= 3 and 2 * held[phrase] < a:
                score, cut = min((1_000_000 * a * a // (n[phrase[:k]] * n[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), n[phrase[:cut]], n[phrase[cut:]]))
        words = sum(count for phrase, count in n.items() if len(phrase) == 1)
        want += [(lang, i + 1, phrase.decode(), -a, left, right, words, -score)
                 for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:25])]
    found = mine_phrases(docs, least=3, top=25).collect()
    assert len(want) == 75 and sorted(tuple(row) for row in found) == sorted(want)


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert mine_phrases(none).count() == group_variants(count_words(none)).count() == 0
    model = fit_class_model(none)
    assert score_texts(none, model).count() == 0
    assert all(row.base_score == 0 and row.n_known == 0 for row in score_texts(docs, model).collect())
