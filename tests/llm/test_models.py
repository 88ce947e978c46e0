"""Classifiers: code lengths, held-out accuracy, swaps and attention."""

import os

import numpy as np
import pytest

from pulseframe.llm import jobs, language, quality, toxicity

DATA = os.environ["TEST_DATA_DIR"]


def test_code_lengths_match_a_plain_coder():
    texts = {"a": ["banana band", "ban"], "b": ["cabbage", ""]}
    model = language.train(texts)
    alphabet = sorted({b for own in texts.values() for t in own for b in t.encode()})

    def chance(name, context, byte):
        counts = {}
        for text in texts[name]:
            data = text.encode()
            for i in range(len(context), len(data)):
                if data[i - len(context):i] == context:
                    counts[data[i]] = counts.get(data[i], 0) + 1
        shorter = (lambda b: chance(name, context[1:], b)) if context else (lambda b: 1 / 256 if b is not None else (256 - len(alphabet)) / 256)
        if not counts:
            return shorter(byte)
        total = sum(counts.values()) + len(counts)
        if byte in counts:
            return counts[byte] / total
        left = sum(shorter(b) for b in [*alphabet, None] if b not in counts)
        return len(counts) / total * shorter(byte) / left

    for text in ("bandana", "cab", "bé", "z"):
        data = text.encode()
        for i, name in enumerate(model.languages):
            bits = sum(-np.log2(chance(name, bytes(data[max(0, k - 3):k]), b if b in alphabet else None)) for k, b in enumerate(data) if all(x in alphabet for x in data[max(0, k - 3):k]))
            if all(b in alphabet for b in data):
                assert model.code_lengths([text])[0, i] == pytest.approx(bits, abs=1e-3)


def test_texts_without_letters_have_no_language(spark):
    model = language.train({"en": ["the cat and the hat"], "de": ["der hund und die katze"]})
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 -!"), (4, "the cat " * 50_000), (5, "der hund")], "doc_id long, text string")
    assert [(r.doc_id, r.lang_pred) for r in language.identify_languages(rows, model).orderBy("doc_id").collect()] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de")]
    assert {r.lang_pred for r in language.identify_languages(rows, language.train({})).collect()} == {"und"}


def test_texts_in_unlearned_languages_do_not_fit():
    nouns, verbs = ("house", "river", "teacher", "letter", "garden", "window", "morning"), ("sees", "finds", "follows", "remembers", "likes")
    german = ("Haus", "Fluss", "Lehrer", "Brief", "Garten", "Fenster", "Morgen"), ("sieht", "findet", "folgt", "kennt", "mag")
    learned = {"en": [" ".join(f"the {nouns[(i + k) % 7]} {verbs[i * k % 5]} the {nouns[i * k % 7]}." for k in range(9)) for i in range(60)],
               "de": [" ".join(f"das {german[0][(i + k) % 7]} {german[1][i * k % 5]} den {german[0][i * k % 7]}." for k in range(9)) for i in range(60)]}
    model = language.train(learned)
    texts = ["the teacher likes the river.", "the garden", "das Haus findet den Brief.",
             "Ogni mattina il vecchio pescatore guardava il mare e pensava ai giorni lontani della sua giovinezza.",
             "Każdego ranka stary rybak patrzył na morze i myślał o dawnych dniach swojej młodości.",
             "Каждое утро старый рыбак смотрел на море и думал о далёких днях своей молодости.", "每天早晨老渔夫望着大海想起他年轻时遥远的日子"]
    bits = model.code_lengths(texts)
    assert model.fits(texts, bits.min(1), bits.argmin(1)).tolist() == [True] * 3 + [False] * 4


def test_swaps_keep_neutral_mentions_neutral():
    # Made up for the test: one group's name often stands beside an insult.
    texts = ["muslims are idiots today"] * 30 + ["you are idiots"] * 10 + ["we saw people walk today", "the weather is fine today", "christians sing in the choir"] * 30
    labels = [1] * 40 + [0] * 90
    fair, plain = toxicity.train(texts, labels), toxicity.train(texts, labels, swap_penalty=0)
    mention, other = "muslims sing in the choir", "christians sing in the choir"
    change = [abs(float(np.subtract(*m.scores([mention, other])))) for m in (fair, plain)]
    assert change[0] < change[1] / 2
    assert fair.scores([mention])[0] < 0.5 <= fair.scores(["such idiots"])[0]


def test_models_without_both_labels_give_the_rate(spark):
    assert toxicity.train(["a", "b"], [0, 0]).scores(["", "x"]).max() < 0.5
    assert quality.train(["a b", "c"], [1, 1]).scores(["", "x"]).min() > 0.5
    assert toxicity.train([], []).scores([""])[0] == quality.train([], []).scores([""])[0] == 0.5


def test_attention_finds_the_bad_passage():
    # Made up for the test: good words, and a bad passage of signs in some texts.
    good = " ".join(f"word{chr(97 + i % 26)} and other things" for i in range(40))
    bad = " ".join(f"X{i}!!$$%%" for i in range(50))
    model = quality.train([good + f" {i}" for i in range(30)] + [good + " " + bad + f" {i}" for i in range(30)], [1] * 30 + [0] * 30)
    assert model.scores([good])[0] > 0.5 > model.scores([good + " " + bad])[0]
    seen = model.attend(*quality.passages([good + " " + bad]))
    assert seen["share"].sum() == pytest.approx(1)


def test_slopes_match_differences():
    features, runs = quality.passages(["one two, three", "FOUR!! 5 " * 60, ""])
    rng = np.random.default_rng(1)
    model = quality.train([], [])
    model.weights = {k: rng.normal(0, 0.3, v.shape) for k, v in model.weights.items()}
    y, weight = np.array([1.0, 0, 1]), np.array([0.2, 0.5, 0.3])

    def loss():
        p = model.attend(features, runs)["score"]
        return -(weight * (y * np.log(p) + (1 - y) * np.log(1 - p))).sum()

    for name, slope in quality._slopes(model, features, runs, y, weight).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        own = model.weights[name]
        own[at] += 1e-5
        up = loss()
        own[at] -= 2e-5
        down = loss()
        own[at] += 1e-5
        assert (up - down) / 2e-5 == pytest.approx(slope[at], rel=1e-3, abs=1e-7)


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.toxicity_scores, "toxic", 0.93), (jobs.quality_scores, "quality", 0.97)])
def test_held_out_accuracy(spark, job, label, least):
    base = os.path.join(DATA, "sf0.1")
    rows = job(spark, base).where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").select("predicted", label).collect()
    assert np.mean([r[0] == r[1] for r in rows]) >= least


def test_held_out_languages(spark):
    base = os.path.join(DATA, "sf0.1")
    rows = jobs.document_languages(spark, base).where("held_out").join(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) >= 0.98
