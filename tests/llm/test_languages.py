"""Language identification on held-out made-up sentences, and its treatment of odd rows."""

from __future__ import annotations

import random

import numpy as np

from songline.llm.languages import UNDETERMINED, features, held_out, identify_languages, letter_table, train

WORDS = {"en": "the of and that with house water through light which would people",
         "de": "der und nicht eine haus wasser durch licht welche würde leute schön",
         "fr": "le et que maison avec eau lumière quelle serait être gens où",
         "ru": "и что не дом вода через свет который люди было"}


def labelled(n, seed):
    draw = random.Random(seed)
    return [(i, " ".join(draw.choices(WORDS[lang].split(), k=draw.randint(4, 40))), lang)
            for i, lang in enumerate(draw.choices(list(WORDS), k=n))]


def test_held_out_sentences(spark):
    docs = spark.createDataFrame(labelled(800, 1), "doc_id long, text string, lang string").repartition(4)
    model = train(docs.filter(~held_out("doc_id")), documents=300)
    assert (model.weights == 0).mean() > 0.9
    rows = identify_languages(docs.filter(held_out("doc_id")).select("doc_id", "text"), model).join(docs, "doc_id").collect()
    assert len(rows) > 150 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0.25 <= r.score <= 1 for r in rows)
    again = train(docs.repartition(7).filter(~held_out("doc_id")), documents=300)
    assert (again.weights == model.weights).all() and again.temperature == model.temperature


def test_odd_rows(documents, odd_rows):
    docs = documents(odd_rows + [(50, "12 34 !!"), (51, "½ ²")])
    found = {r.doc_id: r for r in identify_languages(docs, train(docs)).collect()}
    assert {i for i, r in found.items() if r.lang_pred == UNDETERMINED} == {1, 2, 3, 50, 51}
    assert found[6].lang_pred == "en" and found[1].score == 0
    nothing = train(documents([]))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {UNDETERMINED}
    assert identify_languages(documents([]), nothing).count() == 0


def test_texts_of_a_batch_do_not_reach_into_each_other():
    letters = letter_table()
    one = [np.concatenate([g for g in features([t], letters)[0]]) for t in ("abc", "", "Zü9x")]
    grams, starts, known = features(["abc", "", "Zü9x"], letters)
    ends = [*starts[1:], len(grams[0])]
    for alone, a, b in zip(one, starts, ends):
        assert np.concatenate([g[a:b] for g in grams]).tolist() == alone.tolist()
    assert known.tolist() == [3, 0, 3]
