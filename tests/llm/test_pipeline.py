"""The corpus pipeline keeps clean documents and drops what each stage is there for."""

from __future__ import annotations

import random

import corpus_pipeline

SYLLABLES = {"en": "th er on an re he in ed nd ha at en".split(), "de": "sch ei ung ich keit ver lich hei zu ü".split()}


def prose(draw, lang, lines=6, words=20):
    word = lambda: "".join(draw.choices(SYLLABLES[lang], k=draw.randint(2, 4)))
    return "\n".join(" ".join(word() for _ in range(words)) for _ in range(lines))


def test_stages(spark, scratch):
    draw = random.Random(2)
    clean = [(i, prose(draw, lang := draw.choice(["en", "de"])), lang) for i in range(60)]
    benchmark = prose(draw, "en", lines=1, words=30)
    passage = prose(draw, "en", lines=1, words=60)
    words = prose(draw, "en", lines=1, words=300).split()
    rows = clean + [(100, f"{prose(draw, 'en')}\n{benchmark}", "en"), (101, "12345 !!", "en"), (102, None, "en"), (103, clean[0][1], "en"),
                    (104, f"{passage}\n{prose(draw, 'en')}", "en"), (105, f"{passage}\n{prose(draw, 'en')}", "en"),
                    (106, " ".join(words), None), (107, " ".join(words).replace(" ", "  ", 1), None)]
    docs = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(result) == {i for i, *_ in clean} | {104, 105, 106}
    assert result[104].decoded.startswith(passage) and passage not in result[105].decoded
    assert all(result[i].decoded == text for i, text, _ in clean)
    assert len(corpus_pipeline.STAGES) == 5
