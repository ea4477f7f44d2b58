"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from songline.operators import clean as C
from songline.operators import ingest as I
from songline.operators import words as W
from songline.plans import jobs
from songline.sources import logs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_cleaning_scan_is_pruned_and_filtered(spark, data_dir):
    plan = _plan(C.clean_lyrics(spark.read.parquet(f"{data_dir}/raw_lyrics.parquet")))
    assert "PushedFilters: [IsNotNull(lyrics)]" in plan
    assert "source_file" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "Exchange" not in plan and "Python" not in plan


def test_per_row_jobs_have_no_exchange(spark, data_dir):
    for job in (jobs.word_counts_per_track, jobs.clean_lyrics_unicode, jobs.cleaning_loss_report):
        assert "Exchange" not in _plan(job(spark, data_dir))


def test_heavy_hitters_stay_out_of_python(spark, data_dir):
    plan = _plan(jobs.approx_top_words(spark, data_dir))
    assert "Python" not in plan and "Pandas" not in plan and "partial_approx_top_k" in plan


def test_top_k_trims_groups_before_the_shuffle(spark, data_dir):
    clean = C.clean_lyrics(spark.read.parquet(f"{data_dir}/raw_lyrics.parquet"))
    plan = _plan(W.top_words_per_artist(clean))
    assert plan.count("WindowGroupLimit") >= 2
    assert "partial_count" in plan


def test_current_answer_is_a_partial_aggregate(spark, data_dir):
    plan = _plan(logs.current_answers(spark, data_dir, "song_search_responses"))
    assert "partial_max_by" in plan and "Window" not in plan


def test_ingest_has_no_cartesian_product_and_no_window(spark, data_dir):
    inputs = I.IngestInputs.load(spark, data_dir)
    plan = _plan(inputs.records())
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert "Window" not in plan


def test_album_words_are_not_gathered_before_the_shuffle(spark):
    clean = spark.createDataFrame([("A", "K", "red kite red"), ("A", "K", "kite"), ("A", None, "")],
                                  "artist_name string, album_name string, lyrics string")
    rich = W.vocabulary_richness_per_album(clean)
    plan = _plan(rich)
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.rindex("Exchange"):]
    assert {tuple(r) for r in rich.collect()} == {("A", "K", 4, 2, 0.5), ("A", None, 0, 0, None)}
