"""Page texts as of each fetch, against a walk through every page's fetches."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from songline.operators.page_history import failure_alerts, fetch_outcomes, lyrics_as_of_fetch, retry_sessions
from songline.streaming.jobs import PAGE_LOG_SCHEMA, stream_fetch_outcomes

START = dt.datetime(2025, 1, 1)


def page(text):
    return f'<div data-lyrics-container="true">{text}</div>'


@pytest.fixture(scope="module")
def page_logs(spark):
    """Two made-up page logs with repeated rows, and what each fetch of them came to."""
    draw = random.Random(2)
    logs, outcomes = ([], []), {}
    for log in (0, 1):
        for _ in range(400):
            url, at = draw.choice("aaaaabcde"), START + dt.timedelta(hours=draw.randrange(0, 3000, 7))
            if any(row[0] == url and row[4] == at for row in logs[log]):
                continue
            outcome, row = draw.choice([("error", (None, None, None)), ("http_error", (404, "gone", None)), ("no_container", (200, None, "<p>x</p>")),
                                        *[("ok", (200, None, page(text))) for text in ("one", "two", "")]])
            logs[log].append((url, *row, at))
            outcomes[url, at] = outcome, row[2].split(">")[1].split("<")[0] if outcome == "ok" else None
    tables = [spark.createDataFrame(draw.sample(rows + rows[:50], len(rows) + 50), PAGE_LOG_SCHEMA) for rows in logs]
    return tables, outcomes


def test_known_text_at_each_fetch(page_logs):
    tables, outcomes = page_logs
    want, known = [], {}
    for (url, at), (outcome, text) in sorted(outcomes.items()):
        changed = outcome == "ok" and url in known and known[url][0] != text
        if outcome == "ok":
            known[url] = text, at
        want.append((url, at, outcome, *known.get(url, (None, None)), changed))
    assert sorted(map(tuple, lyrics_as_of_fetch(fetch_outcomes(*tables)).collect())) == want


def by_page(outcomes):
    pages = {}
    for (url, at), (outcome, _) in sorted(outcomes.items()):
        pages.setdefault(url, []).append((at, outcome == "ok"))
    return pages.items()


def sessions(outcomes, gap):
    found = []
    for url, fetches in by_page(outcomes):
        bursts = []
        for at, ok in fetches:
            if not bursts or at - bursts[-1][-1][0] > gap:
                bursts.append([])
            bursts[-1].append((at, ok))
        found += [(url, burst[0][0], burst[-1][0], len(burst), sum(not ok for _, ok in burst), not burst[0][1] and burst[-1][1])
                  for burst in bursts]
    return sorted(found)


def alerts(outcomes, patience):
    found, latest = [], max(at for _, at in outcomes)
    for url, fetches in by_page(outcomes):
        for i, (since, ok) in enumerate(fetches):
            if not ok and (i == 0 or fetches[i - 1][1]):
                due = since + patience
                until = [ok for at, ok in fetches[i:] if at <= due]
                if not any(until) and due <= latest:
                    found.append((url, since, due, len(until)))
    return sorted(found)


@pytest.mark.parametrize("days", [1, 2, 7])
def test_sessions_and_alerts(page_logs, days):
    tables, outcomes = page_logs
    fetches, span = fetch_outcomes(*tables), dt.timedelta(days=days)
    assert sorted(map(tuple, retry_sessions(fetches, days).collect())) == sessions(outcomes, span)
    assert sorted(map(tuple, failure_alerts(fetches, days).collect())) == alerts(outcomes, span)
    assert len(sessions(outcomes, span)) > 5 and (days == 7 or alerts(outcomes, span))


def test_streams_stop_and_resume(spark, scratch, page_logs):
    tables, outcomes = page_logs
    folders = [f"{scratch}/{name}" for name in "ab"]
    for part in range(3):
        for table, folder in zip(tables, folders):
            table.filter(f"hour(fetched_at) % 3 = {part}").repartition(2).write.mode("append").parquet(folder)
        found = stream_fetch_outcomes(spark, folders, f"{scratch}/out", f"{scratch}/checkpoint", files_per_batch=1)
    assert sorted(map(tuple, retry_sessions(found).collect())) == sessions(outcomes, dt.timedelta(days=14))
    assert sorted(map(tuple, failure_alerts(found, 2).collect())) == alerts(outcomes, dt.timedelta(days=2))


def test_no_fetches(spark):
    fetches = fetch_outcomes(*[spark.createDataFrame([], PAGE_LOG_SCHEMA)] * 2)
    assert lyrics_as_of_fetch(fetches).count() == retry_sessions(fetches).count() == failure_alerts(fetches).count() == 0
