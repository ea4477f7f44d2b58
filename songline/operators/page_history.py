"""What was known of each lyric page over time: fetches, retries and the text that held at each of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songline.operators.pages import label_page_outcomes
from songline.session import cut_lineage


RETRY_GAP_DAYS = 14
PATIENCE_DAYS = 30


def outcome_per_fetch(labelled: DataFrame) -> DataFrame:
    """One row per page and time of rows with ``url``, ``fetched_at`` and ``log``: that of the last log."""
    others = [name for name in labelled.columns if name not in ("url", "fetched_at", "log")]
    return (labelled.groupBy("url", "fetched_at").agg(F.max_by(F.struct(*others), "log").alias("fetch"))
                    .select("url", "fetched_at", "fetch.*"))


def fetch_outcomes(*logs: DataFrame) -> DataFrame:
    """``(url, fetched_at, outcome, lyrics)``: every fetch of the page logs once.

    Where several logs hold a fetch of one page at one time, the last of them counts. ``lyrics`` is the
    page text, or null unless the outcome is 'ok'.
    """
    text = F.when(F.col("outcome") == "ok", F.col("lyrics")).alias("lyrics")
    labelled = [label_page_outcomes(log).select("url", "fetched_at", "outcome", text, F.lit(i).alias("log")) for i, log in enumerate(logs)]
    return outcome_per_fetch(reduce(DataFrame.union, labelled))


def last_known(fetches: DataFrame, value: Column) -> DataFrame:
    """Adds ``now`` and ``before``: a value's last non-null one up to each fetch of a page, with and without that fetch.

    ``value`` is a struct that begins with ``fetched_at``, or ``fetched_at`` itself. It is looked for
    within each day first. Only one row per page and day takes part in carrying it over to later days,
    so a page that is fetched all the time doesn't fill one task.
    """
    dated = fetches.withColumns({"value": value, "day": F.to_date("fetched_at")})
    last = lambda name, frame: F.last(name, ignorenulls=True).over(frame)
    within = Window.partitionBy("url", "day").orderBy("fetched_at")
    earlier = Window.partitionBy("url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (dated.groupBy("url", "day").agg(F.max("value").alias("latest"))
                 .select("url", "day", last("latest", earlier).alias("carried")))
    own = dated.withColumns({"now": last("value", within.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                             "before": last("value", within.rowsBetween(Window.unboundedPreceding, -1))})
    return own.join(days, ["url", "day"]).select(*fetches.columns, F.coalesce("now", "carried").alias("now"),
                                                 F.coalesce("before", "carried").alias("before"))


def lyrics_as_of_fetch(fetches: DataFrame) -> DataFrame:
    """``(url, fetched_at, outcome, lyrics, valid_from, changed)``: the page text known at each fetch.

    That is the text of the page's last usable fetch up to then, made at ``valid_from``. ``changed``
    tells a usable fetch whose text differs from the one before. Texts are joined at the end; until then
    a digest stands for them.
    """
    fetches = cut_lineage(fetches)
    usable = F.when(F.col("outcome") == "ok", F.struct("fetched_at", F.col("digest")))
    known = last_known(fetches.select("url", "fetched_at", "outcome", F.sha2("lyrics", 256).alias("digest")), usable)
    changed = (F.col("outcome") == "ok") & F.coalesce(F.col("now.digest") != F.col("before.digest"), F.lit(False))
    texts = fetches.filter("outcome = 'ok'").select("url", F.col("fetched_at").alias("valid_from"), "lyrics")
    return (known.select("url", "fetched_at", "outcome", F.col("now.fetched_at").alias("valid_from"), changed.alias("changed"))
                 .join(texts, ["url", "valid_from"], "left")
                 .select("url", "fetched_at", "outcome", "lyrics", "valid_from", "changed"))


def days_after(time: str, days: int) -> Column:
    return F.expr(f"{time} + INTERVAL {days} DAYS")


def retry_sessions(fetches: DataFrame, gap_days: int = RETRY_GAP_DAYS) -> DataFrame:
    """``(url, session_start, session_end, fetches, failures, recovered)``: bursts of fetches of one page.

    A fetch that comes more than ``gap_days`` after the page's last one opens a session. A session has
    recovered if its first fetch failed and its last one didn't.
    """
    fetches = fetches.select("url", "fetched_at", "outcome")
    opens = F.col("before").isNull() | (F.col("fetched_at") > days_after("before", gap_days))
    marked = cut_lineage(last_known(fetches, F.col("fetched_at")).select(*fetches.columns, F.when(opens, F.col("fetched_at")).alias("opened")))
    failed = F.col("outcome") != "ok"
    return (last_known(marked, F.col("opened")).groupBy("url", F.col("now").alias("session_start"))
            .agg(F.max("fetched_at").alias("session_end"), F.count(F.lit(1)).alias("fetches"), F.count_if(failed).alias("failures"),
                 (F.min_by(failed, "fetched_at") & ~F.max_by(failed, "fetched_at")).alias("recovered")))


def failure_alerts(fetches: DataFrame, patience_days: int = PATIENCE_DAYS) -> DataFrame:
    """``(url, failing_since, alert_at, failures)``: pages that kept failing for ``patience_days``.

    A spell of failures ends with the page's next usable fetch. Its alert is due when the patience has
    run out before that, provided that the fetches reach up to then; it counts the failures so far.
    """
    never = F.lit("0001-01-01").cast(fetches.schema["fetched_at"].dataType)
    usable = F.when(F.col("outcome") == "ok", F.col("fetched_at"))
    # Failures and the fetch that ends them follow the same usable fetch.
    spelled = cut_lineage(last_known(fetches.select("url", "fetched_at", "outcome"), usable)
                          .select("url", "fetched_at", "outcome", F.coalesce("before", never).alias("after")))
    failed = F.when(F.col("outcome") != "ok", F.col("fetched_at"))
    latest = spelled.agg(F.max("fetched_at")).first()[0]
    due = (spelled.groupBy("url", "after").agg(F.min(failed).alias("failing_since"), F.min(usable).alias("ended"))
                  .withColumn("alert_at", days_after("failing_since", patience_days))
                  .filter((F.col("ended").isNull() | (F.col("ended") > F.col("alert_at"))) & (F.col("alert_at") <= F.lit(latest))))
    return (spelled.filter("outcome != 'ok'").join(due, ["url", "after"]).filter("fetched_at <= alert_at")
                   .groupBy("url", "failing_since", "alert_at").agg(F.count(F.lit(1)).alias("failures")))
