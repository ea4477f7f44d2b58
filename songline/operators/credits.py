"""Artists ranked by who credits them in section tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songline.session import cut_lineage

DAMPING = 0.85
# Largest relative error of a score.
TOLERANCE = 1e-6


def credit_network_rank(credits: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``(name, score, credited_by)``: weighted PageRank over ``(artist, credited, occurrences)``.

    An artist hands on ``damping`` of its score to those it credits, by how often it does. The rest, and
    what artists who credit nobody would hand on, is spread evenly over all names. As both are spread
    alike, they need not be told apart: scores are summed as if they were lost and scaled to 1 at the end.
    Each round adds what arrives over paths one link longer. It stops when all longer paths together
    can't change any score by more than ``tolerance``.
    """
    links = credits.filter("artist is not null and credited is not null and artist != credited")
    links = cut_lineage(links.groupBy("artist", "credited").agg(F.sum("occurrences").alias("weight")))
    totals = links.groupBy("artist").agg(F.sum("weight").alias("total"))
    shares = cut_lineage(links.join(totals, "artist").select("artist", "credited", (damping * F.col("weight") / F.col("total")).alias("share")))
    names = links.select(F.explode(F.array("artist", "credited")).alias("name")).distinct()
    scores = cut_lineage(names.select("name", F.lit(1.0).alias("arrived"), F.lit(1.0).alias("score")))
    while (scores.agg(F.sum("arrived")).first()[0] or 0.0) * damping / (1 - damping) > tolerance:
        arriving = (shares.join(scores.filter("arrived > 0"), F.col("artist") == F.col("name"))
                          .groupBy(F.col("credited").alias("name")).agg(F.sum(F.col("share") * F.col("arrived")).alias("new")))
        new = F.coalesce("new", F.lit(0.0))
        scores = cut_lineage(scores.join(arriving, "name", "left").select("name", new.alias("arrived"), (F.col("score") + new).alias("score")))
    whole = scores.agg(F.sum("score")).first()[0]
    credited_by = links.groupBy(F.col("credited").alias("name")).agg(F.count(F.lit(1)).alias("credited_by"))
    return scores.join(credited_by, "name", "left").select("name", (F.col("score") / F.lit(whole)).alias("score"),
                                                           F.coalesce("credited_by", F.lit(0)).cast("long").alias("credited_by"))
