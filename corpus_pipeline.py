"""From raw documents to a tokenised training corpus, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as Parquet and
read again as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songline.llm.bpe import encode_texts
from songline.llm.decontamination import contamination
from songline.llm.languages import UNDETERMINED, held_out, identify_languages, train
from songline.llm.repeated_lines import remove_repeated_runs
from songline.llm.simhash import near_duplicates
from songline.llm.token_counts import tokenizer_file
from songline.session import cut_lineage, read_table, run_folder, stored_tables

# Least probability of the likeliest language; below it, none fits the text.
MIN_LANGUAGE_SCORE = 0.35
# Most document ids that are sent to every task, about 10 MB.
SENT_IDS = 500_000
TOKENIZER = "byte_bpe_50k.json"


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among those dropped.

    As long as the dropped ids are few enough to send to every task, the texts needn't be shuffled.
    """
    ids = cut_lineage(dropped.select("doc_id").distinct())
    if ids.count() <= SENT_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no recognisable language: null, without letters, or like none of those learned."""
    found = identify_languages(docs, train(docs.filter(~held_out("doc_id"))))
    return without_rows(docs, found.filter((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < MIN_LANGUAGE_SCORE)))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stood in an earlier document; drop documents of which nothing else is left."""
    cut = remove_repeated_runs(docs).filter((F.size("removed") == 0) | F.col("row.text").rlike(r"\S"))
    length = F.when(F.size("removed") > 0, F.length("row.text")).otherwise(F.col("row.n_chars"))
    kind = docs.schema["n_chars"].dataType
    return cut.select(F.col("row").withField("n_chars", length.cast(kind)).alias("row")).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicate texts."""
    return without_rows(docs, near_duplicates(docs).filter("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a phrase of a benchmark item."""
    return without_rows(docs, contamination(docs, read_table(spark, data_dir, "benchmark"), near=None).filter("n_hit > 0"))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, with the text decoded from them."""
    return encode_texts(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", cut_repeated_lines),
    ("near deduplication", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the stored corpus."""
    corpus = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    with stored_tables(spark, "corpus-stages") as store:
        for i, (_, stage) in enumerate(STAGES[:-1]):
            docs = store(stage(spark, docs, data_dir), f"stage-{i}")
        STAGES[-1][1](spark, docs, data_dir).write.parquet(corpus)
    return spark.read.parquet(corpus)
