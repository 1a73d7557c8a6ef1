"""Prepares documents for training a language model, stage by stage.

``STAGES`` lists the stages in order. Each takes the documents that the stage
before kept and returns those that it keeps, with the same columns; the last
returns subword sequences. ``run`` writes every stage's result as Parquet
under the shared folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm import languages, mixing, secrets, shingle_join, subwords
from geomart.session import new_work_dir
from geomart.sources.tables import read_table


def _renamed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns named by place, so that none clashes with those that
    a stage adds, and the new name of each."""
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts in no language (null ones and those without a letter) and texts
    that are mainly in another language than the one they are filed under. A
    missing language is filled in, or stays null if no document names one to
    learn from."""
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    written, names = _renamed(written)
    found = languages.identify(written, languages.learn(docs), names["text"], keep=tuple(written.columns))
    named = F.nullif("lang_pred", F.lit(languages.UNKNOWN))
    found = found.withColumn(names["lang"], F.coalesce(names["lang"], named))
    return found.where(F.col(names["lang"]).eqNullSafe(named)).select(*written.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, which share 80% of
    their 5-word shingles."""
    return shingle_join.one_of_each_group(docs, shingle_join.Likeness(words=5, percent=80))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps every document, with credentials in its text replaced by a mark."""
    rows, names = _renamed(docs)
    found = secrets.find_secrets(rows, id_col=names["doc_id"], text_col=names["text"])
    text = secrets.redacted(F.col(names["text"]), F.col("secrets"))
    found = found.withColumn(names["text"], text).select(*rows.columns).toDF(*docs.columns)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources have their weights."""
    return mixing.repeat_rows(docs)


def encode_subwords(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Two sampled subword sequences of every document."""
    return subwords.encode(docs, subwords.default_vocabulary()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
    ("subwords", encode_subwords),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
