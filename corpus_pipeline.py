"""Documents to training sequences: language, near copies, benchmark leaks, source mix, tokens.

Each stage takes (spark, docs, folder) and returns the documents that go on, with
their columns; the last returns token sequences. `run` writes every stage's
result as Parquet and reads it back, so a stage that fails can start again from
what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.llm.decontamination import Phrases, match_benchmark
from facetflow.llm.language import UNDETERMINED, LanguageFilter, identify, sample_languages
from facetflow.llm.mixing import mixed
from facetflow.llm.nearcopies import group_near_copies, one_of_each
from facetflow.llm.ordering import stored
from facetflow.llm.sequences import materialize


def packed(docs: DataFrame) -> DataFrame:
    """The texts, next to all other columns as one, so that results can't take the name of any of them."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"), "text")


def unpacked(docs: DataFrame) -> dict[str, Column]:
    """The columns of `docs` again, from the packed table."""
    return {c: (F.col("text") if c == "text" else F.col(f"document.`{c}`")).alias(c) for c in docs.columns}


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in no language (null, empty or without a letter) and fills in missing labels."""
    model = LanguageFilter.fit(sample_languages(docs, "text", "lang", F.col("doc_id"), 1500))
    known = F.col("lang_pred") != UNDETERMINED
    found = identify(packed(docs), model).filter(known if model.languages else F.col("text").rlike(r"\p{L}"))
    lang = F.coalesce("document.lang", F.when(known, F.col("lang_pred"))).alias("lang")
    return found.select(*(unpacked(docs) | {"lang": lang}).values())


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies (runs of five words, 80%)."""
    return one_of_each(docs, group_near_copies(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold ten words in a row of the benchmark, or a whole item of eight or nine.

    Shorter items, such as a name or "yes", stand in many texts by chance. They
    count only in documents of which one such item makes up half or more.
    """
    phrases = Phrases.of(spark.read.parquet(f"{folder}/benchmark.parquet"), "item_id", "text")
    found = match_benchmark(packed(docs), phrases).filter("longest = 0 or longest < 8 and 2 * longest < n_words")
    return found.select(*unpacked(docs).values())


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mixes the sources with weights 3, 1, 2 to 1.5 times the words, none more than twice."""
    return mixed(docs, [3, 1, 2])


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences in training order."""
    return materialize(docs)


STAGES = [
    ("languages", keep_languages),
    ("near copies", keep_one_copy),
    ("benchmark", keep_uncontaminated),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
