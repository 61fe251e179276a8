"""From raw documents to shuffled training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the rows that the stage before it kept and the folder of the input tables. All but
the last return the columns of ``documents``, further ones of a user's own included. Repeated rows are treated alike and
empty tables give empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, mixing, sharding, simhash, toxicity
from quarry.llm.columns import quoted
from quarry.llm.queries import fold
from quarry.session import run_folder
from quarry.sources.tables import read_table


OWN = ["doc_id", "text", "source"]


def pack(docs: DataFrame) -> DataFrame:
    """The columns that the stages work on, and all others in one, so that no name can clash with a stage's own."""
    others = [F.col(quoted(c)) for c in docs.columns if c not in OWN]
    return docs.select(*OWN, (F.struct(*others) if others else F.lit(True)).alias("others"))


def unpack(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """``packed`` rows with the columns of ``docs`` again."""
    return packed.select(*[F.col(c) if c in OWN else F.col("others")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under 0.7 for toxicity; those without words stay."""
    known = read_table(spark, sf_dir, "labels").where(fold(3) != 1)
    return unpack(toxicity.score_toxicity(pack(docs), known).where("score < 0.7"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies. All without words are one group; a group without any id stays whole."""
    return unpack(simhash.keep_one_of_each(pack(docs)), docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark; those with no other words go.

    A text that is cut has its new length in n_chars. Null and empty texts stay as they are.
    """
    found = decontaminate.find_passages(pack(docs), read_table(spark, sf_dir, "benchmark"))
    text = decontaminate.cut_spans(F.col("text"), F.col("spans"))
    cut = found.where("n_hit = 0 or n_hit < n_words").withColumn("text", text)
    if "n_chars" in docs.columns:
        counted = F.col("others").withField("n_chars", F.length("text").cast("long"))
        cut = cut.withColumn("others", F.when(F.size("spans") > 0, counted).otherwise(F.col("others")))
    return unpack(cut, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed to their target weights; a document taken twice is there twice. A null source is one of its own."""
    packed = pack(docs)
    return unpack(mixing.take_copies(mixing.mix_sources(packed, mixing.word_count(F.col("text"))), packed.columns), docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows in random order over eight shards, with shard and slot in place of columns so named."""
    return sharding.shuffle_into_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_passages", cut_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's rows are written to the shared checkpoint folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
