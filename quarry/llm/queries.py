"""Jobs over the corpus tables: each takes a session and the folder that holds them and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.llm import align, bpe, decontaminate, html_text, licenses, manifest, minhash, mixing, quality, sharding, simhash, toxicity, url_filter
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import read_table

#: Url rules in use: a domain with the start of a path.
BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")


def fold(folds: int) -> Column:
    """A document's fold, by a checksum of its id; one fold is held out when a model learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document is taken when the sources are mixed to their target weights."""
    sized = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    ensure_checkpoint_dir(spark)
    mixed = mixing.mix_sources(sized.checkpoint(), F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality score, learned without every fifth document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    known = read_table(spark, sf_dir, "labels").where(fold(5) != 0)
    return quality.score_quality(docs, known).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in passages of which benchmark items."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = html_text.extract_text(read_table(spark, sf_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def group_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies that it belongs to."""
    groups = simhash.group_near_copies(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's place in eight shuffled shards of equal row counts."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(docs).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's url is blocked, and by which rule."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, BLOCKED_URLS, ALLOWED_URLS).select("page_id", "host", "path", "rule", "verdict")


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity score, learned without every third document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    known = read_table(spark, sf_dir, "labels").where(fold(3) != 1)
    return toxicity.score_toxicity(docs, known).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def compare_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they and its neighbour's are."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return minhash.compare_with_edits(docs).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next")


def find_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices inside documents."""
    return licenses.find_notices(read_table(spark, sf_dir, "documents"))


@F.arrow_udf(StringType())
def ids_sha256(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """SHA-256 of token ids as little-endian unsigned 32-bit integers, in hex."""
    for batch in batches:
        yield pa.array([hashlib.sha256(ids.values.to_numpy().astype("<u4").tobytes()).hexdigest() for ids in batch], pa.string())


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checksums of each document's byte-level BPE tokens and of the text that they decode to."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = bpe.encode_texts(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_sha256("ids").alias("ids_sha256"),
        bpe.decoding(spark, ranks)("ids").alias("decoded"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def prove_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's proof that it belongs to the corpus, tried on texts of which every second lost its line breaks."""
    docs = read_table(spark, sf_dir, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    cut = F.when(fold(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proofs = manifest.prove(docs.select(
        "doc_id", "source", manifest.leaf_digest([*values, F.col("text")]).alias("leaf"), manifest.leaf_digest([*values, cut]).alias("seen")))
    folded = manifest.fold(F.col("seen"), F.col("path"))
    return proofs.select("doc_id", "leaf", "subroot", "root",
                         F.sha2(F.array_join(manifest.siblings(F.col("path")), "").cast("binary"), 256).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def align_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where two tokenizers cut each document alike, and how common the pairs of their tokens are that belong together."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    aligned = align.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    rated = align.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups", "text"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
