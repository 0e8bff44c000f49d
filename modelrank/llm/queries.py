"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelrank.llm import bpe, decontamination, fingerprints, jaccard, lexical_search, line_dedup, mixing, phrases, quality
from modelrank.llm import secret_scan, sharding, token_prefixes, url_rules
from modelrank.llm.common import tokenizer_path, whole_text
from modelrank.sources.tables import read_table

TOKEN_LIMIT = 2048
N_SHARDS = 24
#: Site rules of the crawl: host, path and verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    file = tokenizer_path("byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_documents(docs, file, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.compare_with_edits(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that decides on each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality signals of every document and whether it stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.judge_quality(docs).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count of every document and whether it exceeds the context limit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_prefixes.add_prefix_counts(docs, tokenizer_path("word_bpe_49k.json"))
    return counted.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Mix all sources: one dominates the crawl and gets a quarter of the tokens.

    As many tokens are taken as the corpus has.  Only what exceeds its weight is cut, and what
    falls short of it is taken up to twice.
    """
    levels = {"domain": F.when(F.col("source") == "src0", "bulk").otherwise("curated"), "language": F.col("lang"), "origin": F.col("source")}
    weights = {("bulk",): 1.0, ("curated",): 3.0, ("bulk", "en"): 2.0, ("curated", "en"): 2.0}
    return mixing.mix_sources(docs, levels, weights, budget_share=1.0, max_epochs=2, seed=7)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents chosen for the mix, once for each epoch that takes them."""
    return mix_documents(read_table(spark, data_dir, "documents")).select("doc_id", "lang", "source", "epoch", F.octet_length("text").alias("n_bytes"))


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of the shards by language, source and length."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(whole_text()) + 8).cast("long").alias("size"), F.crc32(whole_text()).alias("text_crc32"))
    placed = sharding.shard_documents(docs, ["lang", "source", "n_chars"], N_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that occur before it in the corpus."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    docs = secret_scan.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spell = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return docs.select("doc_id", *[number(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                       F.sha2(spell(F.filter("secrets", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"), spell("secrets").alias("spans"))


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of each language whose words occur together far more often than expected."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))


def documents_like_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each item of the test sets."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the test sets, and in which items."""
    found = decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.flatten("matches.items")))
    return found.withColumn("items", items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
