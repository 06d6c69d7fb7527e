"""The corpus jobs over the tables of a data folder, with production settings.

Each function takes the session and the folder, runs one operator over a whole
table and returns one row per document or page, with digests in place of texts,
tokens and archives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import byte_bpe, decontamination, digest_index, line_dedup, quality_model, quality_rules, ring_shards, secret_scan, simhash, url_filter, warc
from ridelake.session import fresh_work_folder
from ridelake.sources.tables import read_table


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, by a classifier trained on the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_model.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = quality_model.score_quality(docs, model)
    predicted = (F.col("score") >= quality_model.ACCEPT_SCORE).cast("int")
    return scored.select("doc_id", quality_model.is_held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because an earlier one has them, and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and a digest of the text they decode to."""
    ranks = byte_bpe.default_rank_file()
    coded = byte_bpe.decode_tokens(byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    return coded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document; shards are equal in rows."""
    placed = ring_shards.assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives hold of each page, after writing all pages to WARC files and reading them back."""
    folder = fresh_work_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_pages(spark, folder).drop("payload", "url")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["rule"] < len(secret_scan.BASE_RULES))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(count(rule.kind) for rule in secret_scan.BASE_RULES),
        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"), secret_scan.span_list(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda total, span: total + span["after"] - span["first"])
    items = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rules or by the standing of its host."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document's text and whether it passes the quality rules."""
    return quality_rules.judge_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when each text is kept once, by a new index of text digests."""
    index = digest_index.DigestIndex(spark, fresh_work_folder(spark, "digest-index"))
    return digest_index.drop_known_texts(read_table(spark, data_dir, "documents"), index, "documents")
