"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns tokens. ``run`` writes every
stage's result to the shared work folder and reads it again for the next.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import byte_bpe, decontamination, line_dedup, quality_rules, simhash
from ridelake.llm.worktables import WorkTables
from ridelake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality_rules.keep_good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier document has; ``n_chars`` follows the text.

    Null texts become empty.
    """
    # The other columns travel as one, so that none can clash with those of the operator.
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("rest")
    kept = line_dedup.drop_shared_lines(docs.select("doc_id", "text", rest))
    new = {"text": F.col("text"), "n_chars": F.char_length("text")}
    return kept.select(*(new.get(c, F.col("rest")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document of smallest doc_id.

    Rows that share a doc_id are one document and stay or go together; rows
    without one cannot be told apart and stay.
    """
    copies = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The packed token ids of each document, and the text they decode to as a check of the round trip."""
    ranks = byte_bpe.default_rank_file()
    coded = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, ranks), ranks)
    return coded.select(
        "doc_id", "tokens", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of ``data_dir``."""
    tables, docs = WorkTables(spark, "corpus"), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = tables.keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
