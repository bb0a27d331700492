"""From raw documents to packed token sequences, in five stages.

Each stage is a function of the session, the documents so far and the data
folder. It is written as Parquet and read again before the next one starts, so a
lost executor costs at most one stage. All but the last return the columns of
the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.jobs import tokenizer_file
from isobar.llm.line_rules import apply_line_rules
from isobar.llm.line_templates import drop_recurring_lines
from isobar.llm.mixing import mix_sources
from isobar.llm.near_duplicates import near_duplicates
from isobar.llm.packing import pack_documents
from isobar.llm.storage import stored
from isobar.sources.tables import read_table


#: The columns that the stages work on.
_OWN = ("doc_id", "text", "source")


def _narrow(docs: DataFrame) -> DataFrame:
    # What an operator adds can't clash with columns that are held in one struct.
    return docs.select(*_OWN, F.struct(*(c for c in docs.columns if c not in _OWN)).alias("_others"))


def _widened(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(c if c in _OWN else F.col(f"_others.`{c}`") for c in columns))


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    # A shortened text has another length.
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the line rules, without the lines that spread over their host."""
    return _measured(apply_line_rules(docs), docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without recurring lines; one that has nothing else goes."""
    left = drop_recurring_lines(_narrow(docs)).where("n_dropped = 0 or text <> ''")
    return _measured(_widened(left, docs.columns), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest identifier of each group of near copies; a repeated row stays once."""
    groups = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    # The join has brought equal identifiers together, so this needs no other shuffle.
    return docs.join(groups, "doc_id").select(docs.columns).dropDuplicates(["doc_id", "text"])


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    mixed = mix_sources(_narrow(docs)).where("copies > 0")
    repeated = mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return _widened(repeated, docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token sequences to train on, one row per piece."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", one_of_each_group),
    ("source mix", source_mix),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``; returns what the last one makes."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
