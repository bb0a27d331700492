"""The corpus operators applied to the tables of a data folder.

Each job takes the session and the folder, runs one operator with production
settings over a whole table, and returns a digest of what it made.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.extraction import extract_text
from isobar.llm.licenses import scan_licenses
from isobar.llm.line_rules import line_rules
from isobar.llm.line_templates import drop_recurring_lines
from isobar.llm.mixing import mix_sources
from isobar.llm.near_duplicates import near_duplicates
from isobar.llm.neighbours import nearest_neighbours
from isobar.llm.packing import pack_documents
from isobar.llm.quality_net import labelled_sample, score_quality, train
from isobar.llm.secrets import find_secrets
from isobar.llm.token_files import read_token_files, write_token_files
from isobar.session import new_work_dir
from isobar.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes, at most three epochs each."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe what reading them back gives."""
    path = f"{new_work_dir(spark, 'token-files')}/corpus"
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    read = read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    packed = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles agree to 90 hundredths or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=90)


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    return line_rules(read_table(spark, data_dir, "documents")).drop("removed_lines")


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its length in code points."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learned from four fifths of the labels; ``held_out`` marks the rest."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    net = train(*labelled_sample(docs, labels.where(~held_out)))
    return score_quality(docs, net).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each form every document has, and where; ``base_sha256`` digests those with a fixed form."""
    found = find_secrets(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    formed = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(formed), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
