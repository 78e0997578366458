"""One job per corpus operator, each applied to a whole table of a folder of Parquet tables."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import byte_pairs, mixing, quality, sharding, text_classifier, web_archive
from fleetcast.llm.collocations import collocations
from fleetcast.llm.common import documents, map_texts, saved, small_side
from fleetcast.llm.licenses import scan_licenses
from fleetcast.llm.lines import remove_repeated_lines
from fleetcast.llm.near_duplicates import near_duplicates
from fleetcast.llm.nearest import nearest_neighbours
from fleetcast.sources.tables import read_table


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that people have labelled as good."""
    return read_table(spark, folder, "labels").where("quality = 1").select("doc_id")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the quality rules."""
    return quality.quality_rules(documents(spark, folder), trusted_documents(spark, folder),
                                 keep=["doc_id"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by nearly equal text and mark the one of each group to keep."""
    return near_duplicates(documents(spark, folder))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; digests of both, for comparing runs and encoders."""
    ranks = byte_pairs.read_ranks(byte_pairs.default_vocabulary())

    def run(column: pa.Array) -> dict[str, pa.Array]:
        coder = byte_pairs.tokenizer(ranks)
        counts, ids_prints, text_prints = [], [], []
        for text in column.to_pylist():
            ids = coder.encode(text)
            counts.append(len(ids))
            ids_prints.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
            text_prints.append(hashlib.sha256(coder.decode(ids)).hexdigest())
        return {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(ids_prints, pa.string()),
                "decoded_sha256": pa.array(text_prints, pa.string())}

    return map_texts(documents(spark, folder), run, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                     keep=["doc_id"])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to the default source weights and say how many words each one gives."""
    docs = documents(spark, folder).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    docs = saved(docs, "sizes")
    plan = mixing.source_plan(docs)
    taken = mixing.mix(docs, plan=plan).groupBy(F.col("doc_id").alias("taken_id")) \
        .agg(F.sum("size").alias("taken"), F.array_sort(F.collect_list("shard")).alias("shards"))
    targets = plan.select(F.col("source").alias("target_source"), "source_size", "target")
    return docs.join(small_side(targets), F.col("source").eqNullSafe(F.col("target_source"))) \
        .join(taken, F.col("doc_id") == F.col("taken_id"), "left") \
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "shards")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with lines removed that nearly repeat elsewhere, and how many were removed."""
    return remove_repeated_lines(documents(spark, folder)).select("doc_id", "lines_removed", "text")


#: One in this many documents is held out from training.
HOLD_OUT = 5
GOOD_FROM = 0.3


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; the network sees no label of a held-out document."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLD_OUT == 0
    docs = documents(spark, folder).select("doc_id", "text")
    network = text_classifier.train_on_sample(docs, read_table(spark, folder, "labels").where(~held_out), "quality")
    return text_classifier.score_texts(docs, network, keep=["doc_id"]) \
        .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def licenses_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every document for licence phrases and notices."""
    return scan_licenses(documents(spark, folder), keep=["doc_id"])


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then look all of them up in the archives' index and read them back."""
    pages = read_table(spark, folder, "pages")
    archives = web_archive.archive_folder(spark)
    web_archive.write_archives(pages, archives)
    captures = web_archive.look_up(web_archive.build_index(spark, archives), pages.select("url").distinct())
    records = web_archive.read_records(captures)
    intact = (F.col("record_type") == "revisit") | (F.sha1("payload") == F.col("payload_digest"))
    return records.withColumn("intact", intact).drop("payload")


#: Shards that the documents are dealt into.
SHARDS = 8


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes; equal texts stay together."""
    data = F.coalesce("text", F.lit(""))
    sizes = documents(spark, folder).select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"),
                                            F.crc32(data.cast("binary")).alias("text_crc32"))
    packed = sharding.pack(saved(sizes, "sizes"), "size", "text_crc32", order="doc_id", shards=SHARDS)
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of all documents whose words keep together, the best ones of each language."""
    return collocations(documents(spark, folder))
