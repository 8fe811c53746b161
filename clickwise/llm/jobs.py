"""Ready-made jobs over a folder of tables: each takes a session and the folder
and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm import syncmers, toxicity
from clickwise.llm.alignment import align_tokens, with_pair_counts
from clickwise.llm.byte_bpe import decode_documents, encode_documents
from clickwise.llm.decontamination import find_leaks
from clickwise.llm.language import identify, train_on_sample
from clickwise.llm.licenses import find_licenses
from clickwise.llm.main_text import extract_main_text
from clickwise.llm.near_dup import near_duplicates
from clickwise.llm.token_files import read_token_files, write_token_files
from clickwise.llm.warc import read_archives, write_archives
from clickwise.operators.graph import stored
from clickwise.session import scratch_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in the documents, with the wording that matched."""
    return find_licenses(_table(spark, data_dir, "documents"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by four-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4)


def run_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text
    decoded from them."""
    decoded = decode_documents(encode_documents(_table(spark, data_dir, "documents")))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the ids is held out of training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = train_on_sample(docs, may_learn=~held_out)
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token id files and read them back."""
    folder = scratch_dir(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), folder)
    return read_token_files(spark, folder)


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def _beside_next(docs: DataFrame) -> tuple[DataFrame, Window]:
    """``docs`` (doc_id, text) dealt once into ranges of ids, with the window
    in which each document is followed by the next one, by descending id.

    Each range also holds, marked as ``guest``, the document that follows its
    last one: the first of the next range, and after the last range the very first.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    limits = F.array(*[F.lit(int(b)) for b in bounds]).cast("array<bigint>")
    # Rows without an id come last.
    part = F.when(F.col("doc_id").isNull(), len(bounds)).otherwise(F.size(F.filter(limits, lambda b: b > F.col("doc_id"))))
    # One row for each range.
    firsts = docs.groupBy(part.alias("part")).agg(F.max("doc_id").alias("doc_id")).where("doc_id IS NOT NULL").orderBy("part").collect()
    host = F.lit(None).cast("int")
    if firsts:
        host = F.create_map(*[F.lit(x) for i, row in enumerate(firsts) for x in (row.doc_id, firsts[i - 1].part)])[F.col("doc_id")]
    place = lambda part, guest: F.struct(part.alias("part"), F.lit(guest).alias("guest"))
    places = F.array_compact(F.array(place(part, False), F.when(host.isNotNull(), place(host, True))))
    dealt = docs.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*")
    return dealt.repartitionById(len(bounds) + 1, F.col("part")), Window.partitionBy("part").orderBy("guest", F.desc("doc_id"))


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with the document after it (by
    descending id, the last one with the first) and with its own text after the
    last third was replaced by the beginning of that next document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    dealt, order = _beside_next(docs)
    length = F.char_length("text")
    taken = F.floor(length / 3).cast("int")
    found = dealt.withColumn("head", F.coalesce(F.substring(F.lead("text").over(order), F.lit(1), taken), F.lit("")))
    found = found.withColumn("n_chars", length).withColumn("kept", length - taken)
    found = syncmers.with_edited_anchors(found, F.col("kept"), F.col("head"))
    found = found.select("doc_id", "part", "guest", "n_chars", F.sha2(F.concat(F.substring("text", F.lit(1), F.col("kept")), "head"), 256).alias("edited_sha256"),
                         syncmers.sketch(F.col("anchors")).alias("print"), syncmers.sketch(F.col("edited_anchors")).alias("edited_print"))
    found = found.withColumn("next_print", F.lead("print").over(order)).where("NOT guest")
    return found.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
        syncmers.as_text(F.col("print")).alias("fingerprint"), syncmers.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"), syncmers.likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def run_warc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records read back from the archives."""
    folder, prefix = scratch_dir(spark, "archives"), "urn:page:"
    pages = _table(spark, data_dir, "pages").select(F.concat(F.lit(prefix), F.col("page_id").cast("string")).alias("record_id"), "url", F.col("html").alias("payload"), "page_id")
    write_archives(pages, folder, rank_col="page_id")
    number = lambda name: F.when(F.col(name).startswith(prefix), F.substring(name, len(prefix) + 1, 20).cast("long"))
    return read_archives(spark, folder, with_data=False).select(
        number("record_id").alias("page_id"), "payload_bytes", F.when(F.col("record_type") == "response", F.col("sha1")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train_on_sample(docs, _table(spark, data_dir, "labels"), may_learn=~held_out)
    return toxicity.with_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level and sentence-piece tokens of every document, aligned: how many,
    a digest of their groups, and how common their links are in all documents."""
    aligned = align_tokens(_table(spark, data_dir, "documents")).withColumn("row", F.monotonically_increasing_id())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), scratch_dir(spark, "aligned-tokens"))
    found = aligned.drop("pairs", "times").join(with_pair_counts(aligned, "row"), "row", "left")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
