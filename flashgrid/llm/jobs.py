"""Jobs over the text, page and embedding tables; each takes the folder that holds them."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flashgrid.llm import (
    byte_bpe, cover_tree, decontaminate, language_id, license_scan, minhash, ngram_lm, orchard, secret_scan, sharding, token_files, tokenizer_json, warc,
)
from flashgrid.session import job_folder
from flashgrid.sources.tables import read_table


def _crc32_of_id(parts: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, in so many parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies of every document, by pairs of words."""
    return minhash.near_copy_classes(read_table(spark, root, "documents"), minhash.NearCopies(words=2))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies of every embedding, at a cosine of 0.95."""
    return cover_tree.near_copy_vectors(read_table(spark, root, "embeddings"), 0.95)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, normalise these, and list the records read back."""
    path = job_folder(spark, "web-archives")
    warc.write_pages(read_table(spark, root, "pages"), f"{path}/streams")
    warc.normalise(spark, f"{path}/streams", f"{path}/archives")
    return warc.read_records(spark, f"{path}/archives").drop("payload")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Spread all documents over 24 shards of nearly equal bytes."""
    docs = read_table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    out = sharding.sharded(rows, "doc_id", "size", job_folder(spark, "slot-maps"), 24)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def encode_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents with byte-level BPE and decode them again: sizes and digests."""
    ranks = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    rows = read_table(spark, root, "documents").select("doc_id", byte_bpe.encode(spark, ranks).alias("ids"))
    rows = rows.select("doc_id", "ids", byte_bpe.decode(spark, ranks).alias("decoded"))
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a model of runs of three words, learned from six sevenths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.coalesce(_crc32_of_id(7) == 2, F.lit(False)).alias("held_out"))
    model = ngram_lm.train(docs.where("not held_out"), job_folder(spark, "word-runs"), order=3)
    rows = docs.select("doc_id", "held_out", ngram_lm.score(model).alias("s"))
    return rows.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", F.coalesce(_crc32_of_id(4) == 2, F.lit(False)).alias("held_out"))
    model = language_id.train(docs.where("not held_out"))
    rows = docs.select("doc_id", "held_out", language_id.predict(docs, model).alias("p"))
    return rows.select("doc_id", "held_out", "p.lang_pred", "p.score")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document: counts of plain patterns, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", secret_scan.secrets().alias("found"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    base = F.sha2(joined(of("assign", "access", "hex")).cast("binary"), 256)
    return docs.select("doc_id", *counts, base.alias("base_sha256"), joined(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage in the documents, also with some words replaced."""
    return decontaminate.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def write_token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents to compressed files and list what is read back."""
    path = job_folder(spark, "token-files")
    tokens, vocabulary = tokenizer_json.document_ids(read_table(spark, root, "documents"), f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end=2)
    tokens.write.parquet(f"{path}/staged")
    token_files.write_files(spark.read.parquet(f"{path}/staged"), vocabulary, f"{path}/files")
    rows = token_files.read_files(spark, f"{path}/files")
    rows = rows.select("file", "first", "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return token_files.with_starts(rows.checkpoint()).select("doc_id", "start", "n_tokens", "ids_crc32")


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of 40 centroids of every embedding, with the squared distances summed by cluster and over all."""
    found, centroids = orchard.cluster_vectors(read_table(spark, root, "embeddings"))
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).checkpoint()
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    # One row for each centroid.
    clusters = sums.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license wording in every document: places that name a license, and labels of all wording."""
    docs = read_table(spark, root, "documents").select("doc_id", license_scan.licenses().alias("s")).select("doc_id", "s.*")
    named = F.filter("found", lambda f: f["phrase"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda f: f["label"]))), ",")

    return docs.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(named["first"]).alias("first_word"),
        F.array_max(named["first"]).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("found")).alias("labels"), "score")
