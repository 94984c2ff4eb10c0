"""Ready-made corpus jobs: each takes a session and a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm import (
    byte_bpe,
    clusters,
    decontamination,
    exact_copies,
    lexical_search,
    passage_quality,
    repeats,
    secrets,
    sharding,
    simhash,
    text_rules,
    toxicity,
    url_trust,
)
from tillstar.llm.tables import read_table, stored

URL_RULES = [
    url_trust.Rule("allow", "org"),
    url_trust.Rule("block", "example.org", "/es/"),
    url_trust.Rule("block", "example.org", "/en/1"),
    url_trust.Rule("allow", "com", "/fr/"),
    url_trust.Rule("block", "com", "/de/"),
]
SHARDS = [f"shard-{i:03d}" for i in range(256)]
TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def _remainder(parts: int) -> Column:
    """A stable split of the documents into ``parts``, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _of_kinds(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by url rules and host trust."""
    return url_trust.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from training."""
    docs, held_out = read_table(spark, folder, "documents"), _remainder(3) == 1
    labels = read_table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.scores(spark, F.col("text"), toxicity.fit(docs, labels)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out from training."""
    docs, held_out = read_table(spark, folder, "documents"), _remainder(5) == 0
    labels = read_table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = passage_quality.fit(docs, labels)
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), passage_quality.scores(spark, F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them.

    ``tokenizer`` is a vocabulary file; by default byte_bpe_50k.json in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    bpe = byte_bpe.load_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.encode_texts(docs, bpe, decoded="decoded", packed=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when repeated passages are removed, with a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    changed = repeats.without_repeats(docs).select(
        "doc",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    ).dropDuplicates(["doc"])
    whole = docs.select(
        repeats.row_key(F.col("doc_id"), F.col("text")).alias("doc"),
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.sha2("text", 256).alias("text_sha256"),
    )
    return whole.join(changed, "doc", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("kept_sha256", "text_sha256").alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind, all spans, and a digest of the spans found by pattern alone."""
    found = read_table(spark, folder, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    plain = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *[F.size(_of_kinds("found", kind)).cast("long").alias(f"n_{kind}") for kind in plain],
        F.sha2(secrets.spans_text(_of_kinds("found", *plain)), 256).alias("base_sha256"),
        secrets.spans_text(F.col("found")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def text_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and rule verdict of every document."""
    return text_rules.judge_texts(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard that stores each document."""
    docs = read_table(spark, folder, "documents").select("doc_id")
    return sharding.place_rows(docs, F.col("doc_id"), SHARDS)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with the spread of its cluster and of all clusters."""
    assigned, centroids = clusters.cluster_vectors(read_table(spark, folder, "embeddings"))
    assigned = stored(assigned)
    spread = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = Window.partitionBy()
    digests = spark.createDataFrame(
        [(c, clusters.centroid_digest(point)) for c, point in enumerate(centroids)], "cluster int, centroid_sha256 string"
    )
    # One row per cluster.
    measures = spread.withColumn("inertia", F.sum("cluster_inertia").over(total)).join(F.broadcast(digests), "cluster")
    return assigned.join(F.broadcast(measures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best matching documents for every benchmark item."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of it that stays."""
    return exact_copies.exact_copies(read_table(spark, folder, "documents"))
