"""Jobs over the text tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``. The tokenizer file
is found in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.llm import byte_pairs, clustering, exact_dedup, language, mixing, quality, simhash, token_files, url_filter, vectors, whitening
from ridepulse.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_codec(folder: str | None = None) -> byte_pairs.BytePairCodec:
    """The byte-level vocabulary that documents are tokenized with."""
    return byte_pairs.load_codec(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def held_out() -> F.Column:
    """A third of the documents, by a checksum of doc_id, that language models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model learned from two thirds of them."""
    docs = _table(spark, data_dir, "documents")
    model = language.train_language_model(docs.where(~held_out()))
    return (language.identify_languages(docs, model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return their number and both digests."""
    codec = document_codec()
    tokens = byte_pairs.tokenize(_table(spark, data_dir, "documents"), codec)
    decoded = byte_pairs.decode_column(spark, codec, "token_ids")
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2(decoded, 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document against what labels call good, harmless text."""
    docs = _table(spark, data_dir, "documents")
    trusted = _table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0")
    return quality.judge_quality(docs, quality.likelihood_ratios(quality.count_grams(docs, trusted)))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints of three-word shingles differ in at most three bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, max_bits=3)


def cycled_weights(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Give the sources of ``docs``, in code-point order with null last, these weights in turn."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (docs.select("source").distinct()
            .select("source", F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int")).alias("weight")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight to one and a half times the corpus, none more than twice."""
    docs = _table(spark, data_dir, "documents")
    return (mixing.mix_sources(docs, cycled_weights(docs), share=1.5, max_epochs=2)
            .select("doc_id", "size", "source_size", "target", "taken", "copies"))


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents whose texts are equal but for white space."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


# Hosts and paths that are decided by hand, whatever their pages' labels say.
URL_RULES = [
    url_filter.UrlRule(True, "org/"), url_filter.UrlRule(False, "example.org/es/"), url_filter.UrlRule(False, "example.org/en/1"),
    url_filter.UrlRule(True, "com/fr/"), url_filter.UrlRule(False, "com/de/"),
]


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's url by rules and by its host's labelled pages.

    A page's label is that of the document it shows, whose id ends the url's path.
    """
    pages, labels = _table(spark, data_dir, "pages"), _table(spark, data_dir, "labels")
    document = F.regexp_extract(url_filter.path_of("url"), r"^/\w+/(\d{1,18})", 1)
    shown = pages.select("page_id", F.when(document != "", document).cast("long").alias("doc_id"))
    outcomes = shown.join(labels, "doc_id").select("page_id", F.expr("quality = 0 OR toxic = 1").alias("bad"))
    return url_filter.filter_urls(pages, outcomes, URL_RULES)


def vector_clusters(spark: SparkSession, data_dir: str, k: int = 40, rounds: int = 5, dims: int = 64) -> DataFrame:
    """Cluster all usable embeddings, scaled to integers, starting from ``k`` of them drawn by a hash of their ids.

    Besides its cluster and squared distance, every row carries the sums of distances over its
    cluster and over all, and a digest of its centroid.
    """
    usable = vectors.finite("embedding") & (F.size("embedding") == dims)
    whole = _table(spark, data_dir, "embeddings").where(usable).select("vec_id", vectors.scaled("embedding", 256).alias("vector"))
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    start = [r.vector for r in whole.orderBy(drawn.asc_nulls_last(), "vector").limit(k).collect()]
    found = clustering.cluster_vectors(whole, start, rounds)
    inertia = found.members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    per_cluster = (found.centroids.join(inertia, "cluster")  # a row per centroid
                   .select("cluster", "cluster_inertia", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"),
                           F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")))
    return (found.members.join(F.broadcast(per_cluster), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str, components: int = 32) -> DataFrame:
    """Whiten all usable embeddings, scaled to integers: a row per vector and component.

    ``deviation`` is n² times the vector's squared distance from the mean, null beyond a long. Vectors
    shorter than the longest are left out.
    """
    whole = (_table(spark, data_dir, "embeddings").where(vectors.finite("embedding"))
             .select("vec_id", vectors.scaled("embedding", 64, 1_000_000).alias("vector")))
    dims = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    whole = whole.where(F.size("vector") == dims)
    columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    model = whitening.fit_whitening(whole, components)
    if model is None:
        return spark.createDataFrame([], columns)
    n, sums = F.lit(model.n), F.lit(model.sums.tolist())
    apart = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = [float(v / model.total_variance) if model.total_variance else None for v in model.variances]
    explained = F.element_at(F.lit(shares) if model.total_variance else F.array_repeat(F.lit(None).cast("double"), len(shares)), F.col("pos") + 1)
    return (whitening.whiten(whole, model).select("vec_id", deviation.alias("deviation"), "whitened")
            .select("vec_id", "deviation", F.posexplode_outer("whitened"))
            .select("vec_id", (F.col("pos") + 1).alias("component"), n.cast("long").alias("n"), "deviation",
                    F.col("col").alias("whitened"), explained.alias("explained"),
                    F.lit(whitening.identity_error(whole, model)).cast("double").alias("identity_error")))


def document_token_files(spark: SparkSession, data_dir: str, end_id: int = 2) -> DataFrame:
    """Write all documents' token ids to binary files, read these again, and return every document's place and checksum."""
    path = table_path(spark, f"token_ids_{uuid.uuid4().hex}")
    token_files.write_token_files(_table(spark, data_dir, "documents"), document_codec(), path, end_id)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
