"""Jobs over the corpus tables: each takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.llm import (
    decontaminate, language, licenses, lines, neardup, packing, quality, ranking, search, secrets, shards,
)
from statemint.llm.samples import held_out
from statemint.session import ship_package


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the corpus, for operators that need this package on the workers."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from the labelled documents that are not held out."""
    docs = table(spark, tables_dir, "documents")
    model = language.train_language_codes(docs.where(~held_out()))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, learned from the labels of documents that are not held out."""
    docs = table(spark, tables_dir, "documents")
    model = quality.train_quality(docs, table(spark, tables_dir, "labels").where(~held_out()))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product of vectors scaled to integers."""
    rows = table(spark, tables_dir, "embeddings")
    vector = next(f.name for f in rows.schema if f.dataType.typeName() == "array")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.where(F.coalesce(finite, F.lit(False)))
    rows = rows.select("vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return search.top_inner_products(rows.where("vec_id % 20 = 0"), rows, k=20)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, near each other in size, source and language."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "source", "lang"
    )
    cells = [shards.magnitude_cell(F.col("size")), shards.category_cell(F.col("source")), shards.category_cell(F.col("lang"))]
    placed = shards.assign_shards(docs, cells, "doc_id", 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source", "lang",
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document is, or says it is, under."""
    return licenses.find_licenses(table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's secrets: counts by kind, their places, and a digest of the patterned ones."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    patterned = F.filter("secrets", lambda s: s["kind"] != secrets.NOVEL)
    return found.select(
        "doc_id", count(secrets.ASSIGNED).alias("n_assign"), count(secrets.ACCESS).alias("n_access"),
        count(secrets.HEX).alias("n_hex"), F.sha2(places(patterned), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates."""
    return neardup.near_duplicate_classes(table(spark, tables_dir, "documents"))


def document_benchmark_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark, and a digest of the items it repeats."""
    docs, benchmark = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    found = decontaminate.find_benchmark_text(docs, benchmark)
    hit = F.aggregate("matches", F.lit(0).cast("long"), lambda n, m: n + m["end"] - m["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "matches", "passages",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens packed into sequences of up to 4096, with a checksum of each piece."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item's words."""
    return ranking.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because others repeat them, and a digest of the rest."""
    kept = lines.drop_repeated_lines(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
