"""Queries that apply the corpus operators to the ``documents`` and ``embeddings`` tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlark.functions.numeric import finite_or_null
from gridlark.llm import spot_signatures
from gridlark.llm.byte_bpe import encode_texts
from gridlark.llm.curriculum import Schedules, Source, plan_mix
from gridlark.llm.inner_product_search import top_inner_products
from gridlark.llm.language_id import fit_language_model, with_language
from gridlark.llm.line_templates import drop_recurring_lines, find_recurring_templates
from gridlark.llm.minhash import MinHash, find_near_duplicate_groups
from gridlark.llm.sharding import assign_shards, record_size
from gridlark.llm.token_counts import with_token_counts
from gridlark.llm.token_store import read_token_store, write_token_store
from gridlark.llm.vocabularies import resolve_tokenizer_path
from gridlark.sources.scratch import materialize, scratch_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

END_ID = 1
CONTEXT_TOKENS = 1024
SHARDS = 40
QUANTIZATION_STEPS = 1024
# Three schedules with mean weights of 1, 2 and 3: decreasing, peaking midway, and increasing.
ROTATING_SCHEDULES = ((1.5, 0.5), (1.5, 2.5, 1.5), (2.0, 4.0))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a corpus that has too few partitions to keep the cores busy; otherwise skip the shuffle."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(cores, "doc_id")
        if docs.rdd.getNumPartitions() <= cores // 2
        else docs
    )


def assign_rotating_schedules(sources: Sequence[Source]) -> Schedules:
    """Assign ``ROTATING_SCHEDULES`` to the sources in round-robin order."""
    return dict(zip(sources, cycle(ROTATING_SCHEDULES)))


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and report the number dropped per text."""
    cleaned = drop_recurring_lines(
        repartition_if_small(read_documents(spark, data_dir))
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_dropped")


def boilerplate_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line templates that recur across documents, for auditing boilerplate removal."""
    return find_recurring_templates(
        repartition_if_small(read_documents(spark, data_dir))
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(
        repartition_if_small(read_documents(spark, data_dir)), MinHash(shingle_words=4)
    )


def stored_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read it back, and report each document's offset and checksum."""
    store_path = scratch_path(spark, "token-store")
    docs = repartition_if_small(read_documents(spark, data_dir))
    write_token_store(
        docs, store_path, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_ID
    )
    return read_token_store(spark, store_path).select(
        "doc_id",
        "start",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def spot_signature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with near-duplicate prose, using SpotSigs and a similarity threshold of 0.8."""
    return spot_signatures.find_duplicate_groups(
        repartition_if_small(read_documents(spark, data_dir))
    )


def top_inner_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector, return the 10 other vectors with the highest inner product after quantization."""
    quantized = F.transform(
        "embedding",
        lambda x: F.floor(QUANTIZATION_STEPS * finite_or_null(x.cast("double"))),
    )
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", quantized.alias("embedding")
    )
    return top_inner_products(
        vectors.where("vec_id % 100 = 0"), vectors, k=10, exclude_own_id=True
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the third marked ``held_out`` from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    docs = repartition_if_small(read_documents(spark, data_dir)).withColumn(
        "held_out", held_out
    )
    model = fit_language_model(docs.where(~F.col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def curriculum_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum allocates from each document and their stream ``positions``."""
    mix = plan_mix(read_documents(spark, data_dir), assign_rotating_schedules)
    return mix.takes().withColumnRenamed("id", "doc_id").drop("source")


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text, and report digests of its token ids and of the decoded bytes."""
    docs = repartition_if_small(read_documents(spark, data_dir))
    return encode_texts(
        docs, resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir), decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context length."""
    docs = repartition_if_small(read_documents(spark, data_dir))
    return with_token_counts(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        record_size(overhead=0).alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, with shards balanced by byte size.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would move
    every shard boundary.
    """
    docs = read_documents(spark, data_dir)
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            record_size().alias("size"),
            F.crc32(_text_bytes()).alias("text_crc32"),
        )
    )
    return assign_shards(doc_sizes, SHARDS, "size").select(
        *doc_sizes.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
