"""Queries that run the corpus operators with production settings on full tables in a directory of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brookmill.llm.curriculum import Curriculum, with_stored_position
from brookmill.llm.exact_dedup import find_exact_duplicates
from brookmill.llm.frames import TEXT_BYTES, deduplicate_by_id
from brookmill.llm.licenses import scan_licenses
from brookmill.llm.packing import Packing, pack_documents
from brookmill.llm.segments import resolve_tokenizer_path
from brookmill.llm.sharding import shard_documents
from brookmill.llm.simhash import SimHash, find_near_duplicates
from brookmill.llm.token_counts import count_tokens
from brookmill.llm.top_k_search import IS_FINITE, search_top_k
from brookmill.llm.toxicity import ToxicityModel, train_toxicity_model
from brookmill.llm.url_filter import classify_urls
from brookmill.operators.ordered import number_rows
from brookmill.session import create_small_df
from brookmill.skew import repartition_small_input
from brookmill.storage import escape_glob

CONTEXT_TOKENS = 2048
SHARDS = 24
# Each curriculum phase needs enough documents to give every seed good neighbours and to keep padding low.
MIN_DOCUMENTS_PER_PHASE = 5_000
MAX_PHASES = 100
TOXICITY_THRESHOLD = 0.3
SIMHASH_CONFIG = SimHash(shingle_words=3, max_distance=3, hash_seed=42)
URL_RULES = (
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
)

_HOLDOUT_CONDITION = "crc32(CAST(doc_id AS STRING)) % 4 <=> 2"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def top_k_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, with components quantized to 1/64."""
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter(IS_FINITE)
        .selectExpr(
            "vec_id",
            "transform(embedding, x -> floor(64 * CAST(x AS DOUBLE))) AS embedding",
        )
    )
    return search_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest for 24 shards with equal row counts. Record sizes include an 8-byte header."""
    return shard_documents(read_table(spark, data_dir, "documents"), SHARDS).selectExpr(
        "doc_id",
        f"octet_length({TEXT_BYTES}) + 8L AS size",
        f"crc32({TEXT_BYTES}) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text checksum and the id retained from its group of exact duplicates."""
    docs = deduplicate_by_id(read_table(spark, data_dir, "documents"))
    checksums = docs.selectExpr("doc_id", f"sha2({TEXT_BYTES}, 256) AS text_sha256")
    return find_exact_duplicates(docs).join(checksums, "doc_id")


def plan_curriculum(docs: DataFrame) -> Curriculum:
    """Build a curriculum with a budget of 150% of the words in `docs` and at most two epochs per source.

    Sources are sorted by name, nulls last, and assigned mean weights that cycle through 3, 1, 2.
    Every source starts training at weight 2 and follows a linear schedule.
    """
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("source", "source IS NULL AS unnamed")
    )
    schedules = number_rows(sources, ["unnamed", "source"], "number").selectExpr(
        "source", "array(2, 2 * array(3, 1, 2)[(number - 1) % 3] - 2) AS weights"
    )
    return Curriculum(docs, schedules, budget=1.5, max_epochs=2)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling plan for each document, ordered by its first position in training."""
    plan = plan_curriculum(read_table(spark, data_dir, "documents")).plan()
    return plan.selectExpr(
        "* EXCEPT (positions)",
        "array_min(positions) AS first_position",
        "array_max(positions) AS last_position",
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their strictest category."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, holding out a quarter for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        f"NOT ({_HOLDOUT_CONDITION})"
    )
    return train_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = toxicity_model(spark, data_dir).score(
        repartition_small_input(read_table(spark, data_dir, "documents"))
    )
    return scored.selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "toxicity AS score",
        f"CAST(toxicity >= {TOXICITY_THRESHOLD}D AS INT) AS predicted",
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and its near-duplicate component id."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SIMHASH_CONFIG
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def pack_for_training(docs: DataFrame, phases: int = 1) -> DataFrame:
    """Pack `docs` into sequences of 2,048 byte-level tokens. Returns each piece with a checksum, and `ids` last."""
    config = Packing(end_id=1, window=CONTEXT_TOKENS, phases=phases)
    return pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), config
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pack_in_stored_order(docs: DataFrame) -> DataFrame:
    """Run `pack_for_training` on a stored curriculum. Sequence ids follow the curriculum's phase order."""
    num_phases = min(max(docs.count() // MIN_DOCUMENTS_PER_PHASE, 1), MAX_PHASES)
    return pack_for_training(with_stored_position(docs), num_phases)


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and word-level tokens in each document and flag documents that exceed the context length."""
    docs = repartition_small_input(read_table(spark, data_dir, "documents"))
    return count_tokens(docs, resolve_tokenizer_path("word_bpe_49k.json")).selectExpr(
        "doc_id",
        f"CAST(octet_length({TEXT_BYTES}) AS BIGINT) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each crawled page as allowed or blocked based on its URL."""
    rules = create_small_df(
        spark, URL_RULES, "host STRING, path STRING, verdict STRING"
    )
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")
