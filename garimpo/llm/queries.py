"""Predefined ``(spark, data_dir)`` queries that run each operator on its full table with production settings.

The data directory contains the ``documents``, ``labels``, ``pages`` and ``embeddings`` Parquet tables. Tokenizer
definitions are read from the directory given by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.llm.bpe import BytePairCodec
from garimpo.llm.byte_bpe import RankCodec, count_ids, parse_ranks
from garimpo.llm.chunk_dedup import deduplicate_passages
from garimpo.llm.curve_search import nearest_neighbours
from garimpo.llm.html_extraction import extract_main_text
from garimpo.llm.language_model import fit_language_model
from garimpo.llm.packing import pack_documents
from garimpo.llm.pivot_search import exact_top_k, quantise_vector
from garimpo.llm.quality import CompressionClassifier, fit_classifier
from garimpo.llm.simhash import find_near_duplicate_groups
from garimpo.llm.tokenizing import read_tokenizer_definition
from garimpo.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)

PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
QUALITY_FOLDS = 5
QUALITY_THRESHOLD = 0.3
LANGUAGE_MODEL_FOLDS = 10

SITE_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
# URL keywords that indicate adult, gambling, drug, spam and advertising sites, and an allowlist of false positives.
BLOCKED_WORDS = "adult porn xxx bets betting casino poker pills viagra phishing spam ads adserver".split()
ALLOWED_PHRASES = ["adult^education", "young^adult", "anti^spam"]
# Wildcard URL patterns that indicate ad servers, paid engagement and disguised executables.
BLOCKED_SHAPES = [
    "banner*^click",
    "buy^*followers",
    "free^*crack",
    "download^*.pdf.exe",
]

URL_RULES_SQL = """
WITH located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract(coalesce(url, ''), '(?s)://(.*)', 1) AS address
    FROM pages
), sites (site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
)
SELECT page_id, host, path, site || prefix AS rule,
       CASE WHEN verdict IS NOT NULL THEN verdict
            WHEN regexp_matches(unexcused,
                ' (adult|porn|xxx|bets|betting|casino|poker|pills|viagra|phishing|spam|ads|adserver) ') THEN 'block'
            WHEN regexp_matches(unexcused, ' (banner.* click|buy .*followers|free .*crack) ') THEN 'block'
            WHEN regexp_matches(address, '(?is)(^|[^a-z0-9])download[^a-z0-9].*[.]pdf[.]exe([^a-z0-9]|$)') THEN 'block'
            ELSE 'allow' END AS verdict
FROM (
    SELECT *, ' ' || lower(regexp_replace(address, '[^A-Za-z0-9]', ' ', 'g')) || ' ' AS words,
           regexp_replace(words, '\\b(adult education|young adult|anti spam)\\b', ' ', 'g') AS unexcused
    FROM located
)
LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
"""

TOP_INNER_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM usable AS asked JOIN usable AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == 0).alias("held_out")


def _create_literal_df(
    spark: SparkSession, rows: list[tuple[str, ...]], *columns: str
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so that reading it starts no Python workers."""
    values = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(F.inline(values)).toDF(*columns)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, using container paths selected by a vote among its host's pages."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk with its token ids and their checksum."""
    chunks = pack_documents(
        docs, read_tokenizer_definition(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_training_sequences(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours of every 50th embedding by quantised inner product, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise_vector("embedding", 256).alias("embedding")
    )
    return exact_top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log10 probability of each text under a trigram model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(LANGUAGE_MODEL_FOLDS)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's BPE token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec(read_tokenizer_definition(WORD_TOKENIZER))
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return encoded.select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("trip.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def byte_token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's byte-level BPE token count, with digests of its packed token ids and decoded bytes."""
    codec = RankCodec(parse_ranks(read_tokenizer_definition(BYTE_RANKS)))
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return encoded.select(
        "doc_id",
        count_ids("trip.ids").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching site rule, falling back to keyword patterns."""
    phrases = {ALLOW: ALLOWED_PHRASES, BLOCK: BLOCKED_WORDS + BLOCKED_SHAPES}
    patterns = [
        (f"^{phrase}^", verdict) for verdict in phrases for phrase in phrases[verdict]
    ]
    rules = build_site_rules(
        _create_literal_df(spark, SITE_RULES, "host", "path", "verdict")
    )
    rules = rules.union(
        build_pattern_rules(_create_literal_df(spark, patterns, "pattern", "verdict"))
    )
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules)
    site_rule = F.when(F.col("is_site_rule"), F.col("rule")).alias("rule")
    return classified.select("page_id", "host", "path", site_rule, "verdict")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's SimHash and near-duplicate group, linking fingerprints within Hamming distance 4."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> CompressionClassifier:
    """Train a classifier to predict ``labels.quality`` on the 80% of documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(QUALITY_FOLDS))
    return fit_classifier(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each text is high quality, and whether it meets ``QUALITY_THRESHOLD``."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_classifier(spark, docs, data_dir).score("text").alias("score")
    scored = docs.select("doc_id", _is_held_out(QUALITY_FOLDS), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already occur in an earlier document from each text, and report what was removed."""
    return deduplicate_passages(read_table(spark, data_dir, "documents"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours of every 20th embedding using shifted Hilbert curves."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)
