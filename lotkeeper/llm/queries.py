"""Queries that run each operator with production settings on a full table of a corpus folder.

The folder contains ``<table>.parquet`` for ``documents`` (``doc_id, text``), ``benchmark``
(``item_id, text``), ``labels`` (``doc_id, quality``), ``embeddings`` (``vec_id, embedding``) and
``pages`` (``page_id, url``). Results contain digests instead of texts and ids, so that two runs can
be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from lotkeeper.llm.decontamination import find_contamination
from lotkeeper.llm.documents import text_bytes
from lotkeeper.llm.line_dedup import drop_repeated_lines
from lotkeeper.llm.neighbours import GraphIndex
from lotkeeper.llm.packing import tokenize_and_split, pack_sequences
from lotkeeper.llm.quality import QualityModel, train_quality_model
from lotkeeper.llm.shards import write_training_shards
from lotkeeper.llm.simhash import group_near_duplicates
from lotkeeper.llm.suffix_dedup import remove_repeated_passages
from lotkeeper.llm.token_counts import count_tokens
from lotkeeper.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    classify_urls,
    train_url_model,
)
from lotkeeper.sources.scratch import create_scratch_dir

WINDOW_WORDS = 10
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
TOKEN_LIMIT = 1024
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5
SEQUENCE_LENGTH = 2048
PACKING_END_ID = 0
MIN_PASSAGE_BYTES = 200
MIN_LINE_DOCUMENTS = 10
MIN_QUALITY = 0.5
END_OF_TEXT_ID = 50256
TRAINING_ORDER_KEY = "epoch-0"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words and items."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(
        _read_texts(spark, folder), benchmark, WINDOW_WORDS
    ).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, true, text FROM benchmark),
worded AS MATERIALIZED (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND size > 0),
runs AS MATERIALIZED (
    SELECT doc_id, item_id, is_item, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ')
            FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 10)),
hits AS (
    SELECT d.doc_id, w.item_id, unnest(range(d.place, d.place + d.size)) AS place
    FROM runs d JOIN runs w ON d.run = w.run AND w.is_item AND NOT d.is_item),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (doc_id) WHERE NOT is_item"""


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate group."""
    groups = group_near_duplicates(
        _read_texts(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    return count_tokens(_read_texts(spark, folder)).select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector, excluding the vector itself."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return GraphIndex.build(vectors).search(queries, NUM_NEIGHBOURS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in a packed training sequence."""
    return build_packing_plan(_read_texts(spark, folder))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences, replacing each chunk's token ids with a checksum."""
    chunks = tokenize_and_split(documents, SEQUENCE_LENGTH, PACKING_END_ID)
    return pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, training the model on rule-based labels."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    model = train_url_model(apply_url_rules(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, model).drop("url")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing duplicate passages of at least 200 bytes."""
    return remove_repeated_passages(
        _read_texts(spark, folder), MIN_PASSAGE_BYTES
    ).select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after dropping lines that occur in ten or more documents."""
    return drop_repeated_lines(_read_texts(spark, folder), MIN_LINE_DOCUMENTS).select(
        "doc_id", "n_lines", "n_dropped", sha2(text_bytes(), 256).alias("kept_sha256")
    )


REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
judged AS (
    SELECT *, line_key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS gone
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    scored = fit_corpus_quality_model(spark, folder).score(_read_texts(spark, folder))
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def fit_corpus_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the classifier on a folder's labelled documents, holding out a third for testing."""
    labels = read_corpus_table(spark, folder, "labels").filter(~_is_held_out())
    train_labels = labels.selectExpr("doc_id", "quality AS label")
    return train_quality_model(_read_texts(spark, folder), train_labels)


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write training shards to a scratch directory and return their index, one row per slot."""
    path = create_scratch_dir(spark, "shards")
    return write_training_shards(
        _read_texts(spark, folder),
        path,
        TRAINING_ORDER_KEY,
        END_OF_TEXT_ID,
        SEQUENCE_LENGTH,
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _n_bytes() -> Column:
    return octet_length(text_bytes()).cast("bigint").alias("n_bytes")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
