"""Corpus jobs, each applying one operator to a full table with its production settings."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.columns import null_to_empty
from tallyfold.llm.decontamination import find_contamination
from tallyfold.llm.html_extraction import extract_main_text
from tallyfold.llm.licenses import scan_licenses
from tallyfold.llm.packing import pack_pieces
from tallyfold.llm.prefix_trie import PrefixTrie, build_prefix_trie
from tallyfold.llm.pseudonyms import pseudonymize
from tallyfold.llm.quality import evaluate_quality, add_text_statistics
from tallyfold.llm.secret_scans import SHAPES, scan_secrets
from tallyfold.llm.sharding import assign_shards, link_by_key
from tallyfold.llm.simhash import find_near_duplicate_groups
from tallyfold.llm.source_divergence import audit_sources
from tallyfold.llm.substring_dedup import remove_repeated_substrings
from tallyfold.llm.tables import (
    constant_table,
    read_benchmark,
    read_conversations,
    read_documents,
    read_pages,
)
from tallyfold.llm.tokens import tokenize_and_chunk
from tallyfold.llm.url_filters import apply_url_rules
from tallyfold.workspace import materialize

log = logging.getLogger(__name__)

SECRET_CONF_KEY = "spark.tallyfold.pseudonymSecret"
TOKENIZER_NAME = "byte_bpe_50k.json"
RECORD_OVERHEAD_BYTES = 16
SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
# Block gambling, pharmacy, adult, spam, advertising, non-content and download URLs; allow known false positives.
BLOCKED_PATTERNS = """
    casino poker bets betting pills viagra adult porn xxx spam ||ads. ||ads-* /adserver/ /banner/*.gif
    /login^ /wp-login.php /cart^ /checkout^ ?replytocom= .exe| .apk| .torrent|
""".split()
ALLOWED_PATTERNS = ["adult-education", "young-adult", "anti-spam"]


def license_scan(
    spark: SparkSession, data_dir: str, min_dice: float = 0.8
) -> DataFrame:
    """Detect the licences in each document and report the best match with its Dice similarity."""
    scanned = scan_licenses(read_documents(spark, data_dir), min_dice=min_dice)
    return scanned.select(
        "doc_id", "license", "dice", F.array_join("licenses", ",").alias("licenses")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign documents to shards balanced by row count, co-locating exact duplicates. Null text counts as empty."""
    text = null_to_empty("text").cast("binary")
    summary_cols = {
        "size": F.length(text).cast("long") + RECORD_OVERHEAD_BYTES,
        "text_crc32": F.crc32(text),
        "digest": F.unhex(F.sha2(text, 256)),
    }
    docs = materialize(
        read_documents(spark, data_dir)
        .withColumns(summary_cols)
        .select("doc_id", *summary_cols)
    )
    sharded = assign_shards(docs.drop("digest"), link_by_key(docs, "digest"), n_shards)
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = 13
) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and flag documents with at least 5% overlap."""
    overlap = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir), window_words
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = _sha256("item_ids").alias("items_sha256")
    return overlap.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, trial_secret: str | None = None
) -> DataFrame:
    """Pseudonymise the PII (personal numbers, dates and addresses) in each document and count it by type."""
    return pseudonymize(
        read_documents(spark, data_dir).select("doc_id", "text"),
        get_pseudonym_secret(spark, trial_secret),
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, tail: float = 1e-8
) -> DataFrame:
    """Evaluate document quality using base rules and outlier detection within each language and source."""
    statistics = materialize(
        add_text_statistics(read_documents(spark, data_dir)).drop("text")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(statistics, tail).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenise and chunk the documents, then assign each chunk a position in a packed training sequence."""
    return build_packing_manifest(
        read_documents(spark, data_dir), capacity, tokenizer_file
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest site rule that matches its URL, falling back to URL patterns."""
    patterns = [("block", pattern) for pattern in BLOCKED_PATTERNS] + [
        ("allow", p) for p in ALLOWED_PATTERNS
    ]
    classified = apply_url_rules(
        read_pages(spark, data_dir).select("page_id", "url"),
        constant_table(spark, SITE_RULES, "verdict", "host", "path"),
        constant_table(spark, patterns, "verdict", "pattern"),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spans of known-format secrets and high-entropy tokens per document, with counts per known format."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return F.transform(
            secrets,
            lambda secret: F.format_string(
                "%s:%d:%d", secret.kind, secret.start, secret.end
            ),
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SHAPES
        ],
        _sha256(format_spans(filter_by_kind(*SHAPES))).alias("base_sha256"),
        F.array_join(format_spans("secrets"), ",").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    extracted = extract_main_text(read_pages(spark, data_dir))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def source_divergence(
    spark: SparkSession, data_dir: str, min_docs: int = 10, top_terms: int = 10
) -> DataFrame:
    """For each language and source, rank the other sources by vocabulary divergence and list its distinctive terms."""
    return audit_sources(read_documents(spark, data_dir), min_docs, top_terms)


def repeated_substrings(
    spark: SparkSession, data_dir: str, window_words: int = 35
) -> DataFrame:
    """Count the words removed per document by corpus-wide substring deduplication, and hash the remaining text."""
    deduplicated = remove_repeated_substrings(
        read_documents(spark, data_dir), window_words
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every conversation prefix, with how many conversations share it and the tokens prefix sharing would save."""
    return build_trie_report(build_prefix_trie(read_conversations(spark, data_dir)))


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return trie nodes keyed by depth and lowest conversation id, with a digest of the conversations ending there."""
    count_cols = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    return trie.with_end_digests().select(
        "conv_id", "depth", "parent_conv_id", *count_cols, "ends_sha256"
    )


def build_packing_manifest(
    docs: DataFrame, capacity: int = 2048, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences, replacing token ids with a checksum to avoid shuffling the tokens."""
    chunks = tokenize_and_chunk(
        docs, tokenizer_file or default_tokenizer_file(), capacity
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer under the ``TOKENIZER_DIR`` environment variable's directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def get_pseudonym_secret(spark: SparkSession, trial_secret: str | None = None) -> str:
    """Read the pseudonymisation secret from the Spark config.

    There is no default. ``trial_secret`` is a fallback for trial runs only.
    """
    if secret := spark.conf.get(SECRET_CONF_KEY, None):
        return secret
    if not trial_secret:
        raise RuntimeError(f"Set {SECRET_CONF_KEY} to a secret of your own.")
    log.warning(
        "%s is not set, so anyone who knows the trial secret can undo these pseudonyms.",
        SECRET_CONF_KEY,
    )
    return trial_secret


def _sha256(parts: Column | str) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)
