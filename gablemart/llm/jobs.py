"""Jobs that run the corpus operators on the tables in a data directory and return compact reports.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text). Reports contain counts,
offsets and digests, never raw secrets or PII.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.llm import chat, spans
from gablemart.llm.credentials import STRONG_KINDS, find_credentials
from gablemart.llm.decontamination import find_contamination
from gablemart.llm.language import fit_language_models, identify_languages
from gablemart.llm.packing import pack_documents
from gablemart.llm.personal_data import PATTERNS, find_personal_data, fit_tagger
from gablemart.llm.personal_examples import generate_synthetic_examples
from gablemart.llm.quality import apply_quality_rules
from gablemart.llm.simhash import near_duplicate_groups
from gablemart.llm.token_counts import count_tokens, read_vocabulary
from gablemart.llm.token_ids import resolve_tokenizer_path
from gablemart.llm.urls import apply_url_rules
from gablemart.sources.tables import read_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

# URL allowlist and blocklist for the crawl.
URL_RULES = """
    VALUES ('com', '/', 'allow'),
           ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'),
           ('net', '/fr/', 'block') AS rules (host, path, verdict)"""


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _summarize_spans(docs: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of the pattern-only spans, plus a listing of all spans."""
    all_spans = F.col("spans")
    return docs.select(
        "doc_id",
        *(
            _array_size(spans.filter_by_kind(all_spans, [kind])).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(spans.listing(spans.filter_by_kind(all_spans, base_kinds)), 256).alias(
            "base_sha256"
        ),
        spans.listing(all_spans).alias("spans"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, including associated weak matches."""
    return _summarize_spans(
        find_credentials(read_table(spark, data_dir, "documents")), STRONG_KINDS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching URL rule; unmatched pages are allowed."""
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.sql(URL_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training to measure accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    scored_df = identify_languages(
        docs, fit_language_models(docs.filter("NOT held_out"))
    )
    return scored_df.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and failed rules.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of language.
    """
    verdicts_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"]))
    return verdicts_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept", "failed_rules"
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and report the position of each chunk."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).drop("ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 10-grams."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, as detected by patterns and by the tagger."""
    docs = read_table(spark, data_dir, "documents")
    pii_df = find_personal_data(docs, fit_tagger(generate_synthetic_examples(spark)))
    return _summarize_spans(pii_df, list(PATTERNS))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant reply, with the preceding turns as context."""
    return chat.expand_replies(read_table(spark, data_dir, "conversations"))


def _compute_chat_digests(examples: DataFrame) -> DataFrame:
    is_last = F.col("example_no") + 1 == F.col("n_examples")
    parsed_df = examples.select(
        "conv_id",
        F.when(is_last, chat.parse_turns(F.col("text"))).alias("turns"),
        F.struct("example_no", chat.trainable_text().alias("text")).alias("reply"),
        F.length("text").alias("characters"),
    )
    transcript = F.expr(
        r"concat_ws('', transform(turns, t -> t.role || '\n' || t.text || '\n'))"
    )
    digests_df = parsed_df.select(
        "conv_id",
        "reply",
        "characters",
        _array_size("turns").alias("n_turns"),
        F.when(F.col("turns").isNotNull(), F.sha2(transcript, 256)).alias(
            "turns_sha256"
        ),
    )
    trainable_text = F.concat_ws("", F.sort_array(F.collect_list("reply"))["text"])
    return digests_df.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.length(trainable_text).cast("long").alias("loss_chars"),
        F.sha2(trainable_text, 256).alias("loss_sha256"),
        F.sum("characters").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and trainable text parsed from the examples."""
    return chat.expand_replies(turns, keep_unanswered=True, then=_compute_chat_digests)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using the highest-scoring subword segmentation."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counts_df.select("doc_id", "n_tokens")
