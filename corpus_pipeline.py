"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` holds the reference tables. Stages never truncate text, and return empty output for empty
input. All but the last preserve the input columns, including extra columns of any name. Each
stage's output is written to Parquet before the next stage reads it, so losing an executor never
forces a whole stage to be recomputed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.llm.decontamination import decontaminate
from gablemart.llm.jobs import PACKING_TOKENIZER
from gablemart.llm.language import fit_language_models, identify_languages
from gablemart.llm.packing import pack_documents
from gablemart.llm.personal_data import fit_tagger, redact_personal_data
from gablemart.llm.personal_examples import generate_synthetic_examples
from gablemart.llm.simhash import drop_near_duplicates
from gablemart.llm.token_ids import resolve_tokenizer_path
from gablemart.sources.tables import read_table
from gablemart.storage.tables import Table
from gablemart.storage.workspace import resolve_output_folder, scratch_scope


def _nest_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus a ``document`` struct that keeps input columns from being overwritten."""
    return docs.select(F.struct("*").alias("document"), "text")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, empty, has no letters or matches no labelled language.

    Each text is classified independently and in full, so null labels and ids need no special
    handling and duplicate rows get the same result. A tie between languages is not a rejection.
    """
    classified = identify_languages(_nest_documents(docs), fit_language_models(docs))
    return classified.filter("NOT rejected").select("document.*")


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, and ties on id are broken by a hash of the text. Null and empty texts count
    as duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote the ``benchmark`` table, since they may also contain the answers.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text changed.

    All rows are kept, including duplicates. Null and empty texts are unchanged, and overlapping
    matches share one placeholder.
    """
    masked = redact_personal_data(
        _nest_documents(docs), fit_tagger(generate_synthetic_examples(spark))
    )
    document = F.col("document")
    new_length = F.when(F.col("text") != document["text"], F.length("text"))
    updated = document.withField("text", F.col("text")).withField(
        "n_chars", F.coalesce(new_length, document["n_chars"])
    )
    return masked.select(updated.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and its position in a sequence of at most 1,024 tokens.

    A null or empty text yields only the end-of-text token, and long texts are split into chunks.
    Duplicate rows and rows with null ids are packed like any other.
    """
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER), window=1024)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written under its name in ``out_dir``, which defaults to a new directory
    in the shared folder. Reusing an interrupted run's directory resumes at the first incomplete stage.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    recomputed = False
    for name, stage in STAGES:
        stage_table = Table(spark, f"{out_dir}/{name}")
        with scratch_scope(spark):
            recomputed = stage_table.write_if_absent(
                partial(stage, spark, docs, sf_dir), force=recomputed
            )
        docs = stage_table.read()
    return docs
