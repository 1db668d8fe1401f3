"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is
written to Parquet and read back, so no stage is recomputed.

Every stage drops extra columns, regardless of their names, and returns an empty output for an empty input.
Each text is loaded in full, which limits a single text to a few tens of megabytes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from lentigo.llm.decontamination import drop_contaminated
from lentigo.llm.expressions import WORD
from lentigo.llm.jobs import TEMPERED_MARGINS, read_documents
from lentigo.llm.language_id import fit_language_model, filter_by_language_score
from lentigo.llm.line_dedup import drop_duplicate_lines
from lentigo.llm.mixing import plan_mixture, add_tokens_and_topic
from lentigo.llm.near_dedup import drop_near_duplicates
from lentigo.operators.frames import fingerprint
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep those whose top probability exceeds 0.5.

    Null texts and texts with no letters are dropped. A missing ``lang`` is filled with the prediction. If no
    document is labelled, every text that contains a letter is kept.
    """
    scored_df = filter_by_language_score(
        docs.select(DOCUMENT_COLUMNS), fit_language_model(docs)
    )
    predicted_lang = when(col("score") > 0, col("lang_pred"))
    return scored_df.withColumn("lang", coalesce("lang", predicted_lang)).select(
        DOCUMENT_COLUMNS
    )


def remove_boilerplate(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``.

    Documents that lose lines and have no words left are dropped.
    """
    cleaned_df = drop_duplicate_lines(docs.select(DOCUMENT_COLUMNS))
    filtered_df = cleaned_df.where((col("n_dropped") == 0) | col("text").rlike(WORD))
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id. Texts with no words are always kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item or contain a shorter item in full."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample half of the tokens using temperature-scaled proportions of source, language and per-language topic.

    Null is a separate category in all three dimensions. Texts with no words are never sampled.
    """
    plan_df = plan_mixture(
        add_tokens_and_topic(docs.select(DOCUMENT_COLUMNS)), TEMPERED_MARGINS
    )
    return plan_df.where("sampled").drop("sampled")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, dropping any extra columns, and return the mixture.

    Each stage's output is checkpointed under the stage name. A rerun with the same ``output_dir`` resumes
    after the last completed stage, and fails if the inputs, stages or target margins have changed. An empty
    corpus produces an empty mixture.
    """
    folder = OutputFolder.for_job(spark, output_dir, "corpus_pipeline")
    if output_dir:
        fingerprints = {
            name: fingerprint(read_table(spark, data_dir, name))
            for name in ("documents", "benchmark")
        }
        folder.claim(
            fingerprints
            | {"stages": [name for name, _ in STAGES], "margins": TEMPERED_MARGINS}
        )
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = (
            folder.read(name)
            if folder.has(name)
            else folder.store(name, stage(spark, docs, data_dir))
        )
    return docs
