"""Jobs that run each corpus operator on a full table from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    sha2,
    size,
    struct,
)

from lentigo.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from lentigo.llm.decontamination import find_contamination
from lentigo.llm.embedding_dedup import find_embedding_duplicates
from lentigo.llm.expressions import text_or_empty
from lentigo.llm.language_id import fit_language_model, identify_languages
from lentigo.llm.line_dedup import drop_duplicate_lines
from lentigo.llm.lm_scoring import score_documents
from lentigo.llm.mixing import Margin, plan_mixture, add_tokens_and_topic
from lentigo.llm.near_dedup import find_near_duplicates
from lentigo.llm.periodic_runs import find_periodic_runs, summarize_runs
from lentigo.llm.quality_rules import (
    BASE_POLICY,
    ablate_rules,
    apply_policy,
    compute_quality_metrics,
)
from lentigo.llm.substring_dedup import remove_repeated_passages
from lentigo.llm.warc_format import PAGE_ID_HEADER
from lentigo.llm.warc_reader import read_warc, resolve_revisits
from lentigo.llm.warc_writer import write_warc
from lentigo.operators.frames import repartition_small_scan
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tables import read_table
from lentigo.workspace import materialize

# Large sources are downweighted most; languages and topics stay closer to their natural proportions.
TEMPERED_MARGINS = (
    Margin("source", exponent=0.5),
    Margin("lang", exponent=0.7),
    Margin("topic", exponent=0.7, within="lang"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability. A third of the documents are held out from training."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", (_fold(3) == 1).alias("held_out")
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that occur in ten or more documents, and hash the remaining lines."""
    deduplicated = drop_duplicate_lines(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature-sample half the corpus's tokens, returning each document's probability and whether it was sampled."""
    enriched = add_tokens_and_topic(read_documents(spark, data_dir))
    return plan_mixture(
        materialize(enriched.select("doc_id", "source", "lang", "topic", "n_tokens")),
        TEMPERED_MARGINS,
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicates(read_documents(spark, data_dir))


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under word unigram and PPM models. A seventh are held out from both."""
    return score_documents(read_documents(spark, data_dir), learn_from=_fold(7) != 2)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50 or more bytes that duplicate an earlier document, and hash the rest."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    summary_cols = [
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    ]
    return deduplicated.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to ``archives`` as WARC, read them back, and return each page's record and payload metadata."""
    pages = read_table(spark, data_dir, "pages")
    folder = OutputFolder.for_job(spark, output_dir, "warc_round_trip").location(
        "archives"
    )
    write_warc(pages, folder)
    headers = col("headers")
    page = struct(
        headers[PAGE_ID_HEADER.lower()]
        .cast(pages.schema["page_id"].dataType)
        .alias("id"),
        length("payload").cast("long").alias("n_bytes"),
        sha2("payload", 256).alias("digest"),
    )
    header_by_column = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "refers_to": "warc-refers-to",
    }
    records = read_warc(spark, folder).select(
        page.alias("page"),
        *(headers[key].alias(name) for name, key in header_by_column.items())
    )
    resolved_page = coalesce("original", "page")
    return resolve_revisits(materialize(records), "page").select(
        col("page.id").alias("page_id"),
        resolved_page["n_bytes"].alias("payload_bytes"),
        resolved_page["digest"].alias("payload_digest"),
        "record_type",
        col("original.id").alias("refers_to"),
    )


def quality_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rule failures to ``ledger`` and their ``ablations``, then apply the current policy to each document."""
    folder = OutputFolder.for_job(spark, output_dir, "quality_rules")
    metrics = folder.store(
        "ledger", compute_quality_metrics(read_documents(spark, data_dir))
    )
    folder.report("ablations", ablate_rules(metrics))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_cols = [
        BASE_POLICY.rejects().alias("base_failed"),
        "kept",
        "failures",
        "policy",
    ]
    return apply_policy(metrics).select("doc_id", *metric_cols, *result_cols)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from ``benchmark``, and hash the matching item ids."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def conversation_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair roles and defects in ``conversations``, write the result, and report each one's defects and edits."""
    folder = OutputFolder.for_job(spark, output_dir, "conversation_repair")
    repaired = materialize(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )
    folder.write("conversations", explode_repaired_turns(repaired))
    return build_repair_report(repaired)


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic run count, longest run, and text hash with each run collapsed to one period."""
    return summarize_runs(find_periodic_runs(read_documents(spark, data_dir)))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate count, group and ``kept`` flag for each row of ``embeddings``."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
