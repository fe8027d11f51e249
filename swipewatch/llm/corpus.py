"""Text table definitions, and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from swipewatch.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality bigint, toxic bigint")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
PAGES = Table("pages", "page_id bigint, url string, html string")

_SAMPLE_HASH_RANGE = 1 << 40


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``draw, text, quality`` for at most ``max_rows`` documents, sampled by ``draw``, a hash of the id.

    Labels other than 0 and 1, and labels without a matching document, are ignored. Repeated ids are deduplicated,
    keeping the minimum label and the minimum text.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("quality").isin(0, 1)
    ).select("doc_id", "quality")
    id_hash = pmod(xxhash64(lit("sample"), "doc_id"), lit(_SAMPLE_HASH_RANGE)).alias(
        "draw"
    )
    candidates = valid_labels.filter(
        id_hash < _SAMPLE_HASH_RANGE * 2 * max_rows / max(valid_labels.count(), 1)
    )
    sampled = (
        candidates.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(id_hash)
        .limit(max_rows)
    )
    joined = documents.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return (
        joined.groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .select(id_hash, "text", "quality")
    )
