"""Document quality classifier based on a sparse rule ensemble over document-level text statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.bounds import broadcast_if_small
from wavetally.llm.documents import doc_id, unique_column_name, text_or_empty
from wavetally.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from wavetally.llm.text_statistics import STATISTICS, text_statistics
from wavetally.session import materialize, ensure_parallelism


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000, seed: int = 0
) -> RuleEnsemble:
    """Train a model to predict ``labels.quality`` from the text alone.

    The model is fitted on a random sample of at most ``max_examples`` labeled documents, and only their features are
    collected to the driver. Labels other than 0 and 1, and labels with no matching document, are ignored. Duplicate
    labels count once, and conflicting labels are both kept. With no training examples, every text scores 0.5.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .select(doc_id(), F.col("quality").cast("int"))
        .distinct()
    )
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    matched_labels = valid_labels.join(docs.select(doc_id()), "doc_id", "left_semi")
    sampled_labels = materialize(
        matched_labels.orderBy(sample_key, "quality").limit(max_examples)
    )

    labeled_docs = ensure_parallelism(docs.select(doc_id(), "text")).join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    docs_with_stats = labeled_docs.withColumn(
        "statistics", text_statistics(docs.sparkSession, text_or_empty())
    )
    training_df = docs_with_stats.select(
        sample_key.alias("draw"), "quality", "statistics.*"
    )
    examples = training_df.orderBy(*training_df.columns).limit(max_examples).toArrow()
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(features, examples["quality"].to_numpy(), seed=seed)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, output_column: str = "score"
) -> DataFrame:
    """Add each row's probability of being high quality as ``output_column``, overwriting it if it exists.

    A null text is scored as an empty string, whose statistics are all 0. Only the ``text`` column is read.
    """
    stats_column = unique_column_name(docs, f"{output_column}_statistics")
    docs_with_stats = ensure_parallelism(docs).withColumn(
        stats_column, text_statistics(docs.sparkSession, text_or_empty())
    )
    return docs_with_stats.withColumn(
        output_column, model.probability(F.col(stats_column))
    ).drop(stats_column)


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, leaving the schema unchanged."""
    score_column = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, score_column)
        .where(F.col(score_column) >= threshold)
        .drop(score_column)
    )
