"""Validation and batch-quality jobs over harvested landing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarlake.operators import quality, validation
from scholarlake.operators.export import normalize_null_tokens as normalize_tokens
from scholarlake.operators.storage import overwrite_table
from scholarlake.plans.common import table
from scholarlake.session import new_work_dir


def harvested(spark: SparkSession, root: str) -> DataFrame:
    """The stored ``harvested_papers`` landing table."""
    return table(spark, root, "harvested_papers")


def validate_papers(spark: SparkSession, root: str, on_invalid: str = "drop") -> DataFrame:
    """Landing records that pass strict validation, typed and normalised."""
    return validation.validate_papers(harvested(spark, root), on_invalid)


def validation_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine table of rejected records and return it."""
    rejects = validation.validation_rejects(harvested(spark, root))
    return overwrite_table(rejects, f"{new_work_dir(spark, 'quarantine')}/validation_rejects")


def validate_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Strictly valid records that also meet the id, title and abstract length limits."""
    return validation.validate_lengths(harvested(spark, root))


def validation_dropout(spark: SparkSession, root: str, threshold: float = 15.0) -> DataFrame:
    """Per batch: records dropped by strict validation, flagged above ``threshold`` percent."""
    return validation.validation_dropout(harvested(spark, root), threshold)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per record: the lenient check's verdict, first failure wins."""
    return quality.quality_verdicts(harvested(spark, root))


def quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: counters, validation rate and quality level under the lenient check."""
    return quality.quality_metrics(harvested(spark, root))


def quality_field_issues(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: rejected records by issue kind and field."""
    return quality.quality_field_issues(harvested(spark, root))


def quality_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: rejected records by error message."""
    return quality.quality_error_counts(harvested(spark, root))


def duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: repeated ids, how many and the first five."""
    return quality.duplicate_records(harvested(spark, root))


def quality_alerts(spark: SparkSession, root: str, critical: float = 80, warning: float = 95,
                   max_duplicates: int = 5) -> DataFrame:
    """At most one threshold alert per batch."""
    return quality.quality_alerts(quality.quality_metrics(harvested(spark, root)), critical, warning,
                                  max_duplicates)


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store the per-batch quality report and return it."""
    report = quality.quality_summary(harvested(spark, root))
    return overwrite_table(report, f"{new_work_dir(spark, 'quality')}/quality_summary", order=["batch_id"])


def quality_score(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: valid percentage less duplicate and format penalties, in 0..1, and health."""
    return quality.quality_score(harvested(spark, root))


def normalize_null_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Landing records with textual null tokens turned into nulls."""
    return normalize_tokens(harvested(spark, root))
