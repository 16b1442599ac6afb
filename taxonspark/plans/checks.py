"""Jobs that report rule violations in a stored dataset; they never change it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxonspark.operators import integrity
from taxonspark.plans.common import load
from taxonspark.schemas import DOMAIN_TABLES


def duplicate_ids(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Ids that occur in more than one row of a domain table."""
    return integrity.duplicate_ids(load(spark, dataset_dir, *DOMAIN_TABLES))


def missing_required(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Rows lacking a required field, one row per missing column."""
    return integrity.missing_required(load(spark, dataset_dir, *DOMAIN_TABLES))


def orphans(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Child rows whose parent id matches no parent row."""
    return integrity.orphans(load(spark, dataset_dir, *DOMAIN_TABLES))


def blocked_deletes(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Requested deletes that children would block."""
    t = load(spark, dataset_dir, "taxon_changes", "genera", "species", "specimens", "cultivation_records")
    return integrity.blocked_deletes(t.pop("taxon_changes"), t)


def invalid_ids(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Id values that are not UUIDs in any accepted spelling."""
    return integrity.invalid_ids(load(spark, dataset_dir, *DOMAIN_TABLES, "taxon_changes"))


def invalid_stages(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Growth stages that are not one of the eight."""
    return integrity.invalid_stages(load(spark, dataset_dir, "cultivation_records")["cultivation_records"])
