"""Read-only jobs over a stored dataset: lookups, searches, joins and reports.

Each job takes a session and a dataset folder, reads the tables it needs with
their declared schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonspark.operators import care, lookup, records, reports, spelling, trends
from taxonspark.plans.common import load


def _t(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    return load(spark, dataset_dir, name)[name]


# Lookups and searches


def families_by_id(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stored families named as parents by genus changes."""
    changes = _t(spark, dataset_dir, "taxon_changes").where(F.col("rank") == "genus")
    return lookup.rows_by_id(_t(spark, dataset_dir, "families"), changes, "parent_id")


def genera_by_id(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stored genera named as parents by species changes."""
    changes = _t(spark, dataset_dir, "taxon_changes").where(F.col("rank") == "species")
    return lookup.rows_by_id(_t(spark, dataset_dir, "genera"), changes, "parent_id")


def species_by_id(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stored species named by context requests."""
    return lookup.rows_by_id(_t(spark, dataset_dir, "species"), _t(spark, dataset_dir, "context_requests"), "plant_id")


def families_by_name(spark: SparkSession, dataset_dir: str, term: str = "ACEAE") -> DataFrame:
    return lookup.families_by_name(_t(spark, dataset_dir, "families"), term)


def species_by_name(spark: SparkSession, dataset_dir: str, term: str = "ENS") -> DataFrame:
    return lookup.species_by_name(_t(spark, dataset_dir, "species"), term)


def genera_by_family(spark: SparkSession, dataset_dir: str) -> DataFrame:
    t = load(spark, dataset_dir, "families", "genera")
    return lookup.genera_by_family(t["families"], t["genera"])


def search_species(spark: SparkSession, dataset_dir: str, term: str = "a %ica") -> DataFrame:
    t = load(spark, dataset_dir, "species", "genera")
    return lookup.search_species(t["species"], t["genera"], term)


def search_taxa(spark: SparkSession, dataset_dir: str, term: str = "ION") -> DataFrame:
    t = load(spark, dataset_dir, "families", "genera", "species")
    return lookup.search_taxa(t["families"], t["genera"], t["species"], term)


def order_by_name(spark: SparkSession, dataset_dir: str) -> DataFrame:
    t = load(spark, dataset_dir, "families", "genera")
    return lookup.order_by_name(t["families"], t["genera"])


def name_matches(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stored families whose names contain each proposed new family name."""
    t = load(spark, dataset_dir, "taxon_changes", "families")
    terms = t["taxon_changes"].where((F.col("rank") == "family") & (F.col("op") == "insert")).select(
        F.col("name").alias("term")
    )
    return lookup.name_matches_families(terms, t["families"])


# Hierarchy


# Records


def species_attributes(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return records.species_attributes(_t(spark, dataset_dir, "species"))


def set_conservation_status(spark: SparkSession, dataset_dir: str) -> DataFrame:
    t = load(spark, dataset_dir, "taxon_changes", "species")
    return records.set_conservation_status(t["taxon_changes"], t["species"])


# Reports


def specimen_summary(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return reports.specimen_summary(_t(spark, dataset_dir, "specimens"))


def collector_activity(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return reports.collector_activity(_t(spark, dataset_dir, "specimens"))


def cultivator_activity(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return reports.cultivator_activity(_t(spark, dataset_dir, "cultivation_records"))


def daily_environment_summary(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return reports.daily_environment_summary(_t(spark, dataset_dir, "environments"))


def specimens_per_decade(spark: SparkSession, dataset_dir: str) -> DataFrame:
    t = load(spark, dataset_dir, "specimens", "species", "genera", "families")
    return reports.specimens_per_decade(t["specimens"], t["species"], t["genera"], t["families"])


def approx_collectors_per_family(spark: SparkSession, dataset_dir: str) -> DataFrame:
    t = load(spark, dataset_dir, "specimens", "species", "genera", "families")
    return reports.approx_collectors_per_family(t["specimens"], t["species"], t["genera"], t["families"])


def approx_reading_quantiles(spark: SparkSession, dataset_dir: str) -> DataFrame:
    t = load(spark, dataset_dir, "cultivation_records", "environments")
    return reports.approx_reading_quantiles(t["cultivation_records"], t["environments"])


def environment_by_stage(spark: SparkSession, dataset_dir: str) -> DataFrame:
    t = load(spark, dataset_dir, "cultivation_records", "environments")
    return reports.environment_by_stage(t["cultivation_records"], t["environments"])


def top_species_by_records(spark: SparkSession, dataset_dir: str, k: int = 20) -> DataFrame:
    t = load(spark, dataset_dir, "cultivation_records", "species")
    return reports.top_species_by_records(t["cultivation_records"], t["species"], k)


# Cultivation history


# Care


def plant_context(spark: SparkSession, dataset_dir: str) -> DataFrame:
    t = load(spark, dataset_dir, "species", "cultivation_records")
    return care.plant_context(t["species"], t["cultivation_records"])


def care_recommendations(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return care.care_recommendations(_t(spark, dataset_dir, "cultivation_records"))


def request_recommendations(spark: SparkSession, dataset_dir: str) -> DataFrame:
    t = load(spark, dataset_dir, "context_requests", "species", "cultivation_records")
    return care.request_recommendations(t["context_requests"], t["species"], t["cultivation_records"])


def knowledge_search(spark: SparkSession, dataset_dir: str) -> DataFrame:
    t = load(spark, dataset_dir, "context_requests", "cultivation_records")
    return care.knowledge_search(t["context_requests"], t["cultivation_records"])


def care_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    t = load(spark, dataset_dir, "context_requests", "species", "cultivation_records")
    return care.care_report(t["context_requests"], t["species"], t["cultivation_records"])


def nomenclature_audit(spark: SparkSession, dataset_dir: str) -> DataFrame:
    t = load(spark, dataset_dir, "families", "genera", "species")
    return reports.nomenclature_audit(t["families"], t["genera"], t["species"])


def sensor_faults(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Environment readings outside their physical range, one row per reading and column."""
    return reports.sensor_faults(_t(spark, dataset_dir, "environments"))


def status_history(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Changes of conservation status per species across its assessments, oldest first."""
    return reports.status_history(_t(spark, dataset_dir, "conservation_assessments"))


def closest_names(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The stored name closest to each new taxon's, to catch misspellings and taxa that are stored already."""
    t = load(spark, dataset_dir, "taxon_changes", "families", "genera", "species")
    return spelling.closest_names(t["taxon_changes"], t["families"], t["genera"], t["species"])


# Trends


def phenology_shift(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Whether each species reaches its growth stages earlier or later as the years go by."""
    return trends.phenology_shift(_t(spark, dataset_dir, "cultivation_records"))


def red_list_index(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """How close each family's assessed species are to extinction, year by year."""
    t = load(spark, dataset_dir, "conservation_assessments", "species", "genera", "families")
    return trends.red_list_index(t["conservation_assessments"], t["species"], t["genera"], t["families"])


def backfilled_readings(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Readings and cultivation records that reached the store over a week after they were recorded, per day."""
    t = load(spark, dataset_dir, "arrivals", "environments", "cultivation_records")
    return trends.backfilled(t.pop("arrivals"), t)
