"""Declared schemas and key specs of the domain tables.

Every table is read with one of these schemas and never inferred. The specs
name each table's required columns and its link to a parent table, so the
checks and writes are written once and applied to every rank.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FAMILIES = _schema(("id", StringType()), ("name", StringType()), ("authority", StringType()))

GENERA = _schema(
    ("id", StringType()),
    ("family_id", StringType()),
    ("name", StringType()),
    ("authority", StringType()),
)

SPECIES = _schema(
    ("id", StringType()),
    ("genus_id", StringType()),
    ("specific_epithet", StringType()),
    ("authority", StringType()),
    ("publication_year", IntegerType()),
    ("conservation_status", StringType()),
)

SPECIMENS = _schema(
    ("id", StringType()),
    ("species_id", StringType()),
    ("collector", StringType()),
    ("collection_date", StringType()),
    ("location", StringType()),
    ("notes", StringType()),
)

ENVIRONMENTS = _schema(
    ("id", StringType()),
    ("temperature_celsius", FloatType()),
    ("humidity_percent", FloatType()),
    ("ph_level", FloatType()),
    ("light_hours", FloatType()),
    ("co2_ppm", IntegerType()),
    ("recorded_at", TimestampType()),
)

CULTIVATION_RECORDS = _schema(
    ("id", StringType()),
    ("species_id", StringType()),
    ("growth_stage", StringType()),
    ("environment_id", StringType()),
    ("notes", StringType()),
    ("photos", ArrayType(StringType(), True)),
    ("recorded_at", TimestampType()),
    ("cultivator", StringType()),
)

TAXON_CHANGES = _schema(
    ("seq", LongType()),
    ("rank", StringType()),
    ("op", StringType()),
    ("id", StringType()),
    ("parent_id", StringType()),
    ("name", StringType()),
    ("authority", StringType()),
    ("publication_year", IntegerType()),
    ("conservation_status", StringType()),
    ("submitted_at", TimestampType()),
)

CONSERVATION_ASSESSMENTS = _schema(
    ("seq", LongType()),
    ("species_id", StringType()),
    ("status", StringType()),
    ("assessed_at", TimestampType()),
    ("assessor", StringType()),
)

CONTEXT_REQUESTS = _schema(
    ("request_id", LongType()),
    ("plant_id", StringType()),
    ("query", StringType()),
    ("include_cultivation_history", BooleanType()),
    ("include_species_data", BooleanType()),
    ("max_documents", LongType()),
    ("max_tokens", LongType()),
)

ARRIVALS = _schema(
    ("arrival_id", LongType()),
    ("table_name", StringType()),
    ("row_id", StringType()),
    ("received_at", TimestampType()),
)

SCHEMAS: dict[str, StructType] = {
    "families": FAMILIES,
    "genera": GENERA,
    "species": SPECIES,
    "specimens": SPECIMENS,
    "environments": ENVIRONMENTS,
    "cultivation_records": CULTIVATION_RECORDS,
    "taxon_changes": TAXON_CHANGES,
    "conservation_assessments": CONSERVATION_ASSESSMENTS,
    "context_requests": CONTEXT_REQUESTS,
    "arrivals": ARRIVALS,
}

# The six stored domain tables, parents before children.
DOMAIN_TABLES = ("families", "genera", "species", "specimens", "environments", "cultivation_records")

# The eight growth stages a cultivation record may hold, matched exactly.
GROWTH_STAGES = ("Seed", "Germination", "Seedling", "Vegetative", "Flowering", "Harvest", "Drying", "Curing")


@dataclass(frozen=True)
class Link:
    """A foreign key: ``column`` of a child table refers to ``parent.id``."""

    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    required: tuple[str, ...]
    links: tuple[Link, ...] = ()
    name_column: str | None = None


SPECS: dict[str, TableSpec] = {
    "families": TableSpec("families", ("id", "name"), (), "name"),
    "genera": TableSpec("genera", ("id", "family_id", "name"), (Link("family_id", "families"),), "name"),
    "species": TableSpec(
        "species", ("id", "genus_id", "specific_epithet"), (Link("genus_id", "genera"),), "specific_epithet"
    ),
    "specimens": TableSpec("specimens", ("id", "species_id"), (Link("species_id", "species"),)),
    "environments": TableSpec("environments", ("id", "recorded_at")),
    "cultivation_records": TableSpec(
        "cultivation_records",
        ("id", "species_id", "growth_stage", "photos", "recorded_at", "cultivator"),
        (Link("environment_id", "environments"),),
    ),
}

# Taxon ranks as they appear in change batches, with their table, parent rank,
# the table column the change's parent_id fills, and the column its name fills.
RANK_TABLE = {"family": "families", "genus": "genera", "species": "species"}
RANK_PARENT = {"family": None, "genus": "family", "species": "genus"}
RANK_PARENT_COLUMN = {"family": None, "genus": "family_id", "species": "genus_id"}
RANK_NAME_COLUMN = {"family": "name", "genus": "name", "species": "specific_epithet"}
