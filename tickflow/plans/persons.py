"""Jobs over the person topic and the person table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import tables
from tickflow.operators import persons
from tickflow.session import new_namespace, new_run_dir
from tickflow.sources.files import read_landed

APPROX_RSD = 0.01


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return persons.decoded_persons(read_landed(spark, data_dir, "person_messages"))


def latest_person_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest record per full name, with its source position."""
    return persons.latest_per_name(_decoded(spark, data_dir))


def person_field_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-rule problems of every person record."""
    return persons.person_field_validation(_decoded(spark, data_dir))


def person_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person keys that differ only in case, surrounding space or Unicode form."""
    return persons.person_name_variants(_decoded(spark, data_dir), read_landed(spark, data_dir, "person_store")).select(
        "folded", "variants", "count"
    )


def person_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons per country in the person table after merging the topic."""
    merged = persons.merge_persons(read_landed(spark, data_dir, "person_store"), _decoded(spark, data_dir))
    return persons.person_country_counts(merged)


def approx_distinct_persons_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct names per country on the person topic."""
    usable = persons.usable_persons(_decoded(spark, data_dir))
    return usable.groupBy("country").agg(F.approx_count_distinct("full_name", APPROX_RSD).alias("persons"))


def person_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each person with the time it was valid, in a table keyed by name and version."""
    table = f"`{new_namespace('person_history')}`.`person_history`"
    tables.create_namespace(spark, table.split("`")[1], new_run_dir(spark, "person-history"))
    versions = persons.person_versions(_decoded(spark, data_dir))
    tables.create_keyed_table(spark, table, versions.schema, key=("full_name", "version"))
    tables.write_batch(versions, table, "history", 0)
    return tables.scan_table(spark, table)
