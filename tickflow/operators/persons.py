"""Person topic and person table: decode, merge by name, validate, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.common import epoch_ms
from tickflow.functions.persons import MAX_TEXT, decode_person, fold_name, person_problems
from tickflow.operators.ordered import BUCKET, ROWS_PER_BUCKET, with_preceding, with_time_buckets
from tickflow.operators.positions import distinct_positions
from tickflow.schemas import PERSON_FIELDS, PERSON_TEXT_FIELDS, POSITION
from tickflow.session import materialize

ORDER = ("timestamp", "partition", "offset")


def decoded_persons(records: DataFrame) -> DataFrame:
    """One row per distinct position: position, broker time, the nine fields and `is_object`."""
    return distinct_positions(records).select(*POSITION, "timestamp", decode_person("value").alias("_p")).select(
        *POSITION, "timestamp", "_p.*"
    )


def usable_persons(decoded: DataFrame) -> DataFrame:
    """Records that can change the person table: JSON objects with a full_name."""
    return decoded.where(F.col("is_object") & F.col("full_name").isNotNull())


def quarantined_persons(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("is_object") | F.col("full_name").isNull())


def latest_per_name(decoded: DataFrame) -> DataFrame:
    """The latest usable record per full_name, by broker time, then partition, then offset.

    `max_by` is an aggregate, so a name repeated in a large share of the
    records is reduced map-side instead of being sorted in one task.
    """
    rec = F.struct(*[F.col(f) for f in PERSON_FIELDS[1:]], "partition", "offset")
    return (
        usable_persons(decoded)
        .groupBy("full_name")
        .agg(F.max_by(rec, F.struct(*ORDER)).alias("_r"))
        .select("full_name", "_r.*")
    )


def person_versions(decoded: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Every version of each person: (full_name, version, the other fields, valid_from, valid_to).

    A usable record starts a version if it is its name's first or differs from the
    record before it in any field; versions end where the next begins. A name's
    records are compared in buckets along time, so that one name may have any number.
    """
    key, fields = ["full_name"], list(PERSON_FIELDS[1:])
    timed = materialize(usable_persons(decoded).withColumn("_ms", epoch_ms("timestamp")), "usable-persons")
    scan = with_preceding(with_time_buckets(timed, key, "_ms", rows_per_bucket), key, ORDER, BUCKET, 1)
    before = F.lag(F.struct(*fields)).over(Window.partitionBy(*key, BUCKET).orderBy("_seq"))
    changed = scan.withColumn("_new", (F.col("_seq") == 1) | ~F.struct(*fields).eqNullSafe(before)).where("_new AND NOT _carry")
    starts = changed.select(*key, *fields, F.col("timestamp").alias("valid_from"), BUCKET, F.col("_seq").alias("_at"))
    starts = materialize(starts, "person-versions")
    numbered = with_preceding(starts, key, ["_at"], BUCKET, 0).withColumn("version", F.col("_seq").cast("int"))
    ends = numbered.select(*key, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return numbered.join(ends, [*key, "version"], "left").select(*key, "version", *fields, "valid_from", "valid_to")


def merge_persons(store: DataFrame, decoded: DataFrame) -> DataFrame:
    """The person table after the upsert: each name's latest record replaces the stored row."""
    latest = latest_per_name(decoded).select(*PERSON_FIELDS)
    kept = store.select(*PERSON_FIELDS).join(latest.select("full_name"), "full_name", "left_anti")
    return kept.unionByName(latest)


def person_country_counts(merged: DataFrame) -> DataFrame:
    return merged.groupBy("country").agg(
        F.count(F.lit(1)).alias("persons"), F.count("email").alias("with_email")
    )


def person_field_validation(decoded: DataFrame) -> DataFrame:
    problems = person_problems(F.struct(*[F.col(c) for c in (*PERSON_FIELDS, "is_object")]))
    return decoded.select("partition", "offset", "full_name", problems.alias("problems")).select(
        "partition", "offset", "full_name", (F.size("problems") == 0).alias("valid"), "problems"
    )


def person_name_variants(decoded: DataFrame, store: DataFrame) -> DataFrame:
    names = (
        usable_persons(decoded).select("full_name")
        .unionByName(store.where(F.col("full_name").isNotNull()).select("full_name"))
        .distinct()
    )
    return (
        names.withColumn("folded", fold_name("full_name"))
        .groupBy("folded")
        .agg(F.sort_array(F.collect_list("full_name")).alias("variants"))
        .withColumn("count", F.size("variants").cast("int"))
        .where(F.col("count") >= 2)
    )


def relational_rows(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded records into rows that fit the relational table and rejected ones.

    A row fits when it is an object, all nine fields are non-null and no
    text field is longer than the column limit; rejects keep their source
    position and are never truncated.
    """
    fits = F.col("is_object")
    for f in PERSON_FIELDS:
        fits = fits & F.col(f).isNotNull()
    for f in PERSON_TEXT_FIELDS:
        fits = fits & (F.length(f) <= MAX_TEXT)
    fits = F.coalesce(fits, F.lit(False))
    return decoded.where(fits), decoded.where(~fits)
