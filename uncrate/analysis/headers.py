"""Typed column extraction, schema profiling and change tracking for header documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncrate import tags
from uncrate.functions import elements, header
from uncrate.operators.ordering import with_group_position
from uncrate.operators.skew import balanced_join

_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][-+.0-9Ee]*+|[^"0-9-]++'


def _null_if_empty(values: Column) -> Column:
    return F.nullif(values, F.array())


def extract_typed_columns(catalog: DataFrame) -> DataFrame:
    """Extract commonly queried tags as typed columns, one row per input row; missing or invalid values become null."""
    return header.with_header(catalog).select(
        "rowid",
        "path",
        header.text(tags.INSTANCE_UID).alias("instance_uid"),
        header.text(tags.MODALITY).alias("modality"),
        header.date(tags.STUDY_DATE).alias("study_date"),
        header.get_person_name(tags.PATIENT_NAME).alias("patient_name"),
        header.get_integer(tags.INSTANCE_NUMBER).alias("instance_number"),
        header.number(tags.SLICE_THICKNESS).alias("slice_thickness"),
        _null_if_empty(header.texts(tags.IMAGE_TYPE)).alias("image_type"),
        _null_if_empty(header.numbers(tags.PIXEL_SPACING)).alias("pixel_spacing"),
        header.text(tags.REFERENCED_IMAGES, tags.REFERENCED_INSTANCE_UID).alias(
            "referenced_uid"
        ),
    )


def with_spot_check_columns(df: DataFrame) -> DataFrame:
    """Add ``hash``, ``patient_name`` and ``comments``, the values most likely to reveal text corruption after a rewrite."""
    return header.with_header(df).select(
        *df.columns,
        F.nullif(header.fingerprint(), F.lit("")).alias("hash"),
        F.nullif(header.get_person_name(tags.PATIENT_NAME), F.lit("")).alias(
            "patient_name"
        ),
        F.nullif(header.text(tags.IMAGE_COMMENTS), F.lit("")).alias("comments"),
    )


def profile_tags(catalog: DataFrame) -> DataFrame:
    """Profile every tag at every nesting level: how often it is present or empty, and its maximum value count."""

    def build_occurrences(
        parents: Column, element_map: Column, counts_row: bool, counts_element: bool
    ) -> Column:
        def to_occurrence(entry: Column) -> Column:
            element = entry["value"]
            n_values = F.coalesce(
                F.array_size(element["Value"]),
                element["InlineBinary"].isNotNull().cast("int"),
            )
            return F.struct(
                F.when(element.isNotNull(), F.concat(parents, entry["key"])).alias(
                    "tag_path"
                ),
                element["vr"].alias("vr"),
                F.lit(counts_row).alias("counts_row"),
                F.when(F.lit(counts_element), n_values).alias("n_values"),
            )

        return F.coalesce(
            F.transform(F.map_entries(element_map), to_occurrence), F.array()
        )

    def build_nested_occurrences(**count_flags: bool) -> Column:
        return F.flatten(
            F.transform(
                "items",
                lambda item: build_occurrences(
                    item["parents"], item["elements"], **count_flags
                ),
            )
        )

    # A top-level tag occurs once per row, but a nested tag occurs once per item, so its rows are counted separately.
    all_occurrences = F.concat(
        build_occurrences(
            F.lit(""), F.col("elements"), counts_row=True, counts_element=True
        ),
        build_nested_occurrences(counts_row=False, counts_element=True),
        F.array_distinct(
            build_nested_occurrences(counts_row=True, counts_element=False)
        ),
    )
    occurrence_rows = elements.with_items(header.filter_parsable(catalog)).select(
        F.inline(all_occurrences)
    )
    return (
        occurrence_rows.dropna(subset="tag_path")
        .groupBy("tag_path", "vr")
        .agg(
            F.count_if("counts_row").alias("n_rows"),
            F.count("n_values").alias("n_elements"),
            F.count_if(F.col("n_values") == 0).alias("n_empty"),
            F.max("n_values").alias("max_values"),
        )
    )


def build_change_log(catalog: DataFrame) -> DataFrame:
    """List the top-level keys that were ``added``, ``removed`` or ``changed`` each time a path was reloaded.

    Most paths are loaded once. They are filtered out using only the path column, so their headers are neither parsed
    nor shuffled.
    """
    reloaded_paths = (
        catalog.groupBy("path").count().filter(F.col("count") > 1).select("path")
    )
    versions = (
        header.filter_parsable(
            balanced_join(catalog, reloaded_paths, "path", "left_semi")
        )
        .select("path", "ingested_at", "rowid", "meta")
        .distinct()
    )
    value_pairs = F.map_zip_with(
        _json_by_key(F.col("previous.meta")),
        _json_by_key(F.col("meta")),
        lambda _, before, after: F.struct(before.alias("old"), after.alias("new")),
    )
    old, new = F.col("value.old"), F.col("value.new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        with_group_position(
            versions, ["path"], ["ingested_at", "rowid", "meta"], previous=["meta"]
        )
        .filter(F.col("meta") != F.col("previous.meta"))
        .select(
            "path",
            "ingested_at",
            "rowid",
            F.explode(value_pairs).alias("header_key", "value"),
        )
        .filter(
            ~old.eqNullSafe(new)
            & ~_normalize_json_tokens(old).eqNullSafe(_normalize_json_tokens(new))
        )
        .select(
            "path", "ingested_at", "rowid", "header_key", change_type.alias("change")
        )
    )


def _json_by_key(meta: Column) -> Column:
    """Map each top-level key to its value as Spark-serialized JSON, normalizing whitespace, key order and escapes."""
    values = F.parse_json(header.hash_bulk_data(meta)).cast("map<string, variant>")
    return F.transform_values(
        values, lambda _, value: F.coalesce(F.to_json(value), F.lit("null"))
    )


def _normalize_json_tokens(json_text: Column) -> Column:
    """Tokenize JSON text and canonicalize its numbers; the decimal cast keeps large integers distinct."""

    def normalize_token(token: Column) -> Column:
        number = F.concat_ws(
            "|", token.cast("double") + 0.0, token.try_cast("decimal(38,0)")
        )
        return F.when(token.rlike(r"\A-?[0-9]"), number).otherwise(token)

    return F.transform(
        F.regexp_extract_all(json_text, F.lit(_JSON_TOKEN), 0), normalize_token
    )
