"""Access the elements of a parsed header at any nesting depth, using per-row expressions that run in the JVM.

*Elements* are a map from tag to ``(vr, Value, InlineBinary)``, in which non-element keys map to null. The
items of ``Value`` are variants; read them with ``header.value_text`` and ``header.value_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncrate.functions import header
from uncrate.functions.columns import with_column_evaluated_once

_ELEMENT_SCHEMA = "struct<vr: string, Value: array<variant>, InlineBinary: binary>"
# The DICOM tag that marks the start of an item.
ITEM_TAG = "FFFEE000"

# Deep nesting is rare, so levels are expanded in increasing strides. Their total exceeds the 333 levels of
# sequences that Spark's JSON parser accepts; a deeper header fails the job at parse time.
_LEVELS_PER_STRIDE = (2, 4, 16, 320)


def top_level_elements() -> Column:
    """Return the top-level elements as a map keyed by tag."""
    return header.top_level_map(_ELEMENT_SCHEMA)


def _item_struct(parents: Column, elements: Column) -> Column:
    return F.struct(parents.alias("parents"), elements.alias("elements"))


def _child_items(parents: Column, elements: Column) -> Column:
    """Return the direct child items of all sequences in ``elements``."""

    def get_items(sequence: Column) -> Column:
        path = F.concat(parents, sequence["key"], F.lit("/"))
        return F.transform(
            sequence["value"]["Value"],
            lambda item: _item_struct(
                path, item.try_cast(f"map<string, {_ELEMENT_SCHEMA}>")
            ),
        )

    sequences = F.map_filter(
        elements,
        lambda _, element: (element["vr"] == "SQ") & element["Value"].isNotNull(),
    )
    return F.coalesce(
        F.flatten(F.transform(F.map_entries(sequences), get_items)), F.array()
    )


def _next_level(items: Column) -> Column:
    return F.flatten(
        F.transform(items, lambda item: _child_items(item["parents"], item["elements"]))
    )


def _flatten_levels(first_level: Column) -> Column:
    def build_state(visited: Column, level: Column) -> Column:
        return F.struct(visited.alias("done"), level.alias("level"))

    def expand_level(state: Column, _: Column) -> Column:
        return build_state(
            F.concat(state["done"], state["level"]), _next_level(state["level"])
        )

    def expand_stride(state: Column, n_levels: Column) -> Column:
        next_state = F.aggregate(F.sequence(F.lit(1), n_levels), state, expand_level)
        return F.when(F.array_size(state["level"]) == 0, state).otherwise(next_state)

    initial_state = build_state(first_level, _next_level(first_level))
    all_items = F.aggregate(
        F.lit(list(_LEVELS_PER_STRIDE)),
        initial_state,
        expand_stride,
        lambda state: state["done"],
    )
    return F.when(F.array_size(initial_state["level"]) == 0, first_level).otherwise(
        all_items
    )


def with_items(parsed_df: DataFrame, mentioning: str | None = None) -> DataFrame:
    """Add the top-level ``elements``, and ``items``: every sequence item at any depth, as ``(parents, elements)``.

    ``parents`` lists an item's enclosing tags, each followed by ``/``. Rows without the tag given in ``mentioning``
    may be left unexpanded.
    """
    should_expand = header.may_contain_tag(mentioning) if mentioning else F.lit(True)
    expanded_df = with_column_evaluated_once(
        parsed_df, "elements", F.when(should_expand, top_level_elements())
    )
    expanded_df = with_column_evaluated_once(
        expanded_df, "items", _child_items(F.lit(""), F.col("elements"))
    )
    return with_column_evaluated_once(
        expanded_df, "items", _flatten_levels(F.col("items"))
    )


def explode_elements(
    parsed_df: DataFrame, *keep_cols: str, item_rows: bool = False
) -> DataFrame:
    """Return one row per element at any depth, with ``keep_cols``, ``parents``, ``tag`` and the element's fields.

    If ``item_rows`` is true, also emit a row tagged ``ITEM_TAG`` for the image and for each of its sequence items.
    """
    entries = F.map_entries(
        F.map_filter("elements", lambda _, element: element.isNotNull())
    )
    if item_rows:
        item_entry = F.struct(
            F.lit(ITEM_TAG).alias("key"),
            F.lit(None).cast(_ELEMENT_SCHEMA).alias("value"),
        )
        entries = F.array_append(entries, item_entry)
    return (
        with_items(parsed_df)
        .select(
            *keep_cols,
            F.inline(
                F.array_append("items", _item_struct(F.lit(""), F.col("elements")))
            ),
        )
        .select(*keep_cols, "parents", F.inline(entries).alias("tag", "element"))
        .select(*keep_cols, "parents", "tag", "element.*")
    )
