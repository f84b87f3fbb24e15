"""Federal source: logged responses from a paginated API.

A response is a valid *page* if it has status 200 and its body is a JSON object with a `results`
array. The objects in that array are the records.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, posexplode_outer, when

from docketry.functions import json_text, variants


def describe_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each response body with its pagination metadata.

    `record_count` is null unless the response is a valid page. `next_url` links to the next page,
    and `announced` is the total record count that the API reports across all pages.
    """
    page = col("page")
    return _with_parsed_page(responses_df, "results", "next", "count").select(
        *[column for column in responses_df.columns if column != "body"],
        variants.object_count(page["results"]).cast("long").alias("record_count"),
        variants.non_empty_string(page["next"]).alias("next_url"),
        variants.integer_value(page["count"]).alias("announced"),
    )


def explode_page_items(responses_df: DataFrame) -> DataFrame:
    """Explode pages into one row per item; an invalid response yields one row with `item_no` -1.

    Valid records have their JSON text in `line` and a null `reason`. Rejected rows have the reason
    'timeout', 'http_error', 'bad_body' or 'bad_item'.
    """
    results = json_text.nullify_non_objects(json_text.items_under("body", "results"))
    items = when(col("page").isNotNull(), results)
    reason = (
        when(col("status").isNull(), "timeout")
        .when(col("status") != 200, "http_error")
        .when(col("pos").isNull(), "bad_body")
        .when(col("line").isNull(), "bad_item")
    )
    return (
        json_text.with_parsed_columns(_with_parsed_page(responses_df), items=items)
        .where(~array_size("items").eqNullSafe(0))
        .select(
            "response_id",
            "court",
            "status",
            posexplode_outer("items").alias("pos", "line"),
        )
        .select(
            "response_id",
            "court",
            coalesce("pos", lit(-1)).alias("item_no"),
            reason.alias("reason"),
            "line",
        )
    )


def page_rejects(responses_df: DataFrame) -> DataFrame:
    """Return the rejected responses and items as (response_id, court, item_no, reason)."""
    return (
        explode_page_items(responses_df).where(col("reason").isNotNull()).drop("line")
    )


def _with_parsed_page(responses_df: DataFrame, *keys: str) -> DataFrame:
    page = when(col("status") == 200, json_text.parse_object(col("body"), keys))
    return json_text.with_parsed_columns(responses_df, page=page)
