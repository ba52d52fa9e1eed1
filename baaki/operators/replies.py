"""Stored replies of a hosted language model, taken apart as a table job.

No network call is made: replies are rows already stored. The answer text
sits at ``candidates[0].content.parts[0].text``; a search answer embeds a
JSON object with ``query_type``, ``sql_query`` and ``explanation``, found
between the first ``{`` and the last ``}`` of the text.

JSON is parsed into Spark's VARIANT type, whose type inspection tells a
string member from a number or object. Whether a text is exactly one JSON
value (nothing trailing) is checked by wrapping it in brackets and asking
for the array length, which is strict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANSWER_PATH = "$.candidates[0].content.parts[0].text"
QUERY_MEMBERS = ("query_type", "sql_query", "explanation")


def is_single_json_value(text: Column) -> Column:
    """Whether a text is exactly one JSON value, with nothing after it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def string_at(value: Column, path: str) -> Column:
    """The string at ``path`` of a variant; null when absent or not a string."""
    kind = F.schema_of_variant(F.variant_get(value, path, "variant"))
    return F.when(kind == "STRING", F.try_variant_get(value, path, "string"))


def extract_model_replies(replies: DataFrame) -> DataFrame:
    """Text, error, query members and display text of each stored reply.

    A member name may come twice in an object; the last one counts. The session
    is set to accept such JSON.
    """
    replies.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col("body")
    parsed_body = F.when(is_single_json_value(body), F.try_parse_json(body))
    text = F.when(F.col("status_code") == 200, string_at(parsed_body, ANSWER_PATH))
    rows = replies.select("reply_id", "request_id", "status_code", text.alias("text"))
    error = (
        F.when(F.col("text").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("status_code") != 200, F.concat(F.lit("http_"), F.col("status_code").cast("string")))
        .otherwise(F.lit("no_candidate"))
    )
    embedded = F.regexp_extract("text", r"(?s)\{.*\}", 0)
    valid = is_single_json_value(embedded) & (embedded != "")
    obj = F.when(valid, F.try_parse_json(embedded))
    obj = F.when(F.schema_of_variant(obj).startswith("OBJECT"), obj)
    bold = F.regexp_replace("text", r"\*\*([^\n]*?)\*\*", "<b>$1</b>")
    display = F.replace(bold, F.lit("\n"), F.lit("<br>"))
    return rows.select(
        "reply_id",
        "request_id",
        "text",
        error.alias("error"),
        *[string_at(obj, f"$.{m}").alias(m) for m in QUERY_MEMBERS],
        display.alias("display"),
    )


EXTRACT_MODEL_REPLIES_SQL = r"""
WITH t AS (
  SELECT reply_id, request_id, status_code,
         CASE WHEN status_code = 200 AND body IS NOT NULL AND json_valid(body)
                   AND json_type(body, '$.candidates[0].content.parts[0].text') = 'VARCHAR'
              THEN json_extract_string(body, '$.candidates[0].content.parts[0].text') END AS text
  FROM model_replies),
o AS (
  SELECT *, CASE WHEN regexp_extract(text, '(?s)\{.*\}') <> '' AND json_valid(regexp_extract(text, '(?s)\{.*\}'))
                      AND json_type(regexp_extract(text, '(?s)\{.*\}')) = 'OBJECT'
                 THEN regexp_extract(text, '(?s)\{.*\}') END AS obj
  FROM t)
SELECT reply_id, request_id, text,
       CASE WHEN text IS NOT NULL THEN NULL WHEN status_code <> 200 THEN 'http_' || status_code ELSE 'no_candidate' END AS error,
       CASE WHEN json_type(obj, '$.query_type') = 'VARCHAR' THEN json_extract_string(obj, '$.query_type') END AS query_type,
       CASE WHEN json_type(obj, '$.sql_query') = 'VARCHAR' THEN json_extract_string(obj, '$.sql_query') END AS sql_query,
       CASE WHEN json_type(obj, '$.explanation') = 'VARCHAR' THEN json_extract_string(obj, '$.explanation') END AS explanation,
       replace(regexp_replace(text, '\*\*([^\n]*?)\*\*', '<b>\1</b>', 'g'), chr(10), '<br>') AS display
FROM o
"""
