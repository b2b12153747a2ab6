"""Record validation: hard rejects with the first failing reason, soft flags on the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import is_blank
from vitrine.functions.variant import as_string, field, is_array, is_present

NOT_OBJECT = "record is not a JSON object"
MISSING_FIELD = "one or more required fields missing or empty"
DETAILS_NOT_ARRAY = "product_details is not a JSON array"
REASONS = [NOT_OBJECT, MISSING_FIELD, DETAILS_NOT_ARRAY]
REQUIRED = ["_id", "pid", "category"]
VALIDATION_COLUMNS = ["reason", "accepted", "title_missing", "crawled_at_missing", "images_not_list", "out_of_stock_not_bool"]


def blank_field(name: str) -> Column:
    """Absent, JSON null, not a string, or only white space."""
    return is_blank(as_string(field("v", name)))


def add_validation(records: DataFrame) -> DataFrame:
    """Adds accepted, reason and the four soft flags to parsed records (`v`, `json_type`)."""
    is_obj = F.col("json_type") == "object"
    missing = blank_field(REQUIRED[0])
    for name in REQUIRED[1:]:
        missing = missing | blank_field(name)
    details_ok = is_array(field("v", "product_details"))
    reason = (
        F.when(~is_obj, F.lit(NOT_OBJECT))
        .when(missing, F.lit(MISSING_FIELD))
        .when(~details_ok, F.lit(DETAILS_NOT_ARRAY))
    )
    out = records.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    acc = F.col("accepted")
    stock = field("v", "out_of_stock")
    stock_is_bool = is_present(stock) & (F.schema_of_variant(stock) == "BOOLEAN")
    return out.withColumns(
        {
            "title_missing": acc & blank_field("title"),
            "crawled_at_missing": acc & blank_field("crawled_at"),
            "images_not_list": acc & ~is_array(field("v", "images")),
            "out_of_stock_not_bool": acc & ~stock_is_bool,
        }
    )


def validation_result(validated: DataFrame) -> DataFrame:
    return validated.select(
        "src_file", "line_no", "accepted", "reason",
        "title_missing", "crawled_at_missing", "images_not_list", "out_of_stock_not_bool",
    )


def rejects(validated: DataFrame) -> DataFrame:
    """Rejected records, untouched, with position and reason."""
    return validated.filter(~F.col("accepted")).select(
        "src_file", "line_no", "reason", F.col("body").alias("record")
    )


# Expected-result SQL (DuckDB) for validation; crawl_records is a view of the landing table.
# Unicode white space as one character class (NBSP included), for "blank" tests.
WS_CLASS = "[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0085}]"


def _blank_sql(field: str) -> str:
    x = f"json_extract(j, '$.{field}')"
    return (f"({x} IS NULL OR json_type({x}) <> 'VARCHAR' OR "
            f"length(regexp_replace(json_extract_string(j, '$.{field}'), '{WS_CLASS}', '', 'g')) = 0)")


_VALIDATED_SQL = f"""
WITH r AS (SELECT DISTINCT src_file, line_no, body FROM crawl_records),
p AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS pj FROM r),
t AS (SELECT *, coalesce(json_type(pj) = 'OBJECT', false) AS obj, CASE WHEN json_type(pj) = 'OBJECT' THEN pj END AS j FROM p),
v AS (
  SELECT src_file, line_no, body, j,
         CASE WHEN NOT obj THEN '{NOT_OBJECT}'
              WHEN {_blank_sql('_id')} OR {_blank_sql('pid')} OR {_blank_sql('category')} THEN '{MISSING_FIELD}'
              WHEN json_extract(j, '$.product_details') IS NULL
                   OR json_type(json_extract(j, '$.product_details')) <> 'ARRAY' THEN '{DETAILS_NOT_ARRAY}'
         END AS reason,
         obj
  FROM t)
"""

VALIDATE_RECORDS_SQL = _VALIDATED_SQL + f"""
SELECT src_file, line_no, reason IS NULL AS accepted, reason,
       reason IS NULL AND {_blank_sql('title')} AS title_missing,
       reason IS NULL AND {_blank_sql('crawled_at')} AS crawled_at_missing,
       reason IS NULL AND (json_extract(j, '$.images') IS NULL OR json_type(json_extract(j, '$.images')) <> 'ARRAY')
         AS images_not_list,
       reason IS NULL AND (json_extract(j, '$.out_of_stock') IS NULL
                           OR json_type(json_extract(j, '$.out_of_stock')) <> 'BOOLEAN') AS out_of_stock_not_bool
FROM v
"""

QUARANTINE_REJECTS_SQL = _VALIDATED_SQL + """
SELECT src_file, line_no, reason, body AS record FROM v WHERE reason IS NOT NULL
"""
