"""Expected-result SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant lives beside the query's code; this module only gathers them.
Queries whose result SQL cannot state simply (cleaning through VARIANT, brand
repair, ordered merges) have no entry and are tested on hand-made rows instead.
"""

from __future__ import annotations

from vitrine.operators import profiling, validate
from vitrine.sources import manifest


def oracle_sql() -> dict[str, str]:
    return {
        "source_manifest": manifest.SOURCE_MANIFEST_SQL,
        "profile_stock_flag": profiling.PROFILE_STOCK_FLAG_SQL,
        "profile_crawl_months": profiling.PROFILE_CRAWL_MONTHS_SQL,
        "profile_text_lengths": profiling.PROFILE_TEXT_LENGTHS_SQL,
        "profile_fields": profiling.PROFILE_FIELDS_SQL,
        "profile_categoricals": profiling.PROFILE_CATEGORICALS_SQL,
        "profile_invalid_values": profiling.PROFILE_INVALID_VALUES_SQL,
        "profile_discount_consistency": profiling.PROFILE_DISCOUNT_CONSISTENCY_SQL,
        "brand_seller_evidence": profiling.BRAND_SELLER_EVIDENCE_SQL,
        "validate_records": validate.VALIDATE_RECORDS_SQL,
        "quarantine_rejects": validate.QUARANTINE_REJECTS_SQL,
    }
