"""DuckDB SQL equivalents of the gateway ingestion jobs."""

from estate_analytics import entities
from estate_analytics.sources.json_pages_sql import PAGES, latest_records_sql

GATEWAY_PAGE_SCAN = f"""
select file_id, entity,
       case when body is null then 'missing' when not is_readable then 'invalid'
            when len(elements) = 0 then 'empty' else 'ok' end as status,
       if(is_readable, len(elements), 0) as records
from {PAGES} where channel = 'gateway'
"""

GATEWAY_FEEDBACK_INGEST = latest_records_sql(entities.FEEDBACK)
GATEWAY_PRICE_HISTORY_INGEST = latest_records_sql(entities.PRICE_HISTORY)
GATEWAY_MARKET_INGEST = latest_records_sql(entities.MARKET_INSIGHTS)
GATEWAY_REVIEWS_INGEST = latest_records_sql(entities.REVIEWS)
