"""DuckDB reference SQL for the request stream's final change log, the same as the batch merge's."""

from estate_analytics.plans.gateway_upserts_sql import GATEWAY_REQUESTS_UPSERT

STREAM_REQUESTS_UPSERT = GATEWAY_REQUESTS_UPSERT
