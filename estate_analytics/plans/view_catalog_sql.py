"""Row counts of the catalog views as of 2025-06-30, in DuckDB SQL."""

from estate_analytics.plans.layers_sql import (
    DEMAND_REPORT_VIEWS_PUBLISH,
    DEMAND_ROLAP_BUILD,
    FEDERATED_VIEWS_REFRESH,
)

VIEW_CATALOG_PUBLISH = " union all ".join(
    [DEMAND_REPORT_VIEWS_PUBLISH, DEMAND_ROLAP_BUILD, FEDERATED_VIEWS_REFRESH]
)
