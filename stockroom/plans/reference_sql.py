"""Independent DuckDB statements of what some queries return, used by the tests.

Each statement reads the raw tables registered as views under their own names
and sits beside the code of the query it checks; this module only gathers
them by query name.
"""

from stockroom.operators.audit import JOB_OUTAGES_SQL
from stockroom.operators.privacy import SETTLED_REQUESTS_SQL
from stockroom.operators.quality import QUALITY_CHECKS_SQL, ROW_SCORES_SQL
from stockroom.operators.stock_counts import SNAPSHOT_COMPARE_SQL, SPACE_BY_CATEGORY_SQL, STOCK_RECONCILIATION_SQL
from stockroom.plans.queries import CLUSTERED_MOVEMENTS_SQL, COMPACTED_ORDER_LINES_SQL
from stockroom.sources.tables import LANDED_ROW_COUNTS_SQL, LIVE_ORDERS_SQL, RETAINED_ROWS_SQL

REFERENCE_SQL: dict[str, str] = {
    "row_scores": ROW_SCORES_SQL,
    "quality_checks": QUALITY_CHECKS_SQL,
    "apply_retention": RETAINED_ROWS_SQL,
    "archive_orders": LIVE_ORDERS_SQL,
    "table_stats": LANDED_ROW_COUNTS_SQL,
    "compact_tables": COMPACTED_ORDER_LINES_SQL,
    "inventory_snapshot_compare": SNAPSHOT_COMPARE_SQL,
    "stock_reconciliation": STOCK_RECONCILIATION_SQL,
    "space_by_category": SPACE_BY_CATEGORY_SQL,
    "job_outages": JOB_OUTAGES_SQL,
    "erasure_intake": SETTLED_REQUESTS_SQL,
    "cluster_tables": CLUSTERED_MOVEMENTS_SQL,
}
