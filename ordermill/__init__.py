"""Order exports, lake maintenance and shop analytics on Apache Spark.

The top-level API covers the source-to-lake pipeline. Additional reports, audits, models and
streaming jobs are in the subpackages.
"""

from ordermill.lake.dataset import LakeDataset
from ordermill.lake.layout import partition_paths
from ordermill.lake.snapshots import (
    snapshot_manifest,
    write_daily_partitions,
    write_monthly_snapshots,
    write_parquet,
)
from ordermill.operators.curation import (
    clean_amounts,
    curate_orders,
    enrich_orders,
    filter_countries,
    label_order_size,
    tag_validity,
    valid_completed,
)
from ordermill.operators.extraction import recent_orders, with_customers
from ordermill.operators.summary import quality_metrics, summarize_orders
from ordermill.plans.daily_export import (
    ExportRequest,
    ExportResult,
    Outcome,
    export_orders,
    run_daily_export,
)
from ordermill.reports.customers import top_customers
from ordermill.reports.revenue import monthly_revenue
from ordermill.schemas import require_columns
from ordermill.sources.tables import read_shop, read_table

__all__ = [
    "ExportRequest",
    "ExportResult",
    "LakeDataset",
    "Outcome",
    "clean_amounts",
    "curate_orders",
    "enrich_orders",
    "export_orders",
    "filter_countries",
    "label_order_size",
    "monthly_revenue",
    "partition_paths",
    "quality_metrics",
    "read_shop",
    "read_table",
    "recent_orders",
    "require_columns",
    "run_daily_export",
    "snapshot_manifest",
    "summarize_orders",
    "tag_validity",
    "top_customers",
    "valid_completed",
    "with_customers",
    "write_daily_partitions",
    "write_monthly_snapshots",
    "write_parquet",
]
