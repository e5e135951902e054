"""Write-audit-publish quality gate for full extracts of the orders table."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.money import sum_or_zero
from fleetlake.operators.relational import flag_known
from fleetlake.plans.organize import organized_dataset
from fleetlake.schema import ORDERS
from fleetlake.sources.lake import Layer

AUDIT_FILE = "_audit.json"

# Maximum fraction of published orders missing from the extract, and of extract orders with no matching client.
DEFAULT_THRESHOLDS = {"lost_orders": Fraction(1, 100), "orphan_orders": Fraction(1, 10)}


@dataclass(frozen=True)
class AuditResult:
    """Audit metrics for an extract. If any check ``failed``, it is quarantined in ``held_in`` with this report."""

    order_count: int
    orphan_orders: int
    lost_orders: int
    failed: list[str]
    held_in: str | None


def audit_and_publish_orders(
    organization: Layer,
    extract: DataFrame,
    clients: DataFrame,
    thresholds: Mapping[str, Fraction] = DEFAULT_THRESHOLDS,
) -> AuditResult:
    """Organize raw orders into a staging directory, audit the staged files, then publish or quarantine them."""
    dataset = organized_dataset(ORDERS)
    organization.recover(ORDERS)
    staging_dir, staged_count = organization.stage(
        ORDERS, dataset.arrange(dataset.build(extract))
    )
    staged_df = organization.read_folder(staging_dir)

    orders_per_client = flag_known(
        staged_df.groupBy("cd_cliente").count(), clients, "cd_cliente", "known"
    )
    orphan_count = (
        orders_per_client.where(~F.col("known")).agg(sum_or_zero("count")).first()[0]
    )
    published_count = 0
    missing_count = 0
    if organization.has(ORDERS):
        published_df = organization.read(ORDERS)
        published_count = published_df.count()
        missing_count = published_df.join(staged_df, "nr_pedido", "left_anti").count()
    metrics = {
        "lost_orders": (missing_count, published_count),
        "orphan_orders": (orphan_count, staged_count),
    }
    failed_checks = [
        check
        for check, threshold in thresholds.items()
        if metrics[check][0] > threshold * metrics[check][1]
    ]

    quarantine_dir = (
        f"{organization.root}/_held/{staging_dir.rpartition('/')[2]}"
        if failed_checks
        else None
    )
    audit = AuditResult(
        staged_count, orphan_count, missing_count, failed_checks, quarantine_dir
    )
    organization.files.write_json(f"{staging_dir}/{AUDIT_FILE}", asdict(audit))
    if quarantine_dir:
        organization.files.move(staging_dir, quarantine_dir)
    else:
        organization.put_in_place(ORDERS, staging_dir)
    return audit
