"""Jobs that normalize carrier webhooks, route inbound calls and maintain the phone number directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave import views
from callweave.functions import addresses
from callweave.functions.times import SNAPSHOT_TIME, TimestampLike
from callweave.operators import carriers, routing, versions
from callweave.operators.scaling import with_new_ids
from callweave.sources import results
from callweave.sources.folders import materialize
from callweave.sources.tables import (
    ORGANIZATIONS,
    WEBHOOKS,
    WORKFLOWS,
    AppendOnlyTable,
    Table,
)
from callweave.sources.warehouse import Warehouse

__all__ = [
    "list_phone_numbers",
    "match_inbound_numbers",
    "migrate_number_directory",
    "normalize_addresses",
    "normalize_callbacks",
    "normalize_inbound_calls",
    "route_inbound_calls",
    "routing_conflicts",
]

UNREADABLE_CALLBACKS = AppendOnlyTable(
    "unreadable_callbacks", WEBHOOKS.key, f"{WEBHOOKS.schema}, reason string"
)
UNROUTED_CALLS = Table("unrouted_calls", WEBHOOKS.key, UNREADABLE_CALLBACKS.schema)
DEFAULT_CARRIERS = AppendOnlyTable(
    "default_carrier_configs",
    ("organization_id",),
    "organization_id bigint, carrier_config_id bigint, provider string, account_id string",
)


def normalize_addresses(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each directory entry's address type and the canonical address used for routing."""
    numbers = routing.with_canonical_address(
        Warehouse(spark, source, target).read(views.phone_numbers)
    )
    return numbers.select(
        "number_id",
        addresses.address_type("address").alias("address_type"),
        "canonical",
    )


def list_phone_numbers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List every tenant's phone numbers with the name of the assigned inbound agent, if any."""
    warehouse = Warehouse(spark, source, target)
    agents = warehouse.read(WORKFLOWS).selectExpr(
        "workflow_id as inbound_workflow_id", "name as workflow_name"
    )
    return (
        routing.with_canonical_address(warehouse.read(views.phone_numbers))
        .join(agents, "inbound_workflow_id", "left")
        .select(
            "number_id",
            "organization_id",
            "carrier_config_id",
            "canonical",
            "is_active",
            "inbound_workflow_id",
            "workflow_name",
        )
    )


def normalize_callbacks(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Normalize carrier status callbacks to a common schema and set of status values.

    This keeps downstream jobs carrier-agnostic. Unparseable callbacks are quarantined in ``unreadable_callbacks``.
    """
    warehouse = Warehouse(spark, source, target)
    webhooks = warehouse.spread(WEBHOOKS)
    warehouse.insert_absent(
        UNREADABLE_CALLBACKS, carriers.unreadable(webhooks, "status")
    )
    return carriers.distinct_callbacks(webhooks)


def normalize_inbound_calls(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Normalize inbound call webhooks from all carriers to a common schema for routing."""
    return carriers.inbound_calls(Warehouse(spark, source, target).read(WEBHOOKS)).drop(
        "ts"
    )


def route_inbound_calls(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Route each inbound call to a tenant's agent by carrier account and dialled number.

    Each routed webhook creates one inbound run. Unparseable and unrouted webhooks are quarantined with
    a reason in ``unrouted_calls``, and are removed once a later job run routes them.
    """
    warehouse = Warehouse(spark, source, target)
    webhooks = warehouse.read(WEBHOOKS).where("kind = 'inbound'")
    calls = materialize(
        routing.route_calls(
            carriers.inbound_calls(webhooks), warehouse.read(views.phone_numbers)
        )
    )

    live_versions = versions.resolve(
        warehouse.read(views.workflows), warehouse.read(views.definitions)
    ).where("not use_draft")
    warehouse.append(
        results.INBOUND_RUNS,
        routing.build_inbound_runs(calls, warehouse.read(views.runs), live_versions),
    )
    is_routed = F.col("outcome") == "routed"
    unrouted = webhooks.join(
        calls.where(~is_routed).selectExpr("webhook_id", "outcome as reason"),
        "webhook_id",
    ).distinct()
    quarantined = carriers.unreadable(webhooks, "inbound").unionByName(unrouted)
    warehouse.upsert(
        UNROUTED_CALLS,
        quarantined,
        replacing=calls.where(is_routed).select("webhook_id"),
    )
    return calls.select(
        "webhook_id",
        "called_address",
        "outcome",
        "number_id",
        "organization_id",
        "workflow_id",
    )


def match_inbound_numbers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Match inbound calls to directory numbers, allowing a missing dial code or extra trunk zero on either side.

    This is the fallback for calls with no exact routing match. Unmatched calls are omitted.
    """
    warehouse = Warehouse(spark, source, target)
    return routing.match_number_variants(
        carriers.inbound_calls(warehouse.read(WEBHOOKS)),
        warehouse.read(views.phone_numbers),
    )


def migrate_number_directory(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: TimestampLike = SNAPSHOT_TIME,
) -> DataFrame:
    """Migrate each tenant's legacy telephony settings to the phone number directory.

    Creates a default carrier configuration per tenant, inserts new numbers under it, and assigns it to
    campaigns that have none. Each step only adds missing data, so the migration is idempotent.
    """
    warehouse = Warehouse(spark, source, target)
    organizations, numbers, campaigns = map(
        warehouse.read, (ORGANIZATIONS, views.phone_numbers, views.campaigns)
    )
    legacy_numbers = materialize(
        routing.flag_new_numbers(routing.extract_legacy_numbers(organizations), numbers)
    )

    config_id_col = "carrier_config_id"
    default_configs = warehouse.read(DEFAULT_CARRIERS)
    existing_ids = (
        default_configs.select(config_id_col)
        .union(numbers.select(config_id_col))
        .union(campaigns.select(config_id_col))
    )
    unconfigured_accounts = routing.extract_legacy_accounts(organizations).join(
        default_configs, "organization_id", "left_anti"
    )
    warehouse.append(
        DEFAULT_CARRIERS,
        with_new_ids(
            unconfigured_accounts, config_id_col, ["organization_id"], existing_ids
        ),
    )

    default_configs = warehouse.read(DEFAULT_CARRIERS)
    warehouse.append(
        results.MIGRATED_NUMBERS,
        routing.build_directory_rows(legacy_numbers, default_configs, numbers, as_of),
    )
    updated_campaigns = (
        campaigns.where(F.isnull(config_id_col))
        .drop(config_id_col)
        .join(default_configs, "organization_id")
    )
    warehouse.upsert(results.CAMPAIGN_CARRIERS, updated_campaigns)
    return legacy_numbers


def routing_conflicts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Find legacy telephony settings whose migration would give an inbound number two owners.

    Returns one row per pair of legacy and registered numbers with the same account and address, within or
    across tenants.
    """
    warehouse = Warehouse(spark, source, target)
    legacy_numbers = routing.extract_legacy_numbers(warehouse.read(ORGANIZATIONS))
    return routing.find_number_conflicts(
        legacy_numbers, warehouse.read(views.phone_numbers)
    )
