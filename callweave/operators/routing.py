"""Maintain the tenant phone number directory and use it to route inbound calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.functions import addresses, jsons, strings, times
from callweave.operators.scaling import (
    join_skewed_aggregate,
    with_computed,
    with_new_ids,
)

# Dial codes to try when a call has no country: India, North America, the United Kingdom.
FALLBACK_DIAL_CODES = ["91", "1", "44"]

_ACCOUNT_KEY = ["provider", "account_id"]


def with_canonical_address(numbers: DataFrame) -> DataFrame:
    """Add the ``canonical`` form of each directory row's address."""
    return with_computed(
        numbers, canonical=addresses.canonical("address", "country_code")
    )


def route_calls(calls: DataFrame, numbers: DataFrame) -> DataFrame:
    """Add the matched number, tenant, agent and routing ``outcome`` to each inbound call.

    Calls match active numbers on carrier account and canonical called address. The directory is first
    deduplicated on that join key, keeping the lowest id, so the join cannot duplicate calls.
    """
    routing_table = (
        with_canonical_address(numbers.where("is_active"))
        .groupBy(*_ACCOUNT_KEY, F.col("canonical").alias("called_address"))
        .agg(
            F.min(
                F.struct(
                    "number_id",
                    "organization_id",
                    "inbound_workflow_id",
                    "carrier_config_id",
                )
            ).alias("number")
        )
        .select(*_ACCOUNT_KEY, "called_address", "number.*")
        .withColumnRenamed("inbound_workflow_id", "workflow_id")
    )
    outcome = F.when(F.isnotnull("workflow_id"), "routed").when(
        F.isnotnull("number_id"), "no_workflow"
    )
    normalized_calls = with_computed(
        calls, called_address=addresses.canonical("to_number", "to_country")
    )
    return join_skewed_aggregate(
        normalized_calls, routing_table, [*_ACCOUNT_KEY, "called_address"], "left"
    ).withColumn("outcome", outcome.otherwise("unmatched"))


def build_inbound_runs(
    routed_calls: DataFrame, runs: DataFrame, live_versions: DataFrame
) -> DataFrame:
    """Build a run for each routed call that has none yet, using its agent's live version."""
    context = jsons.to_members(
        caller_number="from_number",
        called_number="to_number",
        provider="provider",
        telephony_configuration_id="carrier_config_id",
    )
    new_calls = (
        routed_calls.where("outcome = 'routed'")
        .withColumnRenamed("webhook_id", "inbound_webhook_id")
        .join(
            runs.where("inbound_webhook_id is not null"),
            "inbound_webhook_id",
            "left_anti",
        )
        .join(
            live_versions.select("workflow_id", "definition_id"), "workflow_id", "left"
        )
    )
    return with_new_ids(new_calls, "run_id", ["inbound_webhook_id"], runs).select(
        "run_id",
        "workflow_id",
        "definition_id",
        "inbound_webhook_id",
        F.col("provider").alias("mode"),
        F.lit("inbound").alias("call_type"),
        F.lit("initialized").alias("state"),
        F.lit(False).alias("is_completed"),
        F.col("ts").alias("created_at"),
        jsons.dump_members(context).alias("initial_context"),
        F.to_json(F.struct("call_id")).alias("gathered_context"),
        *(
            F.lit("{}").alias(name)
            for name in ("usage_info", "cost_info", "annotations", "logs")
        ),
    )


def match_number_variants(calls: DataFrame, numbers: DataFrame) -> DataFrame:
    """Match calls to their account's active numbers, allowing for dial code and trunk prefix differences.

    If several numbers match, the oldest is used. Each called number is exploded into the few formats it
    may be stored in, so matching is an equi-join.
    """
    number_lookup = (
        with_computed(
            numbers.where("is_active"),
            spelling=addresses.strip_address_formatting("address"),
        )
        .groupBy(*_ACCOUNT_KEY, "spelling")
        .agg(
            F.min(F.struct("created_at", "number_id", "organization_id")).alias(
                "oldest"
            ),
            F.count("*").alias("count"),
        )
    )
    dial_codes = F.when(
        F.isnull(F.coalesce("to_country", "from_country")), F.lit(FALLBACK_DIAL_CODES)
    ).otherwise(
        F.array_compact(
            F.array(
                addresses.get_dial_code("to_country"),
                addresses.get_dial_code("from_country"),
            )
        )
    )
    number_variants = (
        with_computed(calls, dialled=addresses.strip_address_formatting("to_number"))
        .where("dialled != ''")
        .select(
            "webhook_id",
            *_ACCOUNT_KEY,
            F.explode(addresses.get_phone_variants("dialled", dial_codes)).alias(
                "spelling"
            ),
        )
    )
    return (
        join_skewed_aggregate(
            number_variants, number_lookup, [*_ACCOUNT_KEY, "spelling"]
        )
        .groupBy("webhook_id")
        .agg(F.min("oldest").alias("oldest"), F.sum("count").alias("match_count"))
        .select(
            "webhook_id", "oldest.number_id", "oldest.organization_id", "match_count"
        )
    )


def extract_legacy_accounts(organizations: DataFrame) -> DataFrame:
    """Extract the account and numbers of each tenant whose legacy telephony configuration has a provider."""
    return (
        with_computed(organizations, setting=jsons.parse("telephony_configuration"))
        .select(
            "organization_id",
            jsons.string("setting", "provider").alias("provider"),
            jsons.string("setting", "account_id").alias("account_id"),
            jsons.elements("setting", "from_numbers").alias("from_numbers"),
        )
        .where("provider != ''")
    )


def extract_legacy_numbers(organizations: DataFrame) -> DataFrame:
    """Extract legacy numbers, deduplicated by tenant and canonical address, keeping the first occurrence."""
    entries = (
        extract_legacy_accounts(organizations)
        .select(
            "organization_id",
            *_ACCOUNT_KEY,
            F.posexplode("from_numbers").alias("position", "entry"),
        )
        .transform(with_computed, address=jsons.string("entry"))
        .where(~strings.is_blank("address"))
    )
    return (
        with_computed(entries, canonical=addresses.canonical("address"))
        .groupBy("organization_id", "canonical", *_ACCOUNT_KEY)
        .agg(
            F.min("position").alias("position"),
            F.min_by("address", "position").alias("address"),
        )
        .withColumn("address_type", addresses.address_type("address"))
        .select(
            "organization_id",
            "canonical",
            "address_type",
            "address",
            "position",
            *_ACCOUNT_KEY,
        )
    )


def flag_new_numbers(candidates: DataFrame, numbers: DataFrame) -> DataFrame:
    """Add ``is_new`` to ``candidates``, true if the address is not yet in the tenant's directory."""
    existing_numbers = (
        with_canonical_address(numbers)
        .select("organization_id", "canonical", F.lit(False).alias("is_new"))
        .distinct()
    )
    return candidates.join(
        existing_numbers, ["organization_id", "canonical"], "left"
    ).fillna({"is_new": True})


def find_number_conflicts(candidates: DataFrame, numbers: DataFrame) -> DataFrame:
    """Join ``candidates`` to existing numbers with the same account and canonical address, across all tenants."""
    existing_numbers = with_canonical_address(numbers).select(
        *_ACCOUNT_KEY,
        "canonical",
        "number_id",
        F.col("organization_id").alias("holder_organization_id"),
    )
    return (
        candidates.where("account_id != ''")
        .join(existing_numbers, [*_ACCOUNT_KEY, "canonical"])
        .select("organization_id", "canonical", "number_id", "holder_organization_id")
        .withColumn("other_tenant", F.expr("organization_id != holder_organization_id"))
    )


def build_directory_rows(
    candidates: DataFrame,
    default_accounts: DataFrame,
    numbers: DataFrame,
    as_of: times.TimestampLike,
) -> DataFrame:
    """Build active directory rows for the new numbers in ``candidates`` under their tenant's default account."""
    new_numbers = candidates.where("is_new").join(
        default_accounts.select("organization_id", "carrier_config_id"),
        "organization_id",
    )
    return with_new_ids(
        new_numbers, "number_id", ["organization_id", "canonical"], numbers
    ).withColumns(
        {"is_active": F.lit(True), "created_at": times.timestamp_literal(as_of)}
    )
