"""Compute per-call costs from metered model usage.

Monetary values stay decimal from the price list through the final aggregation. Quantities are multiplied
by the list price before dividing by its unit count, because a per-second price is often a repeating decimal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons, numbers
from callweave.functions.columns import fill_null, fill_null_array
from callweave.operators.runs import map_workflows_to_organizations, with_fields
from callweave.operators.scaling import (
    broadcast_if_small,
    join_skewed_aggregate,
    with_computed,
)

SERVICES = ("llm", "tts", "stt")
RUN_AMOUNTS = (
    "llm_cost",
    "tts_cost",
    "stt_cost",
    "total_cost_usd",
    "credits",
    "charge_usd",
)
PRICED_TOKENS = (
    "prompt_tokens",
    "completion_tokens",
    "cache_read_input_tokens",
    "cache_creation_input_tokens",
)
METERED_AMOUNTS = (
    "prompt_tokens",
    "completion_tokens",
    "total_tokens",
    "cache_read_input_tokens",
    "cache_creation_input_tokens",
    "quantity",
)

# Usage records have no provider, so it is inferred from the first matching keyword in the model name,
# or in the processor name for a TTS service that reports no model.
MODEL_KEYWORDS = {
    "openai": ("gpt", "whisper", "openai"),
    "groq": ("groq",),
    "elevenlabs": ("eleven",),
    "deepgram": ("deepgram", "nova", "phonecall", "general"),
}
PROCESSOR_KEYWORDS = {
    "openai": ("openai", "gpt"),
    "groq": ("groq",),
    "deepgram": ("deepgram",),
}

# Prompt cache reads get a 50% discount; cache writes carry a 25% surcharge.
_BILLED_INPUT_TOKENS = (
    "prompt_tokens - 0.5 * cache_read_input_tokens + 0.25 * cache_creation_input_tokens"
)
# Type of quantity * price, narrow enough to keep 18 decimal places when divided by the unit count.
_QUOTED_DECIMAL_TYPE = "decimal(34,16)"
# Leaves precision headroom for sums and for conversion to cents.
_LEDGER_DECIMAL_TYPE = "decimal(34,18)"
# Joining on so few services causes skew, so broadcast price lists up to this size regardless of the session threshold.
_PRICE_BROADCAST_LIMIT_BYTES = 1024 * 1024


def _infer_provider(
    lowercase_name: Column, provider_keywords: dict[str, tuple[str, ...]]
) -> Column:
    matches = (
        F.when(lowercase_name.contains(keyword), provider)
        for provider, keywords in provider_keywords.items()
        for keyword in keywords
    )
    return F.coalesce(*matches)


def _price_key(provider: Column | str, model: Column | str) -> Column:
    return F.concat_ws("\0", provider, model)


def _with_price(usage_lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``provider`` and ``price`` to ``usage_lines``, replacing a missing TTS model with ``default``."""
    price_struct = F.struct(
        "input_price",
        fill_null("output_price", 0).cast("decimal(14,8)").alias("output_price"),
        "per_units",
    )
    service_prices = prices.groupBy("service").agg(
        F.min(F.struct("provider_rank", "provider"))["provider"].alias(
            "first_provider"
        ),
        F.map_from_entries(
            F.collect_set(F.struct(_price_key("provider", "model"), price_struct))
        ).alias("price_list"),
    )
    is_model_missing = (F.col("service") == "tts") & F.col("lowered").isin(
        "none", "null", ""
    )
    inferred_provider = (
        F.when(
            is_model_missing, _infer_provider(F.lower("processor"), PROCESSOR_KEYWORDS)
        )
        .when(F.col("model") == "", "unknown")
        .otherwise(_infer_provider(F.col("lowered"), MODEL_KEYWORDS))
    )
    provider_columns = ["provider"] if "provider" in usage_lines.columns else []
    default = F.lit("default")
    lookup_keys = [
        _price_key(provider, model)
        for provider in ("provider", default)
        for model in ("model", default)
    ]
    return (
        join_skewed_aggregate(
            usage_lines,
            broadcast_if_small(service_prices, _PRICE_BROADCAST_LIMIT_BYTES),
            ["service"],
            "left",
        )
        .withColumn("lowered", F.lower("model"))
        .withColumns(
            {
                "provider": F.coalesce(
                    *provider_columns,
                    inferred_provider,
                    "first_provider",
                    F.lit("unknown"),
                ),
                "model": F.when(is_model_missing, default).otherwise(F.col("model")),
            }
        )
        .withColumn(
            "price", F.coalesce(*(F.col("price_list")[key] for key in lookup_keys))
        )
        .drop("lowered", "first_provider", "price_list")
    )


def price(usage_lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``provider``, a ``priced`` flag and ``cost_usd`` to ``usage_lines``.

    Each line has a service, processor, model, the four priced token counts, a quantity and optionally
    a provider. Price lookup uses the most specific match: provider and model, provider default, model
    under the default provider, then service default. Lines with no match are unpriced and cost 0.

    ``cost_usd`` is null on decimal overflow. ``cost_estimate`` always holds the cost as a double.
    """
    is_llm = F.col("service") == "llm"
    is_priced = F.isnotnull("price")
    billed_amounts = {
        "price.input_price": F.when(is_llm, F.expr(_BILLED_INPUT_TOKENS)).otherwise(
            F.col("quantity")
        ),
        "price.output_price": F.when(is_llm, F.col("completion_tokens")).otherwise(0),
    }
    decimal_total = sum(
        numbers.multiply_by_price(amount, price_column).try_cast(_QUOTED_DECIMAL_TYPE)
        for price_column, amount in billed_amounts.items()
    )
    double_total = sum(
        amount.cast("double") * F.col(price_column)
        for price_column, amount in billed_amounts.items()
    )

    def normalize_cost(name: str) -> Column:
        return F.when(
            ~is_priced | (is_llm & (F.coalesce(name, "cost_estimate") < 0)), 0
        ).otherwise(F.col(name))

    units = F.col("price.per_units")
    return (
        _with_price(usage_lines, prices)
        .withColumns(
            {
                "cost_usd": numbers.to_decimal(
                    (decimal_total / units).try_cast(_LEDGER_DECIMAL_TYPE)
                ),
                "cost_estimate": double_total / units,
            }
        )
        .withColumns(
            {
                "priced": is_priced,
                "cost_usd": normalize_cost("cost_usd"),
                "cost_estimate": normalize_cost("cost_estimate"),
            }
        )
        .drop("price")
    )


def line_cost_as_double() -> Column:
    """Return a priced line's cost as a double, falling back to the estimate on decimal overflow."""
    return F.coalesce(F.col("cost_usd").cast("double"), "cost_estimate")


def _with_parsed_usage(runs: DataFrame) -> DataFrame:
    """Parse ``usage_info`` into ``usage``, keeping only runs where it is a non-empty JSON object."""
    schema = jsons.build_object_schema(
        "call_duration_seconds",
        llm=f"map<string, {jsons.build_object_schema(*PRICED_TOKENS)}>",
        tts=jsons.MEMBERS_TYPE,
        stt=jsons.MEMBERS_TYPE,
    )
    runs_with_usage = runs.where(F.col("usage_info").contains(":"))
    return with_computed(
        runs_with_usage, usage=jsons.parse("usage_info", schema)
    ).where("usage is not null")


def _usage_entries(service: str) -> Column:
    """Return one service's entries from the parsed ``usage``, with null for amounts that do not apply."""

    def to_usage_line(entry: Column) -> Column:
        value = entry["value"]
        null_variant = F.lit(None).cast("variant")
        tokens = (
            (value[name] if service == "llm" else null_variant).alias(name)
            for name in PRICED_TOKENS
        )
        quantity = (null_variant if service == "llm" else value).alias("quantity")
        return F.struct(
            F.lit(service).alias("service"),
            entry["key"].alias("usage_key"),
            *tokens,
            quantity,
        )

    return F.transform(
        fill_null_array(F.map_entries(f"usage.{service}")), to_usage_line
    )


def _explode_usage_lines(runs: DataFrame) -> DataFrame:
    """Explode the parsed ``usage`` into one row per entry; runs with no entries keep one row with a null service."""
    has_model = F.col("usage_key").contains("|||")
    fields = {
        "processor": F.substring_index("usage_key", "|||", 1),
        "model": F.when(
            has_model, F.substr("usage_key", F.instr("usage_key", "|||") + 3)
        ).otherwise("unknown"),
        **{
            name: jsons.number(name, default=0.0)
            for name in (*PRICED_TOKENS, "quantity")
        },
    }
    entries = F.concat(*map(_usage_entries, SERVICES))
    return runs.select("*", F.inline_outer(entries)).withColumns(fields).drop("usage")


def extract_usage_lines(runs: DataFrame) -> DataFrame:
    """Extract each run's stored usage entries, keyed by ``processor|||model``, as lines for pricing."""
    return _explode_usage_lines(_with_parsed_usage(runs)).where("service is not null")


def extract_usage_increments(events: DataFrame) -> DataFrame:
    """Extract live call usage events as lines for pricing. The result is not deduplicated."""
    return events.where(
        (F.col("event_type") == "usage") & F.col("metered.service").isin(*SERVICES)
    ).select(
        "run_id",
        "seq",
        "workflow_id",
        "ts",
        "metered.service",
        *(
            fill_null(f"metered.{name}", "None").alias(name)
            for name in ("processor", "model")
        ),
        *(fill_null(f"metered.{name}", 0).alias(name) for name in METERED_AMOUNTS),
    )


def usage_rollup(events: DataFrame) -> DataFrame:
    """Deduplicate usage increments and sum them by run, service, processor and model."""
    return (
        extract_usage_increments(events)
        .drop("workflow_id", "ts")
        .distinct()
        .groupBy("run_id", "service", "processor", "model")
        .agg(
            F.count("*").alias("increment_count"),
            *(F.sum(name).alias(name) for name in METERED_AMOUNTS),
        )
    )


def run_costs(
    runs: DataFrame, workflows: DataFrame, organizations: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute the decimal cost and tenant charge for each run that has usage.

    The cost is the model usage cost plus the carrier price. The charge is the call duration times the
    tenant's per-second rate, or null if the tenant has no rate. A cost or charge that overflows its
    decimal type is null, in which case ``estimates`` holds all of the run's amounts as doubles.
    """
    carrier_price = F.col("carrier_price")
    carrier_cost = F.when(F.col("mode") == "twilio", F.abs(carrier_price)).when(
        F.col("mode") == "vonage", carrier_price
    )
    metered_runs = with_fields(_with_parsed_usage(runs), "carrier_price").withColumns(
        {
            "duration_seconds": jsons.number(
                "usage.call_duration_seconds", default=0.0
            ),
            "carrier_cost": fill_null(carrier_cost, 0.0),
            "usage_hash": F.xxhash64("usage_info"),
        }
    )

    def sum_costs(service: str) -> Column:
        cost = F.when(F.col("service") == service, F.col("cost_usd")).otherwise(0)
        return F.when(F.count(cost) == F.count("*"), F.sum(cost)).alias(
            f"{service}_cost"
        )

    def sum_estimates(service: str) -> Column:
        cost = F.when(F.col("service") == service, F.col("cost_estimate"))
        return fill_null(F.sum(cost), 0.0).alias(f"{service}_estimate")

    subtotals = (
        price(_explode_usage_lines(metered_runs), prices)
        .groupBy(
            "run_id",
            "workflow_id",
            "created_at",
            "duration_seconds",
            "carrier_cost",
            "usage_hash",
        )
        .agg(*map(sum_costs, SERVICES), *map(sum_estimates, SERVICES))
    )
    billing_rates = map_workflows_to_organizations(workflows, via="billing").join(
        organizations.select("organization_id", "price_per_second_usd"),
        "organization_id",
        "left",
    )
    total = sum(
        F.col(f"{component}_cost").try_cast(_LEDGER_DECIMAL_TYPE)
        for component in (*SERVICES, "carrier")
    )
    rate = F.nullif("price_per_second_usd", F.lit(0))
    charge = numbers.multiply_by_price("duration_seconds", rate).try_cast(
        "decimal(32,16)"
    )
    service_estimates = [F.col(f"{service}_estimate") for service in SERVICES]
    estimated_total = sum(service_estimates, F.col("carrier_cost"))
    estimated_amounts = (
        *service_estimates,
        estimated_total,
        estimated_total * 100,
        F.col("duration_seconds") * rate,
    )
    estimates = F.struct(
        *(
            amount.alias(name)
            for name, amount in zip(RUN_AMOUNTS, estimated_amounts, strict=True)
        )
    )
    return (
        subtotals.join(broadcast_if_small(billing_rates), "workflow_id", "left")
        .withColumns(
            {
                "total_cost_usd": total,
                "credits": numbers.multiply_by_100(total),
                "charge_usd": charge,
            }
        )
        .withColumn(
            "estimates",
            F.when(
                F.isnull("credits") | (F.isnotnull(rate) & F.isnull("charge_usd")),
                estimates,
            ),
        )
    )


def run_amount_as_double(name: str) -> Column:
    """Return a ``RUN_AMOUNTS`` column of ``run_costs`` as a double, falling back to the estimate on overflow."""
    return F.coalesce(F.col(name).cast("double"), f"estimates.{name}").alias(name)


def compare_stored_and_streamed_usage(
    runs: DataFrame, events: DataFrame, prices: DataFrame
) -> DataFrame:
    """Reconcile each call's stored usage lines with its summed streamed increments, adding a ``status``.

    Both sources are unioned, then priced and aggregated together, which avoids a join.
    """
    columns = [
        "run_id",
        "service",
        "usage_key",
        "processor",
        "model",
        *PRICED_TOKENS,
        "quantity",
    ]
    increments = extract_usage_increments(events).drop("workflow_id", "ts").distinct()
    metered_lines = increments.withColumn(
        "usage_key", F.concat_ws("|||", "processor", "model")
    )
    combined_lines = (
        extract_usage_lines(runs)
        .select(*columns, F.lit("stored").alias("side"))
        .union(metered_lines.select(*columns, F.lit("metered")))
    )
    amount = F.when(
        F.col("service") == "llm", F.expr("prompt_tokens + completion_tokens")
    ).otherwise(F.col("quantity"))

    def sum_for_side(side: str, name: str) -> Column:
        side_value = F.when(F.col("side") == side, F.col(name))
        return F.when(F.count(side_value) > 0, numbers.total(side_value)).alias(
            f"{side}_{name}"
        )

    status = (
        F.when(F.isnull("metered_amount"), "stored_only")
        .when(F.isnull("stored_amount"), "metered_only")
        .when(F.expr("stored_amount > metered_amount"), "stored_higher")
        .when(F.expr("stored_amount < metered_amount"), "metered_higher")
        .otherwise("match")
    )
    totals = (
        with_computed(
            price(combined_lines, prices), amount=amount, cost_usd=line_cost_as_double()
        )
        .groupBy(*columns[:3])
        .agg(
            F.count_if(F.col("side") == "metered").alias("increment_count"),
            *(
                sum_for_side(side, name)
                for name in ("amount", "cost_usd")
                for side in ("stored", "metered")
            ),
        )
    )
    return totals.select(*columns[:3], status.alias("status"), *totals.columns[3:])
