"""Reference implementations of the pricing, cost, billing period and quota jobs, using exact rational arithmetic."""

from calendar import monthrange
from datetime import UTC, datetime, timedelta
from fractions import Fraction

from tests.bruteforce import common as c
from tests.bruteforce.common import Row, number, obj, string

TOKEN_FIELDS = [
    "prompt_tokens",
    "completion_tokens",
    "cache_read_input_tokens",
    "cache_creation_input_tokens",
]
SERVICES = ("llm", "tts", "stt")
# Map substrings of model or processor names to providers. The first match takes precedence.
PROVIDER_BY_MODEL = {
    "gpt": "openai",
    "whisper": "openai",
    "openai": "openai",
    "groq": "groq",
    "eleven": "elevenlabs",
    "deepgram": "deepgram",
    "nova": "deepgram",
    "phonecall": "deepgram",
    "general": "deepgram",
}
PROVIDER_BY_PROCESSOR = {
    "openai": "openai",
    "gpt": "openai",
    "groq": "groq",
    "deepgram": "deepgram",
}


def _price_usage(db, service, processor, model, amounts):
    prices = {
        (price.provider, price.model): price
        for price in db.model_prices
        if price.service == service
    }
    name, rules = model, PROVIDER_BY_MODEL
    if service == "tts" and model.lower() in ("none", "null", ""):
        model, name, rules = "default", processor, PROVIDER_BY_PROCESSOR
    matched_providers = [
        provider for keyword, provider in rules.items() if keyword in name.lower()
    ]
    ranked_providers = [
        provider
        for _, provider in sorted(
            (price.provider_rank, price.provider) for price in prices.values()
        )
    ]
    provider = (
        [*matched_providers, *ranked_providers, "unknown"][0] if model else "unknown"
    )
    price = c.first(
        *(
            prices.get((provider_key, model_key))
            for provider_key in (provider, "default")
            for model_key in (model, "default")
        )
    )
    if price is None:
        return Row(model=model, provider=provider, priced=False, cost=Fraction(0))
    cost = amounts["quantity"] * Fraction(price.input_price)
    if service == "llm":
        prompt, completion, cache_read, cache_written = (
            amounts[name] for name in TOKEN_FIELDS
        )
        cost = (
            prompt - Fraction(cache_read) / 2 + Fraction(cache_written) / 4
        ) * Fraction(price.input_price)
        cost = max(cost + completion * Fraction(price.output_price or 0), Fraction(0))
    return Row(model=model, provider=provider, priced=True, cost=cost / price.per_units)


def _iter_line_items(db, run):
    for service in SERVICES:
        for key, value in c.members(obj(run.usage_info), service).items():
            processor, model = key.split("|||", 1) if "|||" in key else (key, "unknown")
            amounts = {"quantity": number(value, default=0)} | {
                name: number(value, name, 0) for name in TOKEN_FIELDS
            }
            yield Row(
                _price_usage(db, service, processor, model, amounts),
                service=service,
                key=key,
                amounts=amounts,
            )


def _get_payer_id(db, row):
    return c.first(
        db.workflow(row).organization_id, db.workflow(row).owner_organization_id
    )


def run_costs(db):
    """Return the cost of each run that has usage data, keyed by run ID."""
    costs = {}
    for run in (run for run in db.workflow_runs if obj(run.usage_info)):
        carrier_price = number(obj(run.cost_info), "carrier_price", 0)
        breakdown = [
            sum(
                item.cost
                for item in _iter_line_items(db, run)
                if item.service == service
            )
            for service in SERVICES
        ]
        breakdown.append(
            {"twilio": abs(carrier_price), "vonage": carrier_price}.get(run.mode, 0)
        )
        price = db.organizations_by_id.get(
            _get_payer_id(db, run), Row()
        ).price_per_second_usd
        duration = c.usage_seconds(run) or 0
        charge = duration * Fraction(price) if price else None
        costs[run.run_id] = Row(
            run,
            payer=_get_payer_id(db, run),
            parts=breakdown,
            total=sum(breakdown),
            length=duration,
            charge=charge,
        )
    return costs


def _get_billing_period(tenant, timestamp):
    is_annual = tenant.quota_type == "annual"
    anchor = (is_annual and tenant.quota_start_date) or datetime(2000, 1, 1, tzinfo=UTC)
    reset_day = anchor.day if is_annual else max(tenant.quota_reset_day, 1)
    period_starts = [
        anchor.replace(
            year=year, month=month, day=min(reset_day, monthrange(year, month)[1])
        )
        for year in range(timestamp.year - 1, timestamp.year + 2)
        for month in ([anchor.month] if is_annual else range(1, 13))
    ]
    return max(s for s in period_starts if s <= timestamp), min(
        s for s in period_starts if s > timestamp
    ) - timedelta(seconds=1)


def _group_by_billing_period(db, rows, time_column):
    matched_rows = [row for row in rows if row.payer in db.organizations_by_id]
    return c.group_by(
        matched_rows,
        lambda row: (
            row.payer,
            *_get_billing_period(db.organizations_by_id[row.payer], row[time_column]),
        ),
    )


def price_usage_lines(db):
    for run in db.workflow_runs:
        for item in _iter_line_items(db, run):
            yield run.run_id, item.service, item.key, item.model, item.provider, item.priced, item.cost


def settle_run_costs(db):
    for cost in run_costs(db).values():
        yield cost.run_id, cost.payer, *cost.parts, cost.total, cost.total * 100, cost.length, cost.charge


def billing_cycle_ledger(db):
    for key, costs in _group_by_billing_period(
        db, run_costs(db).values(), "created_at"
    ).items():
        duration = sum(round(cost.length) for cost in costs)
        charge = sum(cost.charge or 0 for cost in costs)
        yield *key, len(costs), 100 * sum(
            cost.total for cost in costs
        ), duration, charge


def quota_status(db):
    ledger = {row[:2]: row[4:] for row in billing_cycle_ledger(db)}
    for tenant in db.organizations:
        start, end = _get_billing_period(tenant, c.NOW)
        used_credits, duration, charge = ledger.get(
            (tenant.organization_id, start), (0, 0, 0)
        )
        utilization = (
            Fraction(used_credits) / tenant.quota_credits
            if tenant.quota_credits > 0
            else 0
        )
        if (
            tenant.price_per_second_usd is not None
            and (tenant.quota_amount_usd or 0) > 0
        ):
            utilization = charge / Fraction(tenant.quota_amount_usd)
        is_allowed = not tenant.quota_enabled or used_credits <= tenant.quota_credits
        reset_date = end.date() + timedelta(days=1)
        yield tenant.organization_id, start, used_credits, duration, charge, round(
            100 * utilization, 2
        ), reset_date, is_allowed


def usage_history(db):
    def get_credit_usage(run):
        cost = obj(run.cost_info)
        return number(cost, "credit_usage") or round(
            100 * number(cost, "total_cost_usd", 0), 2
        )

    def sum_usage(runs):
        return sum(map(get_credit_usage, runs)), sum(
            round(c.cost_seconds(run) or 0) for run in runs
        )

    for tenant_id, runs in c.group_by(
        db.workflow_runs, lambda run: db.workflow(run).owner_organization_id
    ).items():
        page = (
            sorted(runs, key=c.by_age, reverse=True)[:50]
            if tenant_id is not None
            else []
        )
        for position, run in enumerate(page, 1):
            context = obj(run.initial_context)
            phone_number = string(
                context,
                "caller_number" if run.call_type == "inbound" else "phone_number",
            )
            called_number = (
                string(context, "called_number")
                or string(context, "phone_number")
                or None
            )
            yield tenant_id, position, run.run_id, *sum_usage(
                [run]
            ), phone_number, called_number, *sum_usage(page), len(runs), *sum_usage(
                runs
            )


def daily_usage_breakdown(db):
    completed_by_tenant = c.group_by(
        (r for r in db.workflow_runs if r.is_completed),
        lambda r: db.workflow(r).organization_id,
    )
    for tenant in db.organizations:
        runs = completed_by_tenant[tenant.organization_id]
        if runs and tenant.price_per_second_usd is not None:
            runs_with_day = [
                Row(run, day=str(c.local(run.created_at, tenant.timezone).date()))
                for run in runs
            ]
            for period, calls in {
                **c.group_by(runs_with_day, "day"),
                "total": runs,
            }.items():
                duration = Fraction(sum(c.cost_seconds(call) or 0 for call in calls))
                cost = duration * Fraction(tenant.price_per_second_usd)
                metrics = round(duration / 60, 1), round(cost, 2), round(cost * 100)
                yield tenant.organization_id, period, len(calls), *metrics


def _iter_usage_increments(db):
    for event in db.events("usage"):
        if (
            event.event_type == "usage"
            and event.metered
            and event.metered.service in SERVICES
        ):
            names = {
                name: c.first(event.metered[name], "None")
                for name in ("processor", "model")
            }
            yield Row(
                event.metered,
                **names,
                run_id=event.run_id,
                ts=event.ts,
                payer=_get_payer_id(db, event),
            )


def usage_rollup(db):
    metric_fields = [*TOKEN_FIELDS[:2], "total_tokens", *TOKEN_FIELDS[2:], "quantity"]
    for key, rows in c.group_by(
        _iter_usage_increments(db),
        lambda r: (r.run_id, r.service, r.processor, r.model),
    ).items():
        yield *key, len(rows), *(
            sum(row[name] or 0 for row in rows) for name in metric_fields
        )


def usage_meter_stream(db):
    for (tenant_id, start, _), rows in _group_by_billing_period(
        db, _iter_usage_increments(db), "ts"
    ).items():
        line_items = [
            _price_usage(
                db,
                row.service,
                row.processor,
                row.model,
                {n: c.exact(row[n] or 0) for n in (*TOKEN_FIELDS, "quantity")},
            )
            for row in rows
        ]
        cost = sum(item.cost for item in line_items)
        yield tenant_id, start, len(line_items), sum(
            not item.priced for item in line_items
        ), cost, 100 * cost


def reconcile_usage(db):
    line_items = [
        Row(item, run_id=run.run_id, side="stored")
        for run in db.workflow_runs
        for item in _iter_line_items(db, run)
    ]
    for row in _iter_usage_increments(db):
        amounts = {
            name: c.exact(row[name] or 0) for name in (*TOKEN_FIELDS, "quantity")
        }
        cost = _price_usage(db, row.service, row.processor, row.model, amounts).cost
        line_items.append(
            Row(
                row,
                key=f"{row.processor}|||{row.model}",
                amounts=amounts,
                cost=cost,
                side="metered",
            )
        )
    for key, group in c.group_by(
        line_items, lambda item: (item.run_id, item.service, item.key)
    ).items():
        by_side, metric_fields = c.group_by(group, "side"), (
            TOKEN_FIELDS[:2] if key[1] == "llm" else ["quantity"]
        )
        amounts = {
            side: sum(item.amounts[name] for item in items for name in metric_fields)
            for side, items in by_side.items()
        }
        costs = {
            side: sum(item.cost for item in items) for side, items in by_side.items()
        }
        status = f"{max(amounts, key=amounts.get)}_{'only' if len(amounts) == 1 else 'higher'}"
        status = "match" if amounts.get("stored") == amounts.get("metered") else status
        metrics = (
            totals.get(side)
            for totals in (amounts, costs)
            for side in ("stored", "metered")
        )
        yield *key, status, len(by_side["metered"]), *metrics
