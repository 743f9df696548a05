"""Reference implementations of address normalization, carrier webhook parsing and call routing."""

import re

from tests.bruteforce import common as c
from tests.bruteforce.common import Row, obj, string

# International calling codes by country.
COUNTRY_CALLING_CODES = {
    "US": "1",
    "CA": "1",
    "GB": "44",
    "IN": "91",
    "AU": "61",
    "DE": "49",
    "FR": "33",
    "BR": "55",
    "MX": "52",
    "IT": "39",
    "ES": "34",
    "NL": "31",
    "SE": "46",
    "NO": "47",
    "DK": "45",
    "FI": "358",
    "CH": "41",
    "AT": "43",
    "BE": "32",
    "LU": "352",
    "IE": "353",
}
TERMINAL_STATUSES = ("completed", "failed", "busy", "no-answer", "canceled", "error")

# Callback payload keys for call ID, from, to, direction and duration in seconds; '-' marks a field the carrier lacks.
CALLBACK_KEYS = {
    "twilio": "CallSid From To Direction CallDuration/Duration",
    "vobiz": "CallUUID From To Direction Duration",
    "plivo": "CallUUID/RequestUUID From To Direction Duration",
    "vonage": "uuid from to direction duration",
    "telnyx": "call_control_id from to direction duration_secs",
    "cloudonix": "session.token from to - billsec/duration",
    "ari": "id caller.number dialplan.exten - -",
}
# Inbound call payload keys for call ID, account, from, to, from country and to country.
INBOUND_KEYS = {
    "twilio": "CallSid AccountSid From To FromCountry ToCountry",
    "vobiz": "CallUUID ParentAuthID From To - -",
    "plivo": "CallUUID/RequestUUID AuthID/ParentAuthID From To - -",
    "vonage": "uuid account_id from to - -",
    "telnyx": "call_control_id connection_id from to - -",
    "cloudonix": "Session/CallSid/SessionData.token Domain/AccountSid From To FromCountry ToCountry",
    "ari": "id - caller.number dialplan.exten - -",
}
# Mappings from carrier-specific statuses, events and hang-up causes to normalized statuses.
PLIVO_STATUSES = {
    "in-progress": "answered",
    "ring": "ringing",
    "hangup": "completed",
    "stopstream": "completed",
    "cancel": "canceled",
    "cancelled": "canceled",
    "timeout": "no-answer",
}
VONAGE_STATUSES = {
    "started": "initiated",
    "complete": "completed",
    "timeout": "no-answer",
    "rejected": "busy",
}
TELNYX_STATUSES = {
    "call.initiated": "initiated",
    "call.answered": "in-progress",
    "call.machine.detection.ended": "machine-detected",
    "streaming.started": "streaming-started",
    "streaming.stopped": "streaming-stopped",
}
TELNYX_CAUSES = {
    "busy": "busy",
    "no_answer": "no-answer",
    "timeout": "no-answer",
    "call_rejected": "failed",
    "unallocated_number": "failed",
}
CLOUDONIX_STATUSES = {
    "answer": "completed",
    "cancel": "canceled",
    "congestion": "failed",
    "noanswer": "no-answer",
}
ARI_TYPES = {
    "StasisStart": "answered",
    "StasisEnd": "completed",
    "ChannelDestroyed": "completed",
}
ARI_STATES = {
    "Up": "answered",
    "Down": "completed",
    "Ring": "ringing",
    "Unavailable": "failed",
}


def normalize_address(address, country=None):
    """Return the type and canonical form of an address."""
    address = c.trim(address or "")
    if not address:
        return "invalid", None
    if address.lower().startswith(("sip:", "sips:")):
        match = re.fullmatch(
            r"(\w+):([^@;?]+@)?([^:;?]+)(:[0-9]+)?([;?].*)?", address, re.DOTALL
        )
        if not match:
            return "sip_uri", address.lower()
        scheme, user, host, port, suffix = match.groups("")
        port = "" if scheme.lower() + port in ("sip:5060", "sips:5061") else port
        return "sip_uri", f"{scheme.lower()}:{user}{host.lower()}{port}{suffix.lower()}"
    digits = "".join(
        character for character in address if character not in c.WHITESPACE + "-()"
    ).removeprefix("+")
    if not re.fullmatch("[0-9]{8,15}", digits):
        return "sip_extension", address.lower()
    code = COUNTRY_CALLING_CODES.get((country or "").upper())
    if (
        code
        and not digits.startswith(code)
        and 8 <= len(code + digits.lstrip("0")) <= 15
    ):
        digits = code + digits.lstrip("0")
    return "pstn", "+" + digits


def _get_canonical_address(number):
    return normalize_address(number.address, number.country_code)[1]


def _get_first_nonempty_string(doc, keys):
    return next(filter(None, (string(doc, key) for key in keys.split("/"))), None)


def _iter_valid_webhooks(db, kind):
    for webhook in db.carrier_webhooks_by_id.values():
        if (
            webhook.kind == kind
            and webhook.provider in CALLBACK_KEYS
            and isinstance(c.parse_json(webhook.payload), dict)
        ):
            payload_path = {"telnyx": "data.payload", "ari": "channel"}.get(
                webhook.provider, ""
            )
            yield webhook, c.at(obj(webhook.payload), payload_path)


def _parse_status(provider, doc):
    if provider == "plivo":
        raw_status = (_get_first_nonempty_string(doc, "CallStatus/Event") or "").lower()
        return PLIVO_STATUSES.get(raw_status, raw_status)
    if provider == "vonage":
        raw_status = string(doc, "status", "")
        return VONAGE_STATUSES.get(raw_status, raw_status)
    if provider == "telnyx":
        raw_status = string(doc, "data.event_type", "").replace("_", ".")
        if raw_status == "call.hangup":
            return TELNYX_CAUSES.get(
                string(doc, "data.payload.hangup_cause"), "completed"
            )
        return TELNYX_STATUSES.get(raw_status, raw_status)
    if provider == "cloudonix":
        raw_status = string(doc, "disposition", "").lower()
        return CLOUDONIX_STATUSES.get(raw_status, raw_status)
    if provider == "ari":
        state = string(doc, "channel.state", "")
        return ARI_TYPES.get(string(doc, "type")) or ARI_STATES.get(
            state, state.lower()
        )
    return string(doc, "CallStatus", "")


def normalize_callbacks(db):
    for webhook, doc in _iter_valid_webhooks(db, "status"):
        *keys, duration_keys = CALLBACK_KEYS[webhook.provider].split()
        call_id, *call_fields = (_get_first_nonempty_string(doc, key) for key in keys)
        durations = [c.number(doc, key) for key in duration_keys.split("/")] + [0] * (
            webhook.provider == "cloudonix"
        )
        metadata = webhook.webhook_id, webhook.run_id, webhook.provider, webhook.ts
        yield *metadata, call_id, _parse_status(
            webhook.provider, obj(webhook.payload)
        ), *call_fields, c.first(*durations)


def group_callbacks_by_run(db):
    """Group callbacks by run ID, ordered by timestamp within each run."""
    rows = (
        Row(webhook_id=row[0], run_id=row[1], ts=row[3], status=row[5])
        for row in normalize_callbacks(db)
    )
    return c.group_by(sorted(rows, key=lambda row: (row.ts, row.webhook_id)), "run_id")


def normalize_inbound_calls(db):
    for webhook, doc in _iter_valid_webhooks(db, "inbound"):
        call_id, account, caller, callee, *countries = (
            _get_first_nonempty_string(doc, k)
            for k in INBOUND_KEYS[webhook.provider].split()
        )
        country_hint = "IN" if webhook.provider == "vobiz" else None
        numbers = [
            number if c.trim(number or "") else None for number in (caller, callee)
        ]
        if webhook.provider in ("twilio", "plivo", "telnyx", "vobiz"):
            numbers = [normalize_address(number, country_hint)[1] for number in numbers]
        yield webhook.webhook_id, webhook.provider, call_id, account, *numbers, *(
            [country_hint, country_hint] if country_hint else countries
        )


def _get_account_numbers(db, provider, account):
    return [
        n
        for n in db.phone_numbers
        if account and (n.provider, n.account_id) == (provider, account)
    ]


def route_inbound_calls(db):
    for (
        webhook_id,
        provider,
        _,
        account,
        _,
        callee,
        _,
        country,
    ) in normalize_inbound_calls(db):
        address = normalize_address(callee, country)[1]
        matches = [
            n
            for n in _get_account_numbers(db, provider, account)
            if n.is_active and address and _get_canonical_address(n) == address
        ]
        match = min(matches, key=lambda number: number.number_id, default=Row())
        outcome = (
            "unmatched"
            if not match
            else "no_workflow" if match.inbound_workflow_id is None else "routed"
        )
        yield webhook_id, address, outcome, match.number_id, match.organization_id, match.inbound_workflow_id


def _is_same_phone_number(number, other, codes):
    number, other = (
        (raw or "").replace(" ", "").replace("-", "").lstrip("+")
        for raw in (number, other)
    )
    candidates = [
        (full, national, code)
        for full, national in ((number, other), (other, number))
        for code in codes
    ]
    matches_with_code = any(
        full in (code + national, code + national.removeprefix("0"))
        for full, national, code in candidates
    )
    return number and other and (number == other or matches_with_code)


def match_inbound_numbers(db):
    for (
        webhook_id,
        provider,
        _,
        account,
        _,
        callee,
        *countries,
    ) in normalize_inbound_calls(db):
        known_codes = [
            COUNTRY_CALLING_CODES[country.upper()]
            for country in countries
            if country and country.upper() in COUNTRY_CALLING_CODES
        ]
        codes = known_codes if any(countries) else ["91", "1", "44"]
        matches = [
            n
            for n in _get_account_numbers(db, provider, account)
            if n.is_active and _is_same_phone_number(callee, n.address, codes)
        ]
        if matches:
            oldest = min(
                matches, key=lambda number: (number.created_at, number.number_id)
            )
            yield webhook_id, oldest.number_id, oldest.organization_id, len(matches)


def migrate_number_directory(db):
    existing_keys = {
        (number.organization_id, _get_canonical_address(number))
        for number in db.phone_numbers
    }
    for tenant in db.organizations:
        config = obj(tenant.telephony_configuration)
        seen = {None}
        account = string(config, "provider"), string(config, "account_id")
        for position, entry in enumerate(
            c.items(config, "from_numbers") if account[0] else []
        ):
            address_type, canonical = normalize_address(string(entry))
            if canonical not in seen:
                seen.add(canonical)
                is_new = (tenant.organization_id, canonical) not in existing_keys
                yield tenant.organization_id, canonical, address_type, entry, position, *account, is_new


def routing_conflicts(db):
    for tenant_id, canonical, _, _, _, provider, account, _ in migrate_number_directory(
        db
    ):
        for number in _get_account_numbers(db, provider, account):
            if _get_canonical_address(number) == canonical:
                yield tenant_id, canonical, number.number_id, number.organization_id, number.organization_id != tenant_id


def normalize_addresses(db):
    return [
        (number.number_id, *normalize_address(number.address, number.country_code))
        for number in db.phone_numbers
    ]


def list_phone_numbers(db):
    for number in db.phone_numbers:
        workflow_name = db.workflows_by_id.get(number.inbound_workflow_id, Row()).name
        ids = number.number_id, number.organization_id, number.carrier_config_id
        yield *ids, _get_canonical_address(
            number
        ), number.is_active, number.inbound_workflow_id, workflow_name


def run_status_stream(db):
    for run_id, callbacks in group_callbacks_by_run(db).items():
        if run_id in db.workflow_runs_by_id:
            terminal_callbacks = [
                callback
                for callback in callbacks
                if callback.status in TERMINAL_STATUSES
            ]
            failure_statuses = {callback.status for callback in terminal_callbacks} - {
                "completed"
            }
            tags = sorted(
                {
                    tag
                    for status in failure_statuses
                    for tag in ("not_connected", f"telephony_{status}")
                }
            )
            first_terminal = terminal_callbacks[0] if terminal_callbacks else Row()
            yield run_id, len(callbacks), bool(
                terminal_callbacks
            ), first_terminal.ts, first_terminal.status, tags


def stale_call_stream(db):
    for run_id, callbacks in group_callbacks_by_run(db).items():
        latest = callbacks[-1]
        is_closed = any(callback.status in TERMINAL_STATUSES for callback in callbacks)
        if (
            run_id is not None
            and not is_closed
            and c.add_seconds(latest.ts, 1200) <= c.NOW
        ):
            yield run_id, latest.ts, latest.status, c.add_seconds(latest.ts, 1200)
