"""Normalize webhooks from seven carriers to a common schema.

Each entry in ``CARRIERS`` maps the common fields to that carrier's payload paths. Normalization is a
plain projection, so it works on both batch and streaming DataFrames.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import addresses, jsons, strings
from callweave.functions.columns import literal_map, fill_null, recode
from callweave.operators.scaling import with_computed

CLOSING_STATUSES = ("completed", "failed", "busy", "no-answer", "canceled", "error")
CALLBACK_FIELDS = (
    "call_id",
    "status",
    "from_number",
    "to_number",
    "direction",
    "duration_seconds",
)

# Mappings from carrier-specific to normalized statuses. Unmapped values pass through.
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
TELNYX_EVENTS = {
    "call.initiated": "initiated",
    "call.answered": "in-progress",
    "call.machine.detection.ended": "machine-detected",
    "streaming.started": "streaming-started",
    "streaming.stopped": "streaming-stopped",
}
TELNYX_HANGUP_CAUSES = {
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
ARI_EVENTS = {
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


def _payload_text(paths: str) -> Column:
    """Return the first non-empty string found at the slash-separated ``paths`` of the parsed payload."""
    return strings.first_non_empty(
        *(jsons.string("doc", path) for path in paths.split("/"))
    )


def _telnyx_status() -> Column:
    event = F.translate(_payload_text("data.event_type"), "_", ".")
    hangup_status = fill_null(
        literal_map(TELNYX_HANGUP_CAUSES)[_payload_text("data.payload.hangup_cause")],
        "completed",
    )
    return F.when(event == "call.hangup", hangup_status).otherwise(
        recode(event, TELNYX_EVENTS)
    )


def _ari_status() -> Column:
    state = _payload_text("channel.state")
    return F.coalesce(
        literal_map(ARI_EVENTS)[_payload_text("type")],
        literal_map(ARI_STATES)[state],
        F.lower(state),
    )


@dataclass(frozen=True)
class Carrier:
    """A carrier's payload field mappings. The path ``a/b`` reads ``a`` and falls back to ``b``."""

    status: Callable[[], Column]
    paths: Mapping[str, str]
    # Overrides for inbound call payloads, where they differ from status callbacks.
    inbound_paths: Mapping[str, str] = field(default_factory=dict)
    default_seconds: float | None = None
    # Whether to normalize inbound phone numbers, and the carrier's country if it serves only one.
    canonical_numbers: bool = False
    country: str | None = None


_CAPITALIZED_FIELD_PATHS = {
    "from_number": "From",
    "to_number": "To",
    "direction": "Direction",
}
_COUNTRY_FIELD_PATHS = {"from_country": "FromCountry", "to_country": "ToCountry"}

CARRIERS = {
    "twilio": Carrier(
        status=lambda: _payload_text("CallStatus"),
        paths={
            "call_id": "CallSid",
            **_CAPITALIZED_FIELD_PATHS,
            "duration_seconds": "CallDuration/Duration",
        },
        inbound_paths={"account_id": "AccountSid", **_COUNTRY_FIELD_PATHS},
        canonical_numbers=True,
    ),
    "vobiz": Carrier(
        status=lambda: _payload_text("CallStatus"),
        paths={
            "call_id": "CallUUID",
            **_CAPITALIZED_FIELD_PATHS,
            "duration_seconds": "Duration",
        },
        inbound_paths={"account_id": "ParentAuthID"},
        canonical_numbers=True,
        country="IN",
    ),
    "plivo": Carrier(
        status=lambda: recode(
            F.lower(_payload_text("CallStatus/Event")), PLIVO_STATUSES
        ),
        paths={
            "call_id": "CallUUID/RequestUUID",
            **_CAPITALIZED_FIELD_PATHS,
            "duration_seconds": "Duration",
        },
        inbound_paths={"account_id": "AuthID/ParentAuthID"},
        canonical_numbers=True,
    ),
    "vonage": Carrier(
        status=lambda: recode(_payload_text("status"), VONAGE_STATUSES),
        paths={
            "call_id": "uuid",
            "from_number": "from",
            "to_number": "to",
            "direction": "direction",
            "duration_seconds": "duration",
        },
        inbound_paths={"account_id": "account_id"},
    ),
    "telnyx": Carrier(
        status=_telnyx_status,
        paths={
            "call_id": "data.payload.call_control_id",
            "from_number": "data.payload.from",
            "to_number": "data.payload.to",
            "direction": "data.payload.direction",
            "duration_seconds": "data.payload.duration_secs",
        },
        inbound_paths={"account_id": "data.payload.connection_id"},
        canonical_numbers=True,
    ),
    "cloudonix": Carrier(
        status=lambda: recode(
            F.lower(_payload_text("disposition")), CLOUDONIX_STATUSES
        ),
        paths={
            "call_id": "session.token",
            "from_number": "from",
            "to_number": "to",
            "duration_seconds": "billsec/duration",
        },
        inbound_paths={
            "call_id": "Session/CallSid/SessionData.token",
            "from_number": "From",
            "to_number": "To",
            "account_id": "Domain/AccountSid",
            **_COUNTRY_FIELD_PATHS,
        },
        default_seconds=0.0,
    ),
    "ari": Carrier(
        status=_ari_status,
        paths={
            "call_id": "channel.id",
            "from_number": "channel.caller.number",
            "to_number": "channel.dialplan.exten",
        },
    ),
}


def _by_provider(get_value: Callable[[Carrier], Column | None]) -> Column:
    """Build a single expression that selects the carrier-specific value for each row's provider."""
    provider = F.col("provider")
    values = ((name, get_value(carrier)) for name, carrier in CARRIERS.items())
    return F.coalesce(
        *(
            F.when(provider == name, value)
            for name, value in values
            if value is not None
        )
    )


def _callback_field(name: str) -> Column:
    def get_value(carrier: Carrier) -> Column | None:
        if name == "status":
            return strings.null_to_empty(carrier.status())
        if name not in carrier.paths:
            return None
        if name == "duration_seconds":
            durations = (
                jsons.number("doc", path) for path in carrier.paths[name].split("/")
            )
            return F.coalesce(*durations, F.lit(carrier.default_seconds))
        return _payload_text(carrier.paths[name])

    return _by_provider(get_value)


def _inbound_field(name: str) -> Column:
    def get_value(carrier: Carrier) -> Column | None:
        if name in _COUNTRY_FIELD_PATHS and carrier.country:
            return F.lit(carrier.country)
        paths = {**carrier.paths, **carrier.inbound_paths}
        return _payload_text(paths[name]) if name in paths else None

    return _by_provider(get_value)


def _parse_webhooks(webhooks: DataFrame, kind: str) -> DataFrame:
    return with_computed(
        webhooks.where(F.col("kind") == kind), doc=jsons.parse("payload")
    )


def _is_valid_webhook() -> Column:
    return F.col("provider").isin(*CARRIERS) & jsons.is_object("doc")


def unreadable(webhooks: DataFrame, kind: str) -> DataFrame:
    """Return the distinct webhooks of the given ``kind`` that cannot be normalized, with the ``reason``."""
    reason = F.when(F.col("provider").isin(*CARRIERS), "unreadable_payload").otherwise(
        "unknown_provider"
    )
    return (
        _parse_webhooks(webhooks, kind)
        .where(~_is_valid_webhook())
        .drop("doc")
        .distinct()
        .withColumn("reason", reason)
    )


def parse_callbacks(
    webhooks: DataFrame, fields: tuple[str, ...] = CALLBACK_FIELDS
) -> DataFrame:
    """Extract ``fields`` from valid status callbacks, without deduplicating redeliveries.

    Jobs that only need a run's first or last callback use this to avoid a shuffle.
    """
    valid_callbacks = _parse_webhooks(webhooks, "status").where(_is_valid_webhook())
    normalized = with_computed(
        valid_callbacks, **{name: _callback_field(name) for name in fields}
    )
    return normalized.select("webhook_id", "run_id", "provider", "ts", *fields)


def distinct_callbacks(webhooks: DataFrame) -> DataFrame:
    """Parse and deduplicate valid status callbacks from all carriers."""
    return parse_callbacks(webhooks).distinct()


def callback_statuses(webhooks: DataFrame) -> DataFrame:
    """Parse only the ``status`` of callbacks that have a ``run_id``, keeping duplicates."""
    return parse_callbacks(webhooks.where("run_id is not null"), ("status",))


def is_closing() -> Column:
    """Check whether a callback has a terminal status."""
    return F.col("status").isin(*CLOSING_STATUSES)


def inbound_calls(webhooks: DataFrame) -> DataFrame:
    """Parse and deduplicate valid inbound call webhooks from all carriers."""
    fields = (
        "call_id",
        "account_id",
        "from_number",
        "to_number",
        *_COUNTRY_FIELD_PATHS,
    )
    calls = (
        _parse_webhooks(webhooks, "inbound")
        .where(_is_valid_webhook())
        .select(
            "webhook_id",
            "provider",
            *(_inbound_field(name).alias(name) for name in fields),
            "ts"
        )
        .distinct()
    )
    provider = F.col("provider")
    should_normalize = provider.isin(
        [name for name, carrier in CARRIERS.items() if carrier.canonical_numbers]
    )
    country = literal_map(
        {name: carrier.country for name, carrier in CARRIERS.items() if carrier.country}
    )[provider]

    def normalize(name: str) -> Column:
        return F.when(should_normalize, addresses.canonical(name, country)).when(
            ~strings.is_blank(name), F.col(name)
        )

    return with_computed(
        calls, from_number=normalize("from_number"), to_number=normalize("to_number")
    ).select(calls.columns)
