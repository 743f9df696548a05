"""Normalization of phone numbers, SIP addresses and extensions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callweave.functions import strings
from callweave.functions.columns import ColumnOrName, to_column, literal_map

# International dial codes by ISO 3166 country code.
DIAL_CODES = {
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

_PHONE_DIGITS = r"\A\+?([0-9]{8,15})\z"
_SIP_SCHEME = r"(?i)\Asips?:"
# Capture groups: scheme, user (including '@'), host, port, parameters and headers.
_SIP_PARTS = r"(?is)\A(sips?:)([^@;?]+@)?([^:;?]+)(:[0-9]+)?([;?].*)?\z"
_DEFAULT_SIP_PORTS = {"sip:": ":5060", "sips:": ":5061"}


def get_dial_code(country: ColumnOrName) -> Column:
    """Return the dial code for a case-insensitive country code, or null if unknown."""
    return literal_map(DIAL_CODES)[F.upper(country)]


def _extract_phone_digits(address: ColumnOrName) -> Column:
    """Extract the 8 to 15 digits of a phone number, or '' if the address is not a phone number."""
    return F.regexp_extract(
        F.regexp_replace(address, rf"[{strings.SPACE}()-]", ""), _PHONE_DIGITS, 1
    )


def _normalize_sip(address: Column) -> Column:
    scheme, user, host, port, suffix = (
        F.regexp_extract(address, _SIP_PARTS, n) for n in range(1, 6)
    )
    scheme = F.lower(scheme)
    non_default_port = F.nullif(port, literal_map(_DEFAULT_SIP_PORTS)[scheme])
    normalized = F.concat_ws(
        "", scheme, user, F.lower(host), non_default_port, F.lower(suffix)
    )
    return F.when(address.rlike(_SIP_PARTS), normalized).otherwise(F.lower(address))


def _normalize_phone(digits: Column, dial_code: Column) -> Column:
    international = F.concat(dial_code, F.regexp_replace(digits, r"\A0+", ""))
    is_national = ~digits.startswith(dial_code) & F.length(international).between(8, 15)
    return F.concat(F.lit("+"), F.when(is_national, international).otherwise(digits))


def address_type(address: ColumnOrName) -> Column:
    """Classify an address as ``sip_uri``, ``pstn`` or ``sip_extension``, or as ``invalid`` if blank."""
    return (
        F.when(strings.is_blank(address), "invalid")
        .when(strings.trim(address).rlike(_SIP_SCHEME), "sip_uri")
        .when(_extract_phone_digits(address) != "", "pstn")
        .otherwise("sip_extension")
    )


def canonical(address: ColumnOrName, country: ColumnOrName | None = None) -> Column:
    """Return the canonical address used for storage and routing, or null if blank.

    Phone numbers become '+' followed by digits, with the dial code of ``country`` replacing any
    trunk zeros. SIP addresses are lowercased, except for the user part, and the default port is removed.
    """
    trimmed = strings.trim(address)
    digits = _extract_phone_digits(address)
    dial_code = (
        F.lit(None).cast("string") if country is None else get_dial_code(country)
    )
    return (
        F.when(digits != "", _normalize_phone(digits, dial_code))
        .when(trimmed.rlike(_SIP_SCHEME), _normalize_sip(trimmed))
        .when(trimmed != "", F.lower(trimmed))
    )


def strip_address_formatting(address: ColumnOrName) -> Column:
    """Remove spaces, hyphens and leading '+' signs from an address for loose matching."""
    return F.regexp_replace(F.translate(address, " -", ""), r"\A\++", "")


def get_phone_variants(dialled: ColumnOrName, dial_codes: ColumnOrName) -> Column:
    """Return all equivalent forms of the ``dialled`` number for the given ``dial_codes``.

    Either side of a match may omit the dial code or use a single trunk zero instead. Enumerating
    the variants allows the match to run as an equi-join.
    """
    dialled = to_column(dialled)

    def build_variants(dial_code: Column) -> Column:
        national = F.when(
            dialled.startswith(dial_code), F.substr(dialled, F.length(dial_code) + 1)
        )
        return F.array(
            F.concat(dial_code, dialled),
            F.concat(dial_code, F.regexp_replace(dialled, r"\A0", "")),
            national,
            F.concat(F.lit("0"), national),
        )

    variants = F.array_union(
        F.array(dialled), F.flatten(F.transform(dial_codes, build_variants))
    )
    return F.filter(variants, lambda variant: variant != "")
