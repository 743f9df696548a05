"""Mask API keys and credentials in model settings and agent graphs."""

import json
import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons, strings
from callweave.functions.columns import literal_map
from callweave.operators import graphs

SERVICE_SECRET_KEYS = ("api_key", "credentials", "aws_access_key", "aws_secret_key")
NODE_SECRET_KEYS = {"qa": "qa_api_key", "tuner": "tuner_api_key"}

_STRING_OR_KEY_PATTERN = re.compile(
    rf"(?P<string>{jsons.STRING_LITERAL})(?P<colon>\s*:\s*)?"
)


def list_masked_secrets(organizations: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return one row per secret with its masked value and location. Lists are exploded to one row per item."""
    service_fields = organizations.select(
        F.lit("organization").alias("source"),
        F.col("organization_id").alias("owner_id"),
        F.explode(jsons.parse("model_configuration", jsons.MEMBERS_TYPE)).alias(
            "section", "settings"
        ),
    ).withColumn("field", F.explode(F.lit(list(SERVICE_SECRET_KEYS))))
    node_fields = graphs.nodes(definitions, *NODE_SECRET_KEYS).select(
        F.lit("definition").alias("source"),
        F.col("definition_id").alias("owner_id"),
        F.col("node_id").alias("section"),
        F.col("data").alias("settings"),
        literal_map(NODE_SECRET_KEYS)[F.col("node_type")].alias("field"),
    )
    value = F.col("value")
    items = F.when(jsons.is_list(value), jsons.elements(value)).otherwise(
        F.array(value)
    )
    return (
        service_fields.unionByName(node_fields)
        .withColumn("value", jsons.members("settings")[F.col("field")])
        .select(
            "source",
            "owner_id",
            "section",
            "field",
            F.posexplode(items).alias("position", "item"),
        )
        .withColumn("item", jsons.string("item"))
        .where("item != ''")
        .withColumn("masked", strings.mask("item"))
        .drop("item")
    )


def _mask_value(value: object) -> str | list | None:
    """Mask a decoded secret. Lists are masked element-wise; any other non-null value becomes one string."""

    def mask_secret(secret: object) -> str | None:
        text = secret if isinstance(secret, str) else json.dumps(secret)
        visible_suffix = (
            text[-strings.VISIBLE_CHARACTERS :]
            if len(text) > strings.VISIBLE_CHARACTERS
            else ""
        )
        return None if secret is None else visible_suffix.rjust(len(text), "*")

    return (
        list(map(mask_secret, value)) if isinstance(value, list) else mask_secret(value)
    )


def _mask_json_text(text: str, secret_keys: Collection[str]) -> str:
    """Mask the values of ``secret_keys`` in valid JSON. A decoder finds each value's end, regardless of nesting."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    parts = []
    copy_pos = 0
    scan_pos = 0
    while match := _STRING_OR_KEY_PATTERN.search(text, scan_pos):
        scan_pos = match.end()
        if match["colon"] and json.loads(match["string"]) in secret_keys:
            value, value_end = decoder.raw_decode(text, scan_pos)
            parts += [text[copy_pos:scan_pos], json.dumps(_mask_value(value))]
            copy_pos = scan_pos = value_end
    return "".join([*parts, text[copy_pos:]])


def _mask_json_column(col_name: str, secret_keys: Collection[str]) -> Column:
    """Mask the values of ``secret_keys`` at any depth in a JSON column, preserving all other characters.

    Text that does not parse as a JSON object becomes null, since it could contain a secret in any form.
    """

    @F.arrow_udf("string")
    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _mask_json_text(text, secret_keys) for text in texts.to_pylist()],
            pa.string(),
        )

    return mask_batch(F.when(jsons.is_object(jsons.parse(col_name)), F.col(col_name)))


def mask_model_settings(organizations: DataFrame) -> DataFrame:
    """Return each tenant's model settings with secrets masked within the JSON."""
    return organizations.select(
        "organization_id",
        _mask_json_column("model_configuration", SERVICE_SECRET_KEYS).alias(
            "model_configuration"
        ),
    )


def mask_graphs(definitions: DataFrame) -> DataFrame:
    """Mask the secrets of all nodes in each definition's JSON, including shadowed nodes."""
    return definitions.withColumn(
        "workflow_json",
        _mask_json_column("workflow_json", set(NODE_SECRET_KEYS.values())),
    )
