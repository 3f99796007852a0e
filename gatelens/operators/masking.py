"""Mask personal data in the request log with deterministic tokens."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.operators.flatten import explode_operations

# The block size of SHA-256 and the two padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


def hmac_token(value: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column, preserving nulls.

    Tokens are deterministic, so masked logs can still be joined and counted. The secret key prevents recovering
    values with a dictionary attack.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (_INNER_PAD, _OUTER_PAD)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, value.cast("binary")), 256))
        ),
        256,
    )


def mask_personal_data(request_log: DataFrame, secret: str) -> DataFrame:
    """Replace caller IPs, quota error subjects and label values with tokens, leaving other fields unchanged."""

    def mask_field(items: Column, field: str) -> Column:
        return F.transform(
            items, lambda item: item.withField(field, hmac_token(item[field], secret))
        )

    return request_log.withColumns(
        {
            "caller_ip": hmac_token(F.col("caller_ip"), secret),
            "quota_errors": mask_field(F.col("quota_errors"), "subject"),
            "operations": F.transform(
                "operations",
                lambda operation: operation.withField(
                    "labels", mask_field(operation["labels"], "value")
                ),
            ),
        }
    )


def list_tokens(masked_log: DataFrame) -> DataFrame:
    """List the tokens in a masked log with their positions, deduplicated per entry. Inapplicable indexes are -1."""
    addresses = masked_log.selectExpr(
        "entry_id", "'caller_ip' AS field", "caller_ip AS token"
    )
    subjects = masked_log.selectExpr(
        "entry_id",
        "'subject' AS field",
        "posexplode(quota_errors.subject) AS (item_index, token)",
    )
    return (
        explode_operations(masked_log, ["labels"])
        .selectExpr(
            "entry_id",
            "'label' AS field",
            "op_index",
            "posexplode(labels) AS (item_index, label)",
        )
        .selectExpr(
            "* EXCEPT (label)", "label.key AS label_key", "label.value AS token"
        )
        .unionByName(addresses, allowMissingColumns=True)
        .unionByName(subjects, allowMissingColumns=True)
        .filter("token IS NOT NULL")
        .fillna(-1, ["op_index", "item_index"])
        .distinct()
    )
