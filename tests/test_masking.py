"""Test PII masking of the request log. All secrets here are dummy test values."""

import hmac

import pytest
from pyspark.sql import functions as F

from gatelens.cli import main
from gatelens.operators.masking import list_tokens, hmac_token
from gatelens.plans.log_copies import MASKING_SECRET_SETTING
from gatelens.queries import inputs
from gatelens.sources.tables import table_path
from tests.support import assert_same_rows


def expected_token(value, secret):
    return hmac.new(secret.encode(), value.encode(), "sha256").hexdigest()


@pytest.mark.parametrize("secret", ["", "short", "long" * 30])
def test_tokens_match_standard_hmac_sha256(spark, secret):
    assert spark.range(1).select(hmac_token(F.lit("café "), secret)).first()[
        0
    ] == expected_token("café ", secret)


def test_masking_requires_secret(odd_tables, warehouse, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "mask",
                "--source",
                table_path(odd_tables, "request_log"),
                "--output",
                warehouse.folder,
            ]
        )
    assert MASKING_SECRET_SETTING in capsys.readouterr().err


def test_masking_changes_only_pii_fields(spark, odd_tables, warehouse):
    conf = spark.active().conf
    conf.set(MASKING_SECRET_SETTING, "short")
    try:
        main(
            [
                "mask",
                "--source",
                table_path(odd_tables, "request_log"),
                "--output",
                warehouse.folder,
            ]
        )
    finally:
        conf.unset(MASKING_SECRET_SETTING)
    log_df = inputs.request_log(spark, odd_tables)
    masked_df = warehouse.read("masked_log")
    expected_token_rows = set()

    def mask_field(record, field, *location):
        if record[field] is not None:
            record[field] = expected_token(record[field], "short")
            expected_token_rows.add((*location, record[field]))

    expected = log_df.toArrow().to_pylist()
    for entry in expected:
        mask_field(entry, "caller_ip", entry["entry_id"], "caller_ip", -1, -1, None)
        for item_index, error in enumerate(entry["quota_errors"] or []):
            mask_field(
                error, "subject", entry["entry_id"], "subject", -1, item_index, None
            )
        for operation_index, operation in enumerate(entry["operations"] or []):
            for item_index, label in enumerate(operation["labels"] or []):
                mask_field(
                    label,
                    "value",
                    entry["entry_id"],
                    "label",
                    operation_index,
                    item_index,
                    label["key"],
                )

    assert masked_df.schema == log_df.schema
    assert sorted(map(repr, masked_df.toArrow().to_pylist())) == sorted(
        map(repr, expected)
    )
    assert_same_rows(list_tokens(masked_df), expected_token_rows)
