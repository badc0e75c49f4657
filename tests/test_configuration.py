"""Configuration files made up for the test."""

import json

import pytest

from wattledger.sources.configuration import read_configuration, read_configuration_files


def test_settings_in_effect(spark, tmp_path):
    full = {
        "bedrock_model_id": "reader-2", "temperature": 0.3, "max_tokens": 10, "prompt_version": "v2", "unknown": [1],
        "feature_flags": {"log_raw_bedrock_response": True}, "business_thresholds": {"high_value_invoice_usd": 9, "pue_warning_threshold": 1.4},
        "usd_exchange_rates": {"_comment": "Per dollar.", "USD": 1.00, "EUR": " 0.92 ", "XYZ": "soon", "JPY": 149.5},
    }
    for version, doc in ((1, full), (2, {"bedrock_model_id": "reader"})):
        (tmp_path / f"config_version={version}").mkdir()
        (tmp_path / f"config_version={version}" / "config.json").write_text(json.dumps(doc, indent=2))
    rows = {r.config_version: tuple(r)[1:] for r in read_configuration_files(spark, str(tmp_path)).collect()}
    assert rows[1] == ("reader-2", 0.3, 10, "v2", True, 9.0, 1.4, [("EUR", 0.92), ("JPY", 149.5), ("USD", 1.0)])
    assert rows[2] == ("reader", 0.1, 2000, "v1", False, None, None, [])
    one = read_configuration(spark, str(tmp_path / "config_version=1" / "config.json"))
    assert (one.extraction.model_id, one.extraction.effective_prompt_version, one.thresholds.pue_warning) == ("reader-2", "v2", 1.4)


@pytest.mark.parametrize("text", ["", "{", "[1]", "{}", '{"bedrock_model_id": " "}', '{"bedrock_model_id": "x"'])
def test_invalid_files_fail(spark, tmp_path, text):
    (tmp_path / "config.json").write_text(text)
    with pytest.raises(Exception):
        read_configuration(spark, str(tmp_path))
