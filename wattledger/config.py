"""Run-time configuration: extraction model settings and business thresholds.

The configuration is a small JSON document. It is read once per batch on the driver and
its values become literals in the plan.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

# Prompt versions the extractor knows; an unknown or absent version uses "v1".
KNOWN_PROMPT_VERSIONS = ("v1", "v2", "v3")

# Generation defaults used when a setting is absent from the configuration.
DEFAULT_TEMPERATURE = 0.1
DEFAULT_MAX_TOKENS = 2000
DEFAULT_PROMPT_VERSION = "v1"


@dataclass(frozen=True)
class ExtractionSettings:
    """How documents are sent to the extraction model."""

    model_id: str = "rule-based-text"
    temperature: float = DEFAULT_TEMPERATURE
    max_tokens: int = DEFAULT_MAX_TOKENS
    prompt_version: str = DEFAULT_PROMPT_VERSION

    @property
    def effective_prompt_version(self) -> str:
        """The version whose prompt is really used."""
        return self.prompt_version if self.prompt_version in KNOWN_PROMPT_VERSIONS else DEFAULT_PROMPT_VERSION


@dataclass(frozen=True)
class Thresholds:
    """Business thresholds for flags on the dashboard."""

    high_value_invoice_usd: float = 50000.0
    pue_warning: float = 1.5


@dataclass(frozen=True)
class ProcessingConfig:
    extraction: ExtractionSettings = field(default_factory=ExtractionSettings)
    thresholds: Thresholds = field(default_factory=Thresholds)
    # Checks the processor runs; these two flags are accepted for compatibility and not read.
    strict_validation: bool = False
    output_format: str = "json"


# The configuration the processor ships with: model settings for energy invoices (prompt v3)
# and the declared business thresholds.
DEFAULT_CONFIG_JSON = {
    "model_id": "rule-based-text",
    "prompt_version": "v3",
    "max_tokens": 4096,
    "temperature": 0.1,
    "thresholds": {"high_value_invoice_usd": 50000, "pue_warning": 1.5},
}


def config_from_dict(doc: dict) -> ProcessingConfig:
    """Build a config from a parsed JSON document, applying the documented defaults."""
    if not doc:
        raise ValueError("empty configuration")
    if not doc.get("model_id"):
        raise ValueError("configuration has no model_id")
    extraction = ExtractionSettings(
        model_id=str(doc["model_id"]),
        temperature=float(doc.get("temperature", DEFAULT_TEMPERATURE)),
        max_tokens=int(doc.get("max_tokens", DEFAULT_MAX_TOKENS)),
        prompt_version=str(doc.get("prompt_version", DEFAULT_PROMPT_VERSION)),
    )
    t = doc.get("thresholds") or {}
    thresholds = Thresholds(
        high_value_invoice_usd=float(t.get("high_value_invoice_usd", 50000)),
        pue_warning=float(t.get("pue_warning", 1.5)),
    )
    return ProcessingConfig(
        extraction=extraction,
        thresholds=thresholds,
        strict_validation=bool(doc.get("strict_validation", False)),
        output_format=str(doc.get("output_format", "json")),
    )


def load_config(path: str | None = None) -> ProcessingConfig:
    """Read a JSON config file, or the shipped defaults when no path is given."""
    if path is None:
        return config_from_dict(DEFAULT_CONFIG_JSON)
    with open(path, encoding="utf-8") as fh:
        return config_from_dict(json.load(fh))
