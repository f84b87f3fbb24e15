"""Storage, source and logging settings, and the settings file parser."""

import json
import tomllib
from dataclasses import asdict, dataclass, field, fields

from docketry.schema import CASE_TABLE, FEDERAL_SOURCE, PARTITION_COLUMNS, STATE_SOURCE

RERUN_POLICIES = ("append", "replace")
# Partition paths cannot distinguish '' from null, which rules out the free-text columns.
PARTITION_CHOICES = ("source", "jurisdiction", "year", "month")


@dataclass(frozen=True)
class StorageSettings:
    """Output settings. With `rerun='replace'`, a load overwrites the partitions it has rows for."""

    raw_dir: str
    processed_dir: str
    partition_cols: tuple[str, ...] = PARTITION_COLUMNS
    table: str = CASE_TABLE
    rerun: str = "append"

    def __post_init__(self):
        if self.rerun not in RERUN_POLICIES:
            raise ValueError(
                f"storage.rerun must be one of {RERUN_POLICIES}, not {self.rerun!r}"
            )
        if not set(self.partition_cols) <= set(PARTITION_CHOICES):
            raise ValueError(
                f"storage.partition_cols must be chosen from {PARTITION_CHOICES}"
            )
        if self.rerun == "replace" and "source" not in self.partition_cols:
            raise ValueError(
                "storage.rerun 'replace' needs 'source' among the partition columns, "
                "or one source's load would replace the other's rows"
            )


@dataclass(frozen=True)
class FederalSettings:
    """Federal source settings: the Parquet log of API responses, load `label` and pull limits."""

    pages: str | None = None
    label: str = FEDERAL_SOURCE
    courts: tuple[str, ...] = ()
    date_after: str = "2014-01-01"
    date_before: str = "2024-12-31"
    page_size: int = 100
    max_pages: int = 50

    def __post_init__(self):
        if self.page_size < 1 or self.max_pages < 1:
            raise ValueError(
                "federal.page_size and federal.max_pages must be at least 1"
            )


@dataclass(frozen=True)
class StateSettings:
    """State source settings. The archive is a directory (`bulk_dir`) or Parquet table (`files`)."""

    bulk_dir: str | None = None
    files: str | None = None
    jurisdiction: str = "ga"
    limit: int | None = None
    label: str = STATE_SOURCE

    def __post_init__(self):
        if self.bulk_dir and self.files:
            raise ValueError("Give state.bulk_dir or state.files, not both")
        if self.limit and self.limit < 0:
            raise ValueError("state.limit must not be negative")


@dataclass(frozen=True)
class LoggingSettings:
    """The CLI log level and an optional local file that also receives the logs."""

    level: str = "INFO"
    log_file: str | None = None


@dataclass(frozen=True)
class Settings:
    """Top-level settings, with one field per section of the settings file."""

    storage: StorageSettings
    federal: FederalSettings = field(default_factory=FederalSettings)
    state: StateSettings = field(default_factory=StateSettings)
    logging: LoggingSettings = field(default_factory=LoggingSettings)

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)


def parse_settings(text: str, file_name: str) -> Settings:
    """Parse settings as TOML, JSON or YAML, based on the extension of `file_name`."""
    document = _parse_document(text, file_name)
    section_types = {section.name: section.type for section in fields(Settings)}
    if unknown := sorted(set(document) - set(section_types)):
        raise ValueError(f"{file_name}: unknown sections {unknown}")

    def parse_section(name: str):
        values = {
            key: _normalize_value(value)
            for key, value in (document.get(name) or {}).items()
        }
        try:
            return section_types[name](**values)
        except TypeError as error:
            raise ValueError(f"{file_name}, section {name}: {error}") from error

    return Settings(**{name: parse_section(name) for name in section_types})


def _parse_document(text: str, file_name: str) -> dict:
    if file_name.endswith(".toml"):
        return tomllib.loads(text)
    if file_name.endswith(".json"):
        return json.loads(text)
    if file_name.endswith((".yaml", ".yml")):
        try:
            import yaml
        except ImportError as error:
            raise ValueError(
                f"{file_name}: YAML settings need the package pyyaml"
            ) from error
        return yaml.safe_load(text) or {}
    raise ValueError(f"{file_name}: settings must be a .toml, .json or .yaml file")


def _normalize_value(value):
    """Convert lists to tuples, and dates parsed from TOML or YAML to ISO strings."""
    if isinstance(value, list):
        return tuple(value)
    return value.isoformat() if hasattr(value, "isoformat") else value
