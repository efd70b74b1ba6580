"""Settings for the sales job."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Self

import yaml

from tallymill.errors import SettingsError
from tallymill.sales.orders import Keep
from tallymill.sinks.csv_export import CsvFormat

_MONEY_FORMAT = re.compile(r"%\.([0-6])f")

# A settings file with only these keys uses the classic format, which has its own defaults.
_CLASSIC_KEYS = set(
    "input_dir output_dir db_path csv_sep csv_encoding csv_float_format".split()
)
_CLASSIC_DEFAULTS = {
    "input_dir": "./data/march-input",
    "output_dir": "./data/out",
    "db_path": "./data/sales_db.db",
    "order_pattern": "orders_????-??-??.json",
    "multiline_input": True,
    "plain_summaries": True,
}


@dataclass(frozen=True)
class SalesSettings:
    """Input, output and processing settings for the sales job.

    Attributes:
        input_dir: Directory containing `customers.csv`, `refunds.csv` and the order files.
        order_pattern: Glob pattern for the order files in that directory.
        multiline_input: Whether fields in the two CSV inputs may contain line breaks.
        output_dir: Directory for the exports, and by default for the tables.
        table_target: A JDBC URL, or a directory for Parquet tables. Alias: `db_path`.
        table_connections: Maximum number of concurrent database connections for writes.
        plain_summaries: Whether to write each date's summary as `daily_summary_YYYYMMDD.csv` in
            `output_dir`. In this mode, files for dates absent from a later run are not removed.
        csv_sep: Delimiter for the exports. The inputs always use commas.
        csv_encoding: Encoding of the exports.
        csv_float_format: Format of monetary amounts in the exports, from `%.0f` to `%.6f`.
        keep: Deduplication policy: keep each order's first line or all its lines.
        time_formats: Spark datetime patterns to accept besides `Y-M-D` and `Y-M-D H:M:S`.
        strict: Whether an unparseable timestamp fails the run instead of being quarantined.
    """

    input_dir: str = "data/input"
    order_pattern: str = "orders_*.json"
    multiline_input: bool = False
    output_dir: str = "data/out"
    table_target: str | None = None
    table_connections: int = 8
    plain_summaries: bool = False
    csv_sep: str = ";"
    csv_encoding: str = "utf-8"
    csv_float_format: str = "%.2f"
    keep: Keep = Keep.FIRST_LINE
    time_formats: Sequence[str] = field(default_factory=list)
    strict: bool = False

    def __post_init__(self) -> None:
        if not _MONEY_FORMAT.fullmatch(self.csv_float_format):
            raise SettingsError("csv_float_format must be one of %.0f to %.6f")
        if self.keep not in list(Keep):
            raise SettingsError(f"keep must be {' or '.join(Keep)}")
        if isinstance(self.time_formats, str):
            raise SettingsError("time_formats must be a list")

    @classmethod
    def load(cls, path: str | Path | None = None, /, **overrides) -> Self:
        """Load settings from an optional local YAML file, then apply `overrides`."""
        return cls.parse(
            Path(path).read_text(encoding="utf-8") if path else None, **overrides
        )

    @classmethod
    def parse(cls, text: str | None, /, **overrides) -> Self:
        """Parse settings from optional YAML text, then apply `overrides`.

        Unknown keys raise an error, as they are most likely typos.
        """
        file_settings = yaml.safe_load(text or "") or {}
        is_classic = text is not None and file_settings.keys() <= _CLASSIC_KEYS
        values = {
            **(_CLASSIC_DEFAULTS if is_classic else {}),
            **file_settings,
            **overrides,
        }
        if "db_path" in values:
            values.setdefault("table_target", values.pop("db_path"))
        if unknown_keys := sorted(
            values.keys() - {setting.name for setting in fields(cls)}
        ):
            raise SettingsError(f"Unknown settings: {', '.join(unknown_keys)}")
        return cls(**values)

    @property
    def csv(self) -> CsvFormat:
        """The CSV format of the exports."""
        decimal_places = int(_MONEY_FORMAT.fullmatch(self.csv_float_format)[1])
        return CsvFormat(self.csv_sep, self.csv_encoding, decimal_places)
