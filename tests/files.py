"""Helpers for writing small landing files in tests."""

import json
from pathlib import Path

from tests.records import SINGLE_SALE_RECORDS
from tillworks.rulebook import RETAIL, Dataset


def serialize_records(dataset: Dataset, records: list[dict]) -> str:
    if dataset.file_format == "json":
        lines = map(json.dumps, records)
    else:
        lines = [
            ",".join(dataset.columns),
            *(",".join(value or "" for value in row.values()) for row in records),
        ]
    return "".join(f"{line}\n" for line in lines)


def write_landing_files(
    landing_dir: str | Path, **overrides: list[dict] | dict[str, str] | None
) -> str:
    """Write the landing files for each dataset, defaulting to `SINGLE_SALE_RECORDS`.

    Each override is a list of records, a mapping of file name to raw text, or None to omit the dataset's directory.
    """
    for name, content in (SINGLE_SALE_RECORDS | overrides).items():
        if content is not None:
            files = (
                content
                if isinstance(content, dict)
                else {"part": serialize_records(RETAIL[name], content)}
            )
            Path(landing_dir, name).mkdir(parents=True, exist_ok=True)
            for file_name, text in files.items():
                Path(landing_dir, name, file_name).write_text(text)
    return str(landing_dir)
