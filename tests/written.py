"""Helpers for inspecting report output files without Spark."""

from pathlib import Path


def read_report_texts(root: Path) -> dict[str, str]:
    """Return the text of each report's single part file, keyed by its directory relative to root."""
    part_files = list(root.rglob("part-*"))
    texts = {
        str(path.parent.relative_to(root)): path.read_bytes().decode()
        for path in part_files
    }
    assert len(texts) == len(part_files)
    return texts


def get_modification_times(root: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in root.rglob("report=*/part-*")}
